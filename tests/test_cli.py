"""The command line, run within the tests' session."""

import pytest

from starloom import jobs
from starloom.cli import main
from tests.comparing import assert_same_rows
from tests.samples import CSV_HEADER, TRUNCATED_LINE, csv_line, notice, sale, write_csv


@pytest.fixture
def starloom(warehouse, capsys):
    """Runs a command on the test's warehouse, and returns its exit status and what it printed."""

    def run(*arguments: str) -> tuple[int, str]:
        status = main(
            [*arguments, "--warehouse", warehouse.root, "--schema", warehouse.schema]
        )
        return status, capsys.readouterr().out

    return run


def test_load_build_test_and_query_step_by_step(starloom, warehouse, tmp_path):
    lines = [
        CSV_HEADER,
        csv_line(sale(1, ship_state="FN")),
        csv_line(sale(2, size=None)),
        TRUNCATED_LINE,
    ]
    export = write_csv(tmp_path / "sales.csv", lines)
    states = write_csv(tmp_path / "states.csv", ["FN,Far North"])

    _, printed = starloom("load", "--export", export, "--states", states)
    assert printed == "2 rows loaded, 1 lines rejected\n"
    assert TRUNCATED_LINE in starloom("sql", "SELECT line_text FROM rejected_lines")[1]
    assert starloom("freshness", "--as-of", "2025-04-02")[0] == 0
    assert starloom("freshness", "--as-of", "2025-04-03")[0] == 1

    assert "fact_sales" in starloom("build")[1]
    assert "Far North" in starloom("sql", "SELECT ship_state FROM dim_location")[1]
    assert "quantity times amount." in starloom("describe")[1]
    compared = starloom("compare", "--against", warehouse.schema)[1]
    assert "|fact_sales|2|0|0|0|" in compared.replace(" ", "")
    assert starloom("test", "--select", "dim_date", "int_sales")[0] == 0
    assert starloom("test", "--select", "dim_product")[0] == 1


def test_a_bad_export_is_refused_and_leaves_the_marts(starloom, warehouse, tmp_path):
    def export(name: str, header: str, **values) -> list[str]:
        return [
            "--export",
            write_csv(tmp_path / name, [header, csv_line(sale(1, **values))]),
        ]

    status, printed = starloom("refresh", *export("good.csv", CSV_HEADER))
    assert status == 0 and "1 rows loaded, 0 lines rejected" in printed
    tables = [
        warehouse.table(name) for name in ("sale_report", "usable_report", "fact_sales")
    ]
    versions = [table.published() for table in tables]

    # Exports that are made up to be wrong.
    crossed = export("crossed.csv", CSV_HEADER.replace("Style,SKU", "SKU,Style"))
    misdated = export("misdated.csv", CSV_HEADER, order_date="2025-03-03")
    for command in ("load", "refresh"):
        status, printed = starloom(command, *crossed)
        assert status == 1 and "crossed.csv" in printed
        status, printed = starloom(command, *misdated)
        assert status == 1 and "0 rows loaded, 1 lines rejected" in printed
    assert [table.published() for table in tables] == versions

    assert starloom("load", *crossed, "--by-header")[0] == 0
    assert_same_rows(
        warehouse.read("sale_report").select("style", "sku"), [("T1-M", "T1")]
    )
    assert starloom("load", *misdated, "--force") == (
        0,
        "0 rows loaded, 1 lines rejected\n",
    )
    moved = starloom(
        "archive", "--before", "2026-01-01", "--into", f"{warehouse.schema}_old"
    )[1]
    assert "|fact_sales|1|0|1|" in moved.replace(" ", "")


def test_building_before_loading_says_so(starloom):
    with pytest.raises(SystemExit, match="load or build it first"):
        starloom("build")


def test_a_job_takes_options_and_its_result_can_be_saved(starloom, warehouse, data):
    job = [
        "run",
        "top_styles_per_state",
        "--data",
        data(sale_report=[sale(1), sale(2, style="Z")]),
    ]
    starloom(*job, "--set", "count=1", "--save-as", "best")
    assert_same_rows(warehouse.read("best"), [("north", 1, "T1", 1, 100.0)])

    for setting in ("colour=red", "count=many"):
        with pytest.raises(SystemExit):
            starloom(*job, "--set", setting)


def test_compacting_lists_the_folders_that_are_no_longer_read(
    starloom, warehouse, data
):
    data_dir = data(sale_report=[sale(1)], report_feed=[notice(2)])
    starloom("run", "append_new_lines", "--data", data_dir)
    assert len(starloom("compact")[1].splitlines()) == 2
    assert warehouse.read("appended_lines").count() == 2


def test_all_jobs_are_listed_with_their_options(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert all(name in listing for name in jobs.__all__)
    assert "locations_by_state_prefix [prefix=Raj]" in listing
