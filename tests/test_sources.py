"""Test loading the CSV export and the state list, and reading the feed incrementally."""

import gzip
import logging
from datetime import date

import pytest
from pyspark.errors import PySparkException

from starloom.models.states import deduplicate_state_mapping
from starloom.sources.export import (
    from_export_headers,
    load_export,
    drop_duplicate_and_conflicting_rows,
)
from starloom.sources.feed import APPLIED_BATCHES_KEY, iter_pending_increments
from starloom.sources.state_list import HEADER, india_state_mapping, load_state_list
from starloom.sources.tables import read_source
from tests.awkward import MALFORMED_LINES
from tests.comparing import assert_same_rows
from tests.samples import CSV_HEADER, TRUNCATED_LINE, csv_line, notice, sale, write_csv
from tests.settings import session_settings

SALES = [
    sale(
        1, ship_city='Plot 4, the "old" gate ', promotion_ids="A," * 3000, amount=-0.5
    ),
    sale(
        2,
        order_id=None,
        order_date=date(1999, 12, 31),
        ship_city="नाखु",
        qty=None,
        b2b=None,
    ),
    sale(2, order_id=" O2", order_date=None, ship_postal_code=12345678.0, b2b=True),
]
SALE_VALUES = [row.values() for row in SALES]
EXPORT = [CSV_HEADER, *map(csv_line, SALES)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_export_round_trips(warehouse, tmp_path, line_end):
    result = load_export(warehouse, write_csv(tmp_path / "sales.csv", EXPORT, line_end))
    assert_same_rows(result.report, SALE_VALUES)
    assert result.rejected.isEmpty()


def test_reads_gzip_file_with_byte_order_mark(warehouse, tmp_path):
    path = tmp_path / "sales.csv.gz"
    path.write_bytes(gzip.compress("\n".join(EXPORT).encode("utf-8-sig")))
    result = load_export(warehouse, str(path))
    assert_same_rows(result.report, SALE_VALUES)
    assert result.rejected.isEmpty()


def test_malformed_lines_are_rejected_with_source_file_name(warehouse, tmp_path):
    write_csv(tmp_path / "in" / "a b+1%.csv", [*EXPORT, *MALFORMED_LINES])
    write_csv(tmp_path / "in" / "large.csv" / "part-1", [TRUNCATED_LINE])

    result = load_export(warehouse, str(tmp_path / "in"))

    assert_same_rows(result.report, SALE_VALUES)
    expected = [
        ("large.csv", TRUNCATED_LINE),
        *(("a b+1%.csv", line) for line in MALFORMED_LINES if line),
    ]
    assert_same_rows(result.rejected.drop("reason"), expected)


def test_load_overwrites_table_and_logs_schema_and_preview(
    spark, warehouse, tmp_path, caplog
):
    load_export(warehouse, write_csv(tmp_path / "old.csv", EXPORT))
    lines = [csv_line(sale(i)) for i in range(8)]
    caplog.clear()
    with caplog.at_level(logging.INFO, "starloom"):
        load_export(warehouse, write_csv(tmp_path / "new.csv", lines))

    assert spark.table(warehouse.qualified("sale_report")).count() == 8
    assert "order_date: date" in caplog.text
    assert caplog.text.count("Tunic") == 5


def test_deduplicates_identical_rows_and_drops_row_index_conflicts(spark, data):
    duplicate = sale(1, amount=float("nan"), qty=None)
    data_dir = data(
        sale_report=[duplicate, duplicate, sale(2), sale(2), sale(2, qty=None), sale(3)]
    )
    valid_df = drop_duplicate_and_conflicting_rows(
        read_source(spark, data_dir, "sale_report")
    )
    assert_same_rows(valid_df, [duplicate.values(), sale(3).values()])


def test_from_export_headers_converts_to_report_schema(spark, tmp_path):
    def create_csv_df(name: str, lines: list[str]):
        return spark.read.csv(
            write_csv(tmp_path / name, lines), header=True, escape='"'
        )

    assert_same_rows(
        from_export_headers(create_csv_df("good.csv", EXPORT)), SALE_VALUES
    )
    malformed_df = create_csv_df(
        "bad.csv", [CSV_HEADER, csv_line(sale(1, order_date="02-30-25"))]
    )
    with pytest.raises(PySparkException, match="not a valid Date: 02-30-25"):
        from_export_headers(malformed_df).collect()


def test_first_entry_per_state_code_takes_precedence(warehouse, tmp_path):
    lines = [HEADER, "RJ,one ", "", "alone", 'RJ,"two, too"', ",none", "rj,", "a,b,c"]
    assert_same_rows(
        load_state_list(warehouse, write_csv(tmp_path / "states.csv", lines, "\r\n")),
        [
            (1, "RJ", "one ", True),
            (2, "RJ", "two, too", False),
            (3, None, "none", False),
            (4, "rj", None, True),
        ],
    )


def test_state_list_preserves_order_across_input_partitions(spark, warehouse, tmp_path):
    path = write_csv(
        tmp_path / "states.csv", [f"C{n % 7},name {n}" for n in range(1, 200)]
    )
    expected = [(n, f"C{n % 7}", f"name {n}", n <= 7) for n in range(1, 200)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_same_rows(load_state_list(warehouse, path), expected)


def test_bundled_state_list_maps_each_code_to_one_name(spark):
    names = dict(deduplicate_state_mapping(india_state_mapping(spark)).collect())
    assert len(names) == 41
    assert (names["RJ"], names["PY"], names["ORISSA"]) == (
        "rajasthan",
        "puducherry",
        "Odisha",
    )


def test_pending_increments_skip_applied_batches(spark, data):
    data_dir = data(report_feed=[notice(n, batch_no=n) for n in (1, 2, 3, 4, 7)])
    feed_df = read_source(spark, data_dir, "report_feed")

    first, second = iter_pending_increments(
        feed_df, {APPLIED_BATCHES_KEY: [[2, 3]]}, batches_per_step=2
    )

    assert_same_rows(first.rows.select("batch_no"), [(1,), (4,)])
    assert_same_rows(second.rows.select("batch_no"), [(7,)])
    assert second.notes == {APPLIED_BATCHES_KEY: [[1, 4], [7, 7]]}
    assert list(iter_pending_increments(feed_df, second.notes)) == []
