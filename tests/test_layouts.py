"""Tests for mapping each export file to the report schema using its own header."""

import pytest

from starloom.sources.export import ExportRefused
from starloom.sources.layouts import REJECTED_FILES_TABLE, load_by_header
from tests.comparing import assert_same_rows
from tests.samples import CSV_HEADER, csv_line, sale, write_csv
from tests.settings import session_settings


def backwards(line: str) -> str:
    return ",".join(reversed(line.split(",")))


def test_each_file_is_parsed_using_its_own_header(spark, warehouse, tmp_path):
    rows = [sale(1, ship_city=' "Alder", 7\\', sku=None), *map(sale, range(2, 60))]
    first_line, second_line, *other_lines = map(csv_line, rows)
    # Synthetic layouts, including a line with fewer fields than its header.
    exports = {
        "wide.csv": [
            f'"Gift, Note",{CSV_HEADER}',
            f"none,{first_line}",
            "",
            second_line,
        ],
        "backwards.csv": map(
            backwards, [CSV_HEADER.upper(), second_line, *other_lines]
        ),
        "lacking.csv": [CSV_HEADER.replace("Qty", "Units"), first_line],
        "twice.csv": [f"{CSV_HEADER},sku", f"{first_line},x"],
    }
    for name, lines in exports.items():
        write_csv(tmp_path / "export" / name, lines, "\r\n")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        load_result = load_by_header(warehouse, str(tmp_path / "export"))

    assert_same_rows(load_result.report, [row.values() for row in rows])
    assert_same_rows(load_result.rejected, [("wide.csv", second_line, "shape")])
    rejected_files_df = warehouse.read(REJECTED_FILES_TABLE).drop("part")
    assert_same_rows(
        rejected_files_df, [("lacking.csv", ["Qty"], []), ("twice.csv", [], ["SKU"])]
    )


def test_report_is_unchanged_when_all_files_are_rejected(warehouse, tmp_path):
    load_by_header(
        warehouse, write_csv(tmp_path / "good.csv", [CSV_HEADER, csv_line(sale(1))])
    )
    with pytest.raises(ExportRefused):
        load_by_header(
            warehouse, write_csv(tmp_path / "bad.csv", ['no "header', CSV_HEADER])
        )
    assert warehouse.read("sale_report").count() == 1
    assert len(warehouse.read(REJECTED_FILES_TABLE).first().missing) == 24
