"""Tests that archiving moves old sales without losing rows or breaking referential integrity."""

from datetime import date

import pytest

from starloom.plans.archive import archive_before
from starloom.plans.build import MARTS, build_from_sources
from tests.comparing import assert_no_dangling_keys, assert_same_rows
from tests.samples import sale

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
REPORT = [
    sale(1, order_date=JANUARY, sku="old"),
    sale(2, order_date=JANUARY, sku="both"),
    sale(3, order_date=FEBRUARY, sku="both"),
    sale(4, order_date=None, sku="undated"),
    sale(5, order_date=JANUARY, sku="unlinked", size=None),
]


@pytest.fixture
def archive(warehouse, data):
    build_from_sources(warehouse, data(sale_report=REPORT))
    return warehouse.beside(f"{warehouse.schema}_old")


def collect_skus(warehouse) -> list[str]:
    return sorted(row.sku for row in warehouse.read("dim_product").collect())


def test_dimension_rows_are_removed_only_when_last_fact_row_is_archived(
    warehouse, archive
):
    summary_df = archive_before(warehouse, archive, FEBRUARY)

    assert_same_rows(
        summary_df.where("model = 'fact_sales'"),
        [("fact_sales", 5, 2, 3, 200.0, 300.0)],
    )
    assert collect_skus(warehouse) == ["both", "undated", "unlinked"] and collect_skus(
        archive
    ) == ["both", "old"]

    tables = [store.table(name) for store in (warehouse, archive) for name in MARTS]
    versions = [table.published() for table in tables]
    archive_before(warehouse, archive, FEBRUARY)
    assert [table.published() for table in tables] == versions


def test_interrupted_run_resumes_and_rebuild_creates_no_duplicates(
    warehouse, archive, data, stopping_at
):
    with stopping_at(f"{warehouse.schema}/dim_product"):
        archive_before(warehouse, archive, FEBRUARY)
    assert_no_dangling_keys(warehouse)
    assert_no_dangling_keys(archive)
    archive_before(warehouse, archive, FEBRUARY)
    assert "old" not in collect_skus(warehouse)

    build_from_sources(warehouse, data(sale_report=REPORT[1:]))
    archive_before(warehouse, archive, MARCH)
    assert_same_rows(
        archive.read("fact_sales").select("order_id"), zip(["O1", "O2", "O3", "O5"])
    )
    assert collect_skus(archive) == ["both", "old"]
