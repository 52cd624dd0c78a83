"""Tests for resolving marketplace surrogate keys from stored dimensions without join fan-out."""

import pytest

from starloom import jobs
from starloom.models.marketplace import (
    MARKET_FACT,
    DIMENSION_SOURCE_TABLES,
    resolve_fact_keys_without_fanout,
)
from starloom.sources.tables import read_source
from tests.comparing import assert_same_rows, get_query_plan
from tests.samples import market_line


@pytest.fixture
def keys_of(spark, data):
    """Return each line's key in order. Lines and members are overrides of the default row."""

    def resolve_keys(
        table: str, key_column: str, members: dict[int, dict], *lines: dict
    ) -> list[int | None]:
        tables = {
            table: [
                market_line(0, **overrides, **{key_column: key})
                for key, overrides in members.items()
            ],
            "market_lines": [
                market_line(i, **overrides) for i, overrides in enumerate(lines)
            ],
        }
        fact_df = jobs.market_fact_sales(spark, data(**tables))
        return [row[key_column] for row in fact_df.orderBy("order_id").collect()]

    return resolve_keys


def test_lookup_uses_lowest_key_among_exact_matches(keys_of):
    members = {
        1: {"size": "m"},
        2: {"size": "M "},
        3: {"size": None},
        9: {},
        7: {"asin": "L2"},
    }
    lines = {}, {"size": "m"}, {"size": None}, {"size": "XL"}
    assert keys_of("market_products", "product_sk", members, *lines) == [
        7,
        1,
        None,
        None,
    ]


def test_null_courier_status_matches_unknown_without_fanout(keys_of):
    null_courier = {"courier_status": None}
    unknown_courier = {"courier_status": "unknown"}
    pending = {"order_status": "pending"}
    members = {5: null_courier, 4: unknown_courier, 6: pending | null_courier}
    lines = null_courier, unknown_courier, pending | unknown_courier, {}
    assert keys_of("market_statuses", "order_status_sk", members, *lines) == [
        4,
        4,
        6,
        None,
    ]


def test_rerun_overwrites_fact_table(spark, data, warehouse):
    for row_id in (1, 2):
        jobs.market_fact_sales(
            spark, data(market_lines=[market_line(row_id)]), warehouse
        )
    assert_same_rows(
        warehouse.read(MARKET_FACT).select("order_id", "date_sk"), [("O2", None)]
    )


def test_hot_product_key_is_salted_in_shuffle_join(spark, awkward_data, as_if_huge):
    dimensions = {
        name: read_source(spark, awkward_data, table)
        for name, table in DIMENSION_SOURCE_TABLES.items()
    }
    plan = get_query_plan(
        resolve_fact_keys_without_fanout(
            read_source(spark, awkward_data, "market_lines"), dimensions
        )
    )
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(sku" in line]
    assert shuffles and all("_salt" in line for line in shuffles)
