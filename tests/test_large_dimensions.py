"""Tests for broadcasting the most frequent members of a dimension too large to broadcast whole."""

import re

import pytest

from starloom.models.dimensions import DIMENSIONS
from starloom.models.facts import FACT, resolve_fact_keys
from starloom.operators import lookup
from starloom.operators.keyed import join_on
from starloom.plans.build import build_from_sources
from starloom.plans.extract import denormalize_fact
from starloom.storage.warehouse import Warehouse
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    get_query_plan,
    count_shuffled_rows,
)
from tests.samples import sale, write_tables

LINE_COUNT = 3000


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write skewed sales: 100 lines have a unique product and destination; the rest share ten."""
    member_ids = [i if i < 110 else i % 10 for i in range(LINE_COUNT)]
    report = [
        sale(i, sku=f"S{member_id}", ship_city=f"C{member_id}")
        for i, member_id in enumerate(member_ids)
    ]
    return write_tables(tmp_path_factory.mktemp("shop"), sale_report=report)


@pytest.fixture(scope="module")
def models(spark, shop):
    return build_from_sources(Warehouse.scratch(spark), shop)


@pytest.fixture(autouse=True)
def small_broadcasts(as_if_huge):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookup, "BROADCAST_BYTES", 2000)
        yield


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_partial_broadcast_lookup_matches_regular_join(spark, how, nulls_match):
    df = spark.range(600).selectExpr("id", "nullif(if(id < 300, id, id % 5), 0) AS key")
    lookup_df = spark.range(300).selectExpr("nullif(id % 200, 0) AS key", "id AS value")
    result_df = lookup.lookup(
        df,
        lookup_df,
        ["key"],
        spread=["id"],
        how=how,
        nulls_match=nulls_match,
        reread=True,
    )
    assert_same_rows(result_df, join_on(df, lookup_df, ["key"], how, nulls_match))


def test_partial_rebuild_shuffles_only_rows_with_rare_keys(models):
    existing_dimensions = {
        dim.name: models[dim.name] for dim in DIMENSIONS if dim.name != "dim_product"
    }
    fact_df = resolve_fact_keys(models["int_sales"], existing_dimensions)
    assert_same_rows(fact_df.collect(), models[FACT])
    assert 0 < count_shuffled_rows(fact_df) < LINE_COUNT / 3


def test_extract_shuffles_only_rows_with_rare_keys(models, shop):
    wide_df = denormalize_fact(models)
    assert len(wide_df.collect()) == LINE_COUNT
    assert 0 < count_shuffled_rows(wide_df) < LINE_COUNT / 3
    assert_matches_definition(wide_df, "sales_wide_extract", shop)


def test_five_lookups_shuffle_only_rows_with_rare_keys(models, shop):
    fact_df = resolve_fact_keys(models["int_sales"], models)
    assert len(fact_df.collect()) == LINE_COUNT
    assert 0 < count_shuffled_rows(fact_df) < LINE_COUNT / 3
    assert_matches_definition(fact_df, "fact_sales_by_lookup", shop)


def test_shuffles_carry_order_date_instead_of_date_key(models):
    plan = get_query_plan(resolve_fact_keys(models["int_sales"], models))
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*order_id#.*)\]", plan)
    assert shuffles
    assert all(
        "order_date#" in columns and "date_sk#" not in columns for columns in shuffles
    )


def test_fact_table_encodes_high_cardinality_keys_compactly(spark, warehouse):
    df = spark.range(400_000, numPartitions=1)
    keys_df = df.selectExpr("md5(string(if(id % 2 = 0, 0, id % 100000))) AS product_sk")
    stored_df = warehouse.replace(FACT, keys_df)
    (file_size,) = stored_df.select("_metadata.file_size").first()
    assert stored_df.distinct().count() == 50_001
    assert file_size < 50_001 * 20 + 400_000 * 3
