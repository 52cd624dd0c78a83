"""Test the query plan properties that the jobs need to scale on a large cluster."""

import re
from threading import Lock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from starloom import jobs
from starloom.models.facts import build_fact
from starloom.operators.dedupe import first_per_key
from starloom.operators.gathered import Gathered
from starloom.operators.lookup import lookup
from starloom.plans.build import build_from_sources
from starloom.quality.checks import run_rules
from starloom.quality.declared import DECLARED_RULES
from starloom.reports.geography import locations_in_states
from starloom.sources.feed import append_new_feed_rows
from starloom.sources.tables import read_source
from starloom.storage.warehouse import Warehouse
from tests.comparing import get_query_plan
from tests.samples import notice, sale


@pytest.fixture(scope="module")
def models(spark, small_data) -> dict[str, DataFrame]:
    return build_from_sources(Warehouse.scratch(spark), small_data)


@pytest.fixture
def skewed(spark) -> DataFrame:
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle in the query plan."""
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*)\)", get_query_plan(df))
    return [re.findall(r"(\w+)#", columns) for columns in shuffles]


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    scans = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return [set(re.findall(r"(\w+):", columns)) for columns in scans]


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = df.select(spark_partition_id().alias("task")).toPandas().task.value_counts()
    return sizes.max() / sizes.sum()


def test_lines_are_shuffled_once_after_map_side_deduplication(spark, small_data):
    lines_df = jobs.int_sales(spark, small_data)
    assert get_shuffle_keys(lines_df) == [["order_id", "sku"], ["state_code"]]
    assert "row_number(), 1, Partial" in get_query_plan(lines_df)


def test_report_prunes_unused_columns(spark, small_data):
    required_cols = {
        "row_index",
        "order_id",
        "sku",
        "order_date",
        "status",
        "qty",
        "amount",
    }
    assert get_scanned_columns(jobs.daily_sales_trend(spark, small_data)) == [
        required_cols
    ]


def test_order_aggregation_reuses_deduplication_shuffle(spark, small_data):
    assert get_shuffle_keys(jobs.order_summary(spark, small_data)) == [["order_id"]]


def test_fact_is_built_without_shuffle(models):
    assert (
        get_shuffle_keys(build_fact(models["int_sales"], models["dim_order_status"]))
        == []
    )


def test_fact_only_build_shuffles_lines_once(spark, small_data, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    shuffles = []

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        shuffles.extend(get_shuffle_keys(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    jobs.fact_sales(spark, small_data)
    status_cols = ["order_status", "courier_status", "is_cancelled"]
    assert shuffles == [["order_id", "sku"], ["state_code"], status_cols]


def test_declared_rules_scan_each_model_once(spark, models):
    assert len(get_scanned_columns(run_rules(spark, models, DECLARED_RULES))) == len(
        models
    )


def test_state_prefix_filter_is_pushed_down_to_dimension_scan(models):
    result_df = locations_in_states(models["dim_location"], "Raj")
    assert "StringStartsWith(ship_state,Raj)" in get_query_plan(result_df)


def test_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_huge):
    keys_df = spark.range(30_000).toDF("key")
    assert max_partition_share(skewed.join(keys_df, "key")) > 1 / 3
    assert (
        max_partition_share(
            lookup(skewed, keys_df, ["key"], spread=["id"], how="inner")
        )
        < 1 / 4
    )


def test_partitioning_by_key_spreads_hot_key_across_partitions(skewed, as_if_huge):
    partitioned = Gathered.by(["key"], skewed)
    deduplicated = partitioned.then(lambda df: first_per_key(df, ["key", "id"], ["id"]))
    assert max_partition_share(deduplicated.rows()) < 1 / 8


@pytest.fixture
def bucket_shuffles(monkeypatch) -> list[set[str]]:
    """Capture the columns that each bucketed write shuffles into its buckets."""
    original_save = DataFrameWriter.saveAsTable
    shuffles = []
    explain_lock = Lock()

    def save_spy(writer: DataFrameWriter, *args, **options) -> None:
        with explain_lock:
            inputs = re.findall(
                r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(writer._df)
            )
        shuffles.append(set(re.findall(r"(\w+)#", inputs[-1])))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    return shuffles


def test_fact_upsert_adds_surrogate_keys_after_bucket_shuffle(
    spark, data, bucket_shuffles
):
    jobs.upsert_fact_sales(spark, data(sale_report=[sale(1)]))
    (fact_cols,) = (columns for columns in bucket_shuffles if "order_value" in columns)
    assert not fact_cols & {
        "fact_sales_sk",
        "date_sk",
        "product_sk",
        "location_sk",
        "asin",
    }


def test_report_with_appended_feed_rows_is_read_without_shuffle(spark, data):
    data_dir = data(
        sale_report=[sale(1), sale(3)], report_feed=map(notice, [2, 3, 4, 4])
    )
    report_df, feed_df = (
        read_source(spark, data_dir, name) for name in ("sale_report", "report_feed")
    )
    combined_df = append_new_feed_rows(report_df, feed_df)
    assert get_shuffle_keys(combined_df) == []
    assert sorted(row.row_index for row in combined_df.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("order_count", [500, 2000])
def test_partition_size_stays_bounded_as_order_count_grows(
    spark, data, monkeypatch, order_count
):
    monkeypatch.setattr("starloom.operators.skew.TASK_ROWS", 50)
    orders_df = jobs.order_summary(
        spark, data(sale_report=map(sale, range(order_count)))
    )
    assert orders_df.count() == order_count
    assert max_partition_share(orders_df) * order_count < 100


def test_bucket_shuffle_of_appended_lines_excludes_hash_column(
    spark, data, bucket_shuffles
):
    lines_df = jobs.append_new_lines(
        spark, data(sale_report=[sale(1)], report_feed=[notice(2)])
    )
    assert bucket_shuffles == [
        set(lines_df.columns) - {"added_in_batch"},
        set(lines_df.columns),
    ]
