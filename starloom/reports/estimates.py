"""Approximate dashboard metrics. Sketches shuffle a few KB per group instead of the raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lower,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.functions.dates import month_start
from starloom.functions.values import is_finite
from starloom.models.lines import read_lines_with_states, read_order_lines, sold_lines
from starloom.operators.frames import explode_day_offsets
from starloom.registry import job
from starloom.reports.measures import line_count, sum_measures
from starloom.sources.tables import read_source

# 2^14 HyperLogLog registers give a standard error of 0.8%; small counts are nearly exact.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the sketch overcounts by at most 0.043% of all rows and never undercounts.
TRACKED_VALUES = 6_000
MERGE_TASKS = 256


@job
def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and products per state and month, and per state over all months."""
    group_cols = ["ship_state", "order_month"]
    monthly_df = (
        read_lines_with_states(spark, data_dir)
        .where("order_date IS NOT NULL")
        .groupBy("ship_state", month_start("order_date").alias("order_month"))
        .agg(line_count(), _sketch("order_id"), _sketch("sku"))
    )
    return monthly_df.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        *sum_measures("line_count"),
        _merged_estimate("order_id").alias("order_estimate"),
        _merged_estimate("sku").alias("sku_estimate"),
    )


@job
def approx_rolling_reach(
    spark: SparkSession, data_dir: str, period_days: int = 28
) -> DataFrame:
    """Estimate distinct products sold and postal codes served in each day's trailing window."""
    daily_df = (
        sold_lines(spark, data_dir)
        .where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(line_count(), _sketch("sku"), _sketch("ship_postal_code"))
    )
    return (
        explode_day_offsets(daily_df, "order_date", range(period_days))
        .groupBy("order_date")
        .agg(
            F.min("days_ago").alias("days_since_sale"),
            *sum_measures("line_count"),
            _merged_estimate("sku").alias("sku_estimate"),
            _merged_estimate("ship_postal_code").alias("postal_code_estimate"),
        )
        .where("days_since_sale = 0")
        .drop("days_since_sale")
    )


def _sketch(column: str) -> Column:
    # Hash the value first because HLL sketches do not support doubles and ignore empty strings.
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_agg(hashed, SKETCH_BITS).alias(f"{column}_sketch")


def _merged_estimate(column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(f"{column}_sketch"))


@job
def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line value by category and B2B flag."""
    value = col("order_value")
    quantiles = percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        read_order_lines(spark, data_dir)
        .where((value > 0) & is_finite(value))
        .groupBy("category", "b2b")
        .agg(
            line_count(),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


@job
def approx_frequent_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find products and cities in at least `min_share` of the raw rows, with estimated counts.

    There are no false negatives, but values just below the threshold may be included. Partial
    sketches are merged in two stages so that no single task receives all of them.
    """
    sketch = expr(f"approx_top_k_accumulate(key_value, {TRACKED_VALUES})")
    most_frequent = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {TRACKED_VALUES})"
    )
    return (
        read_source(spark, data_dir, "sale_report")
        .unpivot(
            [], ["sku", lower("ship_city").alias("ship_city")], "key_name", "key_value"
        )
        .withColumn("merge_task", spark_partition_id().bitwiseAND(MERGE_TASKS - 1))
        .groupBy("key_name", "merge_task")
        .agg(count("*").alias("total_rows"), sketch.alias("sketch"))
        .groupBy("key_name")
        .agg(*sum_measures("total_rows"), most_frequent.alias("values"))
        .select(
            "key_name",
            inline("values").alias("key_value", "row_estimate"),
            "total_rows",
        )
        .where(
            isnotnull("key_value") & (expr("row_estimate / total_rows") >= min_share)
        )
    )
