"""Order-level reports: order size, market basket analysis and promotion usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    size,
    split,
    trim,
    when,
)

from starloom.models.lines import partition_lines_by_order
from starloom.operators.baskets import find_frequent_pairs
from starloom.registry import job
from starloom.reports.measures import (
    cancelled_lines,
    line_count,
    net_value,
    sum_measures,
    units,
)
from starloom.sources.tables import read_source


@job
def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its basket size, value and cancellation status."""
    return (
        partition_lines_by_order(read_source(spark, data_dir, "sale_report"))
        .then(summarise_orders)
        .rows()
    )


def summarise_orders(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines by order, excluding lines with a null order_id."""
    cancellation = (
        when(bool_and("is_cancelled"), "full")
        .when(bool_or("is_cancelled"), "partial")
        .otherwise("none")
    )
    return (
        lines.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            line_count(),
            count_distinct("style").alias("style_count"),
            units(),
            F.sum("order_value").alias("gross_value"),
            net_value(),
            cancellation.alias("cancellation"),
            (count_if("b2b") > 0).alias("b2b"),
            (
                _has_multiple_values("order_date")
                | _has_multiple_values("ship_postal_code")
            ).alias("lines_disagree"),
        )
    )


def _has_multiple_values(column: str) -> Column:
    """Check if a group has differing non-null values, without the cost of a distinct count."""
    return ~F.min(column).eqNullSafe(F.max(column))


@job
def styles_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find style pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    orders = partition_lines_by_order(read_source(spark, data_dir, "sale_report"))
    pair_stats = find_frequent_pairs(orders.then(_basket_contents).rows(), min_orders)
    return pair_stats.pairs.selectExpr(
        "item_a AS style_a",
        "item_b AS style_b",
        "shared_count AS pair_orders",
        "count_a AS orders_a",
        "count_b AS orders_b",
        "shared_count / count_a AS confidence_a_to_b",
        f"double(shared_count) * {pair_stats.basket_count} / (double(count_a) * count_b) AS lift",
    )


def _basket_contents(lines: DataFrame) -> DataFrame:
    non_cancelled_lines = lines.where("NOT is_cancelled")
    return (
        non_cancelled_lines.selectExpr("order_id AS basket", "style AS item")
        .dropna()
        .distinct()
    )


def promotion_codes(listed: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty codes."""
    return array_distinct(array_remove(split(trim(listed), " *, *"), ""))


@job
def promotion_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage, value and cancellations per code. A line counts in full for each code."""
    report = read_source(spark, data_dir, "sale_report")
    # Copy the raw promotion_ids: cleaning fills nulls with 'unknown', which would parse as a code.
    orders = partition_lines_by_order(report.withColumn("listed", col("promotion_ids")))
    usage_df = orders.then(_aggregate_promotion_usage).rows()
    return usage_df.groupBy("promotion_code").agg(
        *sum_measures("line_count"),
        count("order_id").alias("order_count"),
        *sum_measures("sole_code_lines", "net_value"),
        (F.sum("cancelled_lines") / F.sum("line_count")).alias("cancel_rate"),
    )


def _aggregate_promotion_usage(lines: DataFrame) -> DataFrame:
    """Aggregate line measures by order and promotion code."""
    sole_code_lines = count_if("is_sole").alias("sole_code_lines")
    return (
        lines.where("listed IS NOT NULL")
        .withColumn("codes", promotion_codes(col("listed")))
        .withColumn("is_sole", size("codes") == 1)
        # With a plain explode, Spark infers an empty-array filter that repeats the split twice more.
        .withColumn("promotion_code", explode_outer("codes"))
        .where("promotion_code IS NOT NULL")
        .groupBy("order_id", "promotion_code")
        .agg(line_count(), sole_code_lines, net_value(), cancelled_lines())
    )
