"""Sales reports by shipping destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, try_divide, when

from starloom.models.dimensions import LOCATION
from starloom.models.lines import partition_lines_by_order, read_lines_with_states
from starloom.operators.dedupe import top_per_key
from starloom.operators.lookup import lookup
from starloom.operators.rollups import distinct_count, preaggregate_for_rollup
from starloom.registry import job
from starloom.reports.measures import order_value, sum_measures, units
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize


def locations_in_states(locations: DataFrame, prefix: str) -> DataFrame:
    """Return distinct location dimension rows whose state starts with `prefix` (case-sensitive)."""
    return locations.where(col("ship_state").startswith(prefix)).distinct()


@job
def locations_by_state_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "Raj"
) -> DataFrame:
    """Look up the locations whose resolved state name starts with `prefix`."""
    return locations_in_states(
        LOCATION.build(read_lines_with_states(spark, data_dir)), prefix
    )


@job
def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by state and city, with each one's share of the overall or state total."""
    group_cols = ["ship_state", "ship_city"]
    report = read_source(spark, data_dir, "sale_report")
    orders = partition_lines_by_order(
        report, read_source(spark, data_dir, "state_mapping")
    )
    non_cancelled_lines = orders.then(lambda lines: lines.where("NOT is_cancelled"))
    totals = (
        preaggregate_for_rollup(
            non_cancelled_lines, group_cols, [units(), order_value()]
        )
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(
            distinct_count().alias("order_count"), *sum_measures("units", "order_value")
        )
    )
    totals = materialize(totals, "place-totals")

    is_state_total = isnull("ship_city")
    state_totals = totals.where(is_state_total).selectExpr(
        "ship_state", "order_value AS state_value"
    )
    grand_total = state_totals.agg(F.sum("state_value")).scalar()
    parent_total = when(is_state_total, grand_total).otherwise(col("state_value"))
    return lookup(totals, state_totals, ["ship_state"], spread=["ship_city"]).select(
        when(is_state_total, "state").otherwise("city").alias("level"),
        *totals.columns,
        try_divide("order_value", parent_total).alias("parent_share"),
    )


@job
def top_styles_per_state(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top `count` styles by units sold in each state."""
    sales = (
        read_lines_with_states(spark, data_dir)
        .where("NOT is_cancelled AND style IS NOT NULL")
        .groupBy("ship_state", "style")
        .agg(units(), order_value())
        .where("units > 0")
    )
    top_styles = top_per_key(sales, ["ship_state"], [desc("units"), "style"], count)
    return top_styles.selectExpr(
        "ship_state", "bigint(rank) AS rank", "style", "units", "order_value"
    )
