"""Sales reports by time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    dayofmonth,
    expr,
    first,
    grouping_id,
    lag,
    lit,
    try_divide,
    when,
)

from starloom.functions.dates import is_weekend, month_start
from starloom.functions.values import sum_where
from starloom.models.dimensions import PRODUCT
from starloom.models.lines import partition_lines_by_order, read_order_lines, sold_lines
from starloom.operators.frames import explode_day_offsets
from starloom.operators.rollups import distinct_count, preaggregate_for_rollup
from starloom.registry import job
from starloom.reports.measures import line_count, order_value, sum_measures, units
from starloom.sources.tables import read_source

PERIODS = ("year", "quarter", "month")
LONGEST_MONTH_DAYS = 31
SAME_WEEKDAY_LAST_YEAR = 364


@job
def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, units, value and weekend value by month, quarter, year and grand total."""
    period_cols = {name: expr(f"bigint({name}(order_date))") for name in PERIODS}
    orders = partition_lines_by_order(read_source(spark, data_dir, "sale_report")).then(
        lambda lines: lines.withColumns(period_cols).where(
            "NOT is_cancelled AND year IS NOT NULL"
        )
    )
    weekend_value = sum_where(is_weekend("order_date"), "order_value").alias(
        "weekend_value"
    )
    preaggregated_df = preaggregate_for_rollup(
        orders, PERIODS, [line_count(), units(), order_value(), weekend_value]
    )
    rollup_level = bit_count(grouping_id())
    totals = preaggregated_df.rollup(*PERIODS).agg(
        lit([*reversed(PERIODS), "total"])[rollup_level].alias("level"),
        *sum_measures("line_count"),
        distinct_count().alias("order_count"),
        *sum_measures("units", "order_value", "weekend_value"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


@job
def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with trailing 7-day, month-to-date and same-weekday-last-year values."""
    lines = sold_lines(spark, data_dir).where("order_date IS NOT NULL")
    daily_df = lines.groupBy("order_date").agg(line_count(), order_value())
    days_ago = col("days_ago")
    value = col("order_value")
    period_filters = {
        "order_value": days_ago == 0,
        "value_7_days": days_ago < 7,
        "value_month_to_date": days_ago < dayofmonth("order_date"),
        "value_year_before": days_ago == SAME_WEEKDAY_LAST_YEAR,
    }
    return (
        explode_day_offsets(
            daily_df, "order_date", [*range(LONGEST_MONTH_DAYS), SAME_WEEKDAY_LAST_YEAR]
        )
        .groupBy("order_date")
        .agg(
            sum_where(days_ago == 0, "line_count").alias("line_count"),
            *[
                F.sum(when(in_period, value)).alias(name)
                for name, in_period in period_filters.items()
            ],
        )
        .where("line_count > 0")
    )


@job
def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, share and month-over-month growth by product dimension category.

    Lines are pre-aggregated by product and month before the category is resolved, which avoids
    skew from best-selling products.
    """
    sale_month = when(~col("is_cancelled"), month_start("order_date")).alias(
        "order_month"
    )
    product_window = Window.partitionBy(*PRODUCT.natural_key).orderBy("row_id")
    monthly_df = (
        read_order_lines(spark, data_dir)
        .groupBy(*PRODUCT.natural_key, "category", sale_month)
        .agg(F.min("row_id").alias("row_id"), units(), order_value())
        .withColumn(
            "category",
            when(PRODUCT.is_linked(), first("category").over(product_window)),
        )
        .where("order_month IS NOT NULL")
        .groupBy("order_month", "category")
        .agg(*sum_measures("units", "order_value"))
    )
    category_window = Window.partitionBy("category").orderBy("order_month")
    is_consecutive_month = lag("order_month").over(category_window) == add_months(
        "order_month", -1
    )
    prev_month_value = when(
        is_consecutive_month, lag("order_value").over(category_window)
    )
    month_total = F.sum("order_value").over(Window.partitionBy("order_month"))
    return monthly_df.withColumns(
        {
            "month_share": try_divide("order_value", month_total),
            "growth_ratio": try_divide("order_value", prev_month_value),
        }
    )
