"""Product price reports, derived from order lines because there is no product master table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, min_by, struct, when

from starloom.functions.dates import month_start
from starloom.models.lines import is_priced, read_order_lines
from starloom.operators.lookup import lookup
from starloom.operators.ordered import compute_lower_medians
from starloom.registry import job
from starloom.reports.measures import line_count, sum_measures
from starloom.storage.scratch import materialize


@job
def sku_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each SKU's most frequent monthly price was unchanged."""
    modal_price = F.max(struct("line_count", "price"))["price"].alias("price")
    monthly_prices = (
        _read_priced_lines(spark, data_dir)
        .where("order_date IS NOT NULL")
        .groupBy("sku", month_start("order_date").alias("month"), "price")
        .agg(line_count())
        .groupBy("sku", "month")
        .agg(modal_price, *sum_measures("line_count"))
    )
    sku_window = Window.partitionBy("sku").orderBy("month")
    price_changed = ~col("price").eqNullSafe(col("previous_price"))
    return (
        monthly_prices.withColumn("previous_price", lag("price").over(sku_window))
        .withColumn(
            "first_month", F.max(when(price_changed, col("month"))).over(sku_window)
        )
        .groupBy("sku", "first_month")
        .agg(
            F.max("month").alias("last_month"),
            F.max("price").alias("price"),
            min_by("previous_price", "month").alias("previous_price"),
            *sum_measures("line_count"),
        )
    )


@job
def price_outlier_lines(
    spark: SparkSession, data_dir: str, factor: float = 4, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their SKU's exact median.

    Most outliers are misplaced decimal points. SKUs with fewer than `min_lines` lines are skipped.
    """
    lines = materialize(
        _read_priced_lines(spark, data_dir).select("row_id", "sku", "price"), "prices"
    )
    medians = compute_lower_medians(lines, ["sku"], "price").where(
        col("value_count") >= min_lines
    )
    medians = materialize(
        medians.selectExpr("sku", "median AS median_price"), "median-prices"
    )
    price = col("price")
    median = col("median_price")
    return (
        lookup(lines, medians, ["sku"], spread=["row_id"], how="inner")
        .where((price > median * factor) | (price < median / factor))
        .withColumn("price_ratio", price / median)
    )


def _read_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_order_lines(spark, data_dir).where(is_priced() & isnotnull("sku"))
    return lines.withColumnRenamed("amount", "price")
