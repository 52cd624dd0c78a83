"""Product reports: size mix, order outcome rates and ABC classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    lower,
    trunc,
    try_divide,
    when,
)

from starloom.functions.status import DISPATCHED_STATUSES
from starloom.functions.values import sum_where
from starloom.models.lines import read_order_lines, sold_lines
from starloom.operators.ordered import WindowColumns
from starloom.registry import job
from starloom.reports.measures import cancel_rate, line_count, units
from starloom.storage.scratch import materialize

SIZES = ("xs", "s", "m", "l", "xl", "xxl", "3xl", "4xl", "free")
OUTCOMES = ("cancelled", "delivered", "returned", "exception")

# A product gets the first class whose threshold exceeds the unit share of higher-ranked products.
CLASS_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


@job
def size_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per category and quarter, pivoted by size, for purchasing decisions."""
    size = lower("size")
    lines = sold_lines(spark, data_dir)
    lines = lines.withColumn("size", when(size.isin(*SIZES), size).otherwise("other"))
    return lines.groupBy(
        "category", trunc("order_date", "quarter").alias("order_quarter")
    ).agg(
        *[
            sum_where(col("size") == s, "quantity").alias(f"units_{s}")
            for s in (*SIZES, "other")
        ],
        F.sum("quantity").alias("units_total"),
    )


@job
def style_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order outcome counts and cancellation and return rates for each style.

    The return rate is returned lines over dispatched lines. A return_index of 1 means the style
    matches the overall return rate.
    """
    status = col("order_status")
    style_outcomes = (
        read_order_lines(spark, data_dir)
        .groupBy("style")
        .agg(
            line_count(),
            *[
                count_if(status == outcome).alias(f"{outcome}_lines")
                for outcome in OUTCOMES
            ],
            cancel_rate(),
            count_if(status.isin(*DISPATCHED_STATUSES)).alias("dispatched"),
        )
    )
    style_outcomes = materialize(style_outcomes, "style-outcomes")
    return_rate = try_divide("returned_lines", "dispatched")
    overall_rate = style_outcomes.agg(
        try_divide(F.sum("returned_lines"), F.sum("dispatched"))
    ).scalar()
    rates = {
        "return_rate": return_rate,
        "return_index": try_divide(return_rate, overall_rate),
    }
    return style_outcomes.withColumns(rates).drop("dispatched")


@job
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold and assign ABC classes (fast, medium and slow movers)."""
    lines = sold_lines(spark, data_dir).where("sku IS NOT NULL")
    sales = lines.groupBy("sku").agg(units()).where("units > 0")
    ranked = WindowColumns(
        [desc("units"), "sku"],
        running={"rank": lit(1), "through": col("units")},
        total={"all_units": col("units")},
    ).in_slices(sales)
    class_exprs = [
        when(expr(f"100BD * (through - units) < {percentage}BD * all_units"), name)
        for name, percentage in CLASS_PERCENTAGES.items()
    ]
    return ranked.select(
        "sku",
        "units",
        "rank",
        expr("through / all_units AS cumulative_share"),
        coalesce(*class_exprs).alias("abc_class"),
    )
