"""Imputation of unit prices missing from the export, which cleaning would otherwise set to 0."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayofmonth,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from starloom.functions.dates import month_start
from starloom.functions.values import is_finite
from starloom.models.lines import read_raw_lines
from starloom.operators.lookup import lookup
from starloom.operators.ordered import compute_lower_medians
from starloom.registry import job
from starloom.storage.scratch import materialize

# Grouping keys for a line's peers, from the most specific to the global fallback.
PEER_GROUPS = (
    ("sku", "month", "b2b"),
    ("style", "month"),
    ("sku",),
    ("style",),
    ("category",),
    (),
)
FEATURE_COLUMNS = ("sku", "style", "category", "month", "b2b")

# With fewer prices than this, a single mistyped price could become the median.
MIN_PEERS = 3

# Default estimate when no line has a price.
FALLBACK_PRICE = 1.0

HOLDOUT_DAY = 15


def estimate_prices(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    """Replace FEATURE_COLUMNS with estimated_price in `predict_df`, which must have a row_id.

    The estimate is the median price of the most specific peer group with enough lines in `train_df`.
    """
    price_counts = train_df.groupBy(*FEATURE_COLUMNS, "price").agg(
        count("*").alias("lines")
    )
    peer_prices = price_counts.select(_explode_peer_groups(), "price", "lines").dropna()
    medians = materialize(
        compute_lower_medians(peer_prices, ["peers"], "price", weight="lines"),
        "peer-prices",
    )

    passthrough_columns = predict_df.drop(*FEATURE_COLUMNS).columns
    candidates = predict_df.select(*passthrough_columns, _explode_peer_groups()).where(
        "peers IS NOT NULL"
    )
    joined = lookup(candidates, medians, ["peers"], spread=["row_id"])
    is_small_sample = (col("value_count") < MIN_PEERS).cast("int")
    best_median = min_by("median", col("width") + len(PEER_GROUPS) * is_small_sample)
    estimate = coalesce(best_median, lit(FALLBACK_PRICE))
    return joined.groupBy(*passthrough_columns).agg(estimate.alias("estimated_price"))


def _explode_peer_groups() -> Column:
    """Explode to one row per peer group: its index (`width`) and key hash, null if any key is null."""
    group_hashes = []
    for level, columns in enumerate(PEER_GROUPS):
        all_not_null = " AND ".join(
            ["true", *(f"{name} IS NOT NULL" for name in columns)]
        )
        group_hashes.append(when(expr(all_not_null), xxhash64(lit(level), *columns)))
    return posexplode(array(*group_hashes)).alias("width", "peers")


@job
def estimate_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, and estimate a holdout set of one day per month to measure accuracy."""
    price = F.abs("amount")
    price = when((price > 0) & is_finite(price), price)
    is_holdout = price.isNotNull() & (dayofmonth("order_date") == HOLDOUT_DAY)
    role = when(isnull("amount"), "missing").when(is_holdout, "holdout")
    lines = (
        read_raw_lines(spark, data_dir)
        .withColumns(
            {"category": lower("category"), "month": month_start("order_date")}
        )
        .withColumnRenamed("row_index", "row_id")
        .select("row_id", role.alias("role"), price.alias("price"), *FEATURE_COLUMNS)
    )
    lines = materialize(lines, "line-prices")
    predict_df = lines.where("role IS NOT NULL").withColumnRenamed(
        "price", "actual_price"
    )
    return estimate_prices(
        lines.where("role IS NULL AND price IS NOT NULL"), predict_df
    )
