"""Cancellation risk model for order lines."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.functions.values import sum_where
from starloom.models.lines import POSTAL_REGION, UNKNOWN, read_order_lines
from starloom.registry import job
from starloom.storage.scratch import materialize

# Features available at order time. The source clears quantity, price and currency once a line is
# cancelled, so including them would cause target leakage.
FEATURE_EXPRESSIONS = {
    "category": "category",
    "fulfilment": "fulfilment",
    "category_by_fulfilment": "concat_ws('/', category, fulfilment)",
    "sales_channel": "sales_channel",
    "service_level": "ship_service_level",
    "size": "lower(size)",
    "b2b": "b2b",
    "promoted": f"promotion_id != '{UNKNOWN}'",
    "postal_region": POSTAL_REGION,
}
NUM_HASHED_FEATURES = 2**15

# L2 regularization strength; a feature value needs on the order of a hundred lines to overcome it.
SHRINKAGE = 10.0

FIRST_SCORED_DAY = date(2025, 1, 1)


def extract_features(lines: DataFrame) -> DataFrame:
    """Select the row ID, order date, label and features from cleaned lines."""
    features = [
        f"coalesce(string({expr}), '') AS {name}"
        for name, expr in FEATURE_EXPRESSIONS.items()
    ]
    return lines.selectExpr("row_id", "order_date", "is_cancelled", *features)


def fit_risk_model(train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on `extract_features` output and return a function that adds `risk`.

    Lines with identical features and label are aggregated into one weighted row, so the cost of
    each optimiser iteration is independent of the line count.
    """
    counts = materialize(
        train_df.groupBy(*FEATURE_EXPRESSIONS, "is_cancelled").count(), "trait-counts"
    )
    total, cancelled = counts.agg(
        F.sum("count"), sum_where(col("is_cancelled"), "count")
    ).first()
    if not cancelled or cancelled == total:
        return lambda lines: lines.withColumn("risk", lit(1.0 if cancelled else 0.0))

    hasher = FeatureHasher(
        inputCols=list(FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=SHRINKAGE / total, standardization=False, tol=1e-5
    )
    model = estimator.fit(
        hasher.transform(counts.selectExpr("*", "double(is_cancelled) AS label"))
    )
    risk = vector_to_array(col("probability"))[1]
    return lambda lines: model.transform(hasher.transform(lines)).withColumn(
        "risk", risk
    )


@job
def cancellation_risk_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on lines before `first_scored_day`; return risk and outcome for lines from that day on."""
    lines = materialize(
        extract_features(read_order_lines(spark, data_dir)), "line-traits"
    )
    is_scored = col("order_date") >= lit(first_scored_day)
    predict_risk = fit_risk_model(lines.where(~is_scored))
    return predict_risk(lines.where(is_scored)).select("row_id", "is_cancelled", "risk")
