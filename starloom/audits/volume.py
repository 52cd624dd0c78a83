"""Daily volume anomaly detection for incomplete or inflated exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, when, year

from starloom.functions.values import sum_where
from starloom.models.lines import read_order_lines
from starloom.operators.frames import explode_day_offsets
from starloom.quality.declared import FIRST_YEAR
from starloom.registry import job
from starloom.storage.scratch import materialize


def detect_volume_anomalies(
    lines: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Find days whose line count is more than `factor` times above or below the trailing mean.

    Days without lines count as 0. No alert is raised if the mean is below one line per day.
    """
    dated_lines = lines.where(year("order_date") >= FIRST_YEAR)
    daily_counts = materialize(dated_lines.groupBy("order_date").count(), "daily-lines")
    first_day = daily_counts.agg(date_add(F.min("order_date"), baseline_days)).scalar()
    last_day = daily_counts.agg(F.max("order_date")).scalar()

    is_current_day = col("days_ago") == 0
    # Scale both sides by baseline_days so the comparison uses integer arithmetic.
    scaled_count = col("line_count") * baseline_days
    baseline_total = col("lines_before")
    alert = when(scaled_count * factor < baseline_total, "low").when(
        scaled_count > baseline_total * factor, "high"
    )
    return (
        explode_day_offsets(daily_counts, "order_date", range(baseline_days + 1))
        .where(col("order_date").between(first_day, last_day))
        .groupBy("order_date")
        .agg(
            sum_where(is_current_day, "count").alias("line_count"),
            sum_where(~is_current_day, "count").alias("lines_before"),
        )
        .where((baseline_total >= baseline_days) & alert.isNotNull())
        .withColumns({"baseline": baseline_total / baseline_days, "alert": alert})
        .drop("lines_before")
    )


@job
def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days, including missing ones, with under half or over twice the baseline line count."""
    return detect_volume_anomalies(read_order_lines(spark, data_dir))
