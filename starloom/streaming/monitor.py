"""Streaming data quality monitoring for the feed.

Duplicates can arrive at any time, so seen rows must be tracked indefinitely. Each counter is a
bitmap with one bit per row_index, split into 64-bit words. Setting a bit is idempotent, so
duplicates collapse before the shuffle without a separate deduplication step.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    datediff,
    expr,
    lit,
    shiftright,
    when,
    window,
)

from starloom.quality.declared import get_rules_for_models
from starloom.quality.freshness import ERROR_AFTER_DAYS, WARN_AFTER_DAYS
from starloom.registry import job
from starloom.storage.warehouse import Warehouse
from starloom.streaming.jobs import Batch, StreamJob, read_feed_stream

MONITOR_TABLE = "live_quality"
BITMAPS_TABLE = "live_quality_marks"

# Maps each report column with a declared data test to its counter name.
COUNTERS = {
    "order_id": "null_order_id",
    "order_date": "null_order_date",
    "sku": "null_sku",
    "currency": "bad_currency",
    "ship_country": "bad_country",
}


def build_quality_bitmaps(
    feed_df: DataFrame, window_duration: str = "6 hours"
) -> DataFrame:
    """Build bitmaps of all, failing and stale rows, per export time window and word index."""
    failure_conditions = {
        COUNTERS[rule.column]: rule.is_suspect()
        for rule in get_rules_for_models("sale_report")
    }
    age_days = datediff(col("exported_at").cast("date"), "order_date")
    conditions = {
        "row_count": lit(True),
        **failure_conditions,
        "failing_rows": reduce(or_, failure_conditions.values()),
        **{
            f"older_than_{days}_days": age_days > days
            for days in (WARN_AFTER_DAYS, ERROR_AFTER_DAYS)
        },
    }
    word_index = shiftright("row_index", 6)
    bit_mask = expr("shiftleft(1L, int(row_index & 63))")
    bitmaps_df = feed_df.groupBy(
        window("exported_at", window_duration), word_index.alias("word")
    ).agg(
        *[
            bit_or(when(condition, bit_mask).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    return bitmaps_df.select(
        col("window.start").alias("window_start"), "word", *conditions
    )


def counts_by_window(bitmaps_df: DataFrame) -> DataFrame:
    """Convert the output of `build_quality_bitmaps` to row counts per counter and window."""
    counter_columns = bitmaps_df.drop("window_start", "word").columns
    return bitmaps_df.groupBy("window_start").agg(
        *[F.sum(bit_count(name)).alias(name) for name in counter_columns]
    )


def create_quality_monitor_job(warehouse: Warehouse, feed_df: DataFrame) -> StreamJob:
    """Create a job that upserts changed bitmap words and recounts the affected windows.

    Each word is stored with its day so that Parquet statistics can skip files for earlier days.
    """
    bitmaps_table = warehouse.table(BITMAPS_TABLE, ["day", "window_start", "word"])
    counts_table = warehouse.table(MONITOR_TABLE, ["window_start"])

    def write_batch(batch: Batch) -> None:
        changes_df = batch.stored().rows.withColumn(
            "day", col("window_start").cast("date")
        )
        bitmaps_table.merge(changes_df)
        (min_day,) = changes_df.agg(F.min("day")).first()
        recent_df = bitmaps_table.read().where(col("day") >= lit(min_day)).drop("day")
        affected_windows_df = changes_df.select("window_start").distinct()
        counts_table.merge(
            counts_by_window(recent_df).join(affected_windows_df, "window_start")
        )

    return StreamJob(
        warehouse, MONITOR_TABLE, build_quality_bitmaps(feed_df), write_batch, "update"
    )


@job
def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the source tests and freshness checks on the feed in six-hour windows."""
    feed_df = read_feed_stream(spark, data_dir, files_per_trigger)
    return create_quality_monitor_job(
        target or Warehouse.scratch(spark), feed_df
    ).catch_up()
