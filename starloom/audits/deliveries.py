"""Audit of feed batches for duplicate, resent and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from starloom.operators.lookup import lookup
from starloom.operators.ordered import WindowColumns
from starloom.registry import job
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize


@job
def feed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's size, time range and counts of duplicate, resent and late rows.

    row_count excludes duplicates (repeated_rows). Of the remaining rows, resent_rows also appear
    in the report, and late_rows have a row_index below the high-water mark of earlier batches.
    """
    feed = read_source(spark, data_dir, "report_feed")
    report_keys = read_source(spark, data_dir, "sale_report").selectExpr(
        "row_index", "true AS resent"
    )

    watermarks = feed.groupBy("batch_no").agg(F.max("row_index").alias("batch_end"))
    watermarks = WindowColumns(
        ["batch_no"], record={"end_before": col("batch_end")}
    ).in_slices(watermarks)
    joined_df = lookup(
        feed, materialize(watermarks, "batch-ends"), ["batch_no"], spread=["row_index"]
    )
    min_aggs = [
        F.min(name).alias(name) for name in ("batch_no", "exported_at", "end_before")
    ]
    return (
        joined_df.groupBy("row_index")
        .agg(*min_aggs, count("*").alias("count"))
        .join(report_keys, "row_index", "left")
        .groupBy("batch_no")
        .agg(
            count("*").alias("row_count"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count("resent").alias("resent_rows"),
            count_if(expr("row_index < end_before")).alias("late_rows"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )
