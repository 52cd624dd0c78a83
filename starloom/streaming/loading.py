"""Exactly-once ingestion of export files from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from starloom.functions.values import sum_where
from starloom.sources.export import read_lines, rejected_lines, stage_export
from starloom.sources.feed import get_trigger_options
from starloom.storage.warehouse import Warehouse
from starloom.streaming.jobs import Batch, StreamJob

REPORT_TABLE = "live_sale_report"
REJECTED_TABLE = "live_rejected_lines"
LOG_TABLE = "live_load_log"


def create_export_load_job(
    warehouse: Warehouse, landing_folder: str, files_per_trigger: int | None = None
) -> StreamJob:
    """Create a job that appends rows to the raw table, quarantines malformed lines and logs both."""
    spark = warehouse.spark
    report_table, rejected_table, log_table = map(
        warehouse.table, (REPORT_TABLE, REJECTED_TABLE, LOG_TABLE)
    )

    def write_batch(batch: Batch) -> None:
        staged, parsed_df = stage_export(report_table, batch.rows)
        if batch.is_due_for(report_table):
            report_table.append_staged(staged, batch.notes)
        if batch.is_due_for(rejected_table):
            rejected_table.append(rejected_lines(parsed_df), batch.notes)
        if batch.is_due_for(log_table):
            log_table.append(_build_log_entries(parsed_df), batch.notes)

    reader = spark.readStream.options(**get_trigger_options(files_per_trigger))
    return StreamJob(
        warehouse, LOG_TABLE, read_lines(spark, landing_folder, reader), write_batch
    )


def load_landed_files(
    warehouse: Warehouse, landing_folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Load the files that have landed since the last run and return the load log for all files."""
    log_df = create_export_load_job(
        warehouse, landing_folder, files_per_trigger
    ).catch_up()
    # A multipart export may have log entries from several batches.
    return log_df.groupBy("file_name").agg(
        *[
            F.sum(name).alias(name)
            for name in ("loaded_rows", "rejected_lines", "units")
        ],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _build_log_entries(parsed_df: DataFrame) -> DataFrame:
    is_loaded = isnull("reason")
    loaded_date = when(is_loaded, col("order_date"))
    return parsed_df.groupBy("file_name").agg(
        count_if(is_loaded).alias("loaded_rows"),
        count("reason").alias("rejected_lines"),
        sum_where(is_loaded & isnotnull("qty"), "qty").alias("units"),
        F.min(loaded_date).alias("first_date"),
        F.max(loaded_date).alias("last_date"),
    )
