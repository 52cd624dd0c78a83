"""Audits of the rows changed or dropped when the raw report is cleaned into order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lower

from starloom.functions.dates import month_start
from starloom.functions.status import status_class
from starloom.functions.values import changed_columns
from starloom.models.lines import LINE_KEY, first_rows
from starloom.models.staging import UNUSED_COLUMN
from starloom.operators.keyed import prefix_columns
from starloom.operators.lookup import lookup
from starloom.operators.membership import filter_by_keys
from starloom.registry import job
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize

# Predicates matching the raw rows that each cleaning rule changes.
CORRECTION_CONDITIONS = {
    "quantity_zeroed": "qty IS NULL OR qty < 0",
    "amount_defaulted": "amount IS NULL",
    "amount_flipped": "amount < 0",
    "courier_imputed": "lower(status) = 'cancelled' AND courier_status IS NULL",
    "currency_defaulted": "currency IS NULL",
    "address_defaulted": "ship_city IS NULL OR ship_state IS NULL OR ship_country IS NULL",
    "state_split": "contains(ship_state, '/')",
    "promotion_defaulted": "promotion_ids IS NULL",
    "fulfilled_by_defaulted": "fulfilled_by IS NULL",
}


@job
def status_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class each raw status maps to, to help spot new or misspelled statuses."""
    report = read_source(spark, data_dir, "sale_report")
    status_stats = report.groupBy(col("status").alias("raw_status")).agg(
        count("*").alias("row_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    order_status = status_class(lower("raw_status")).alias("order_status")
    return status_stats.select(
        "raw_status", order_status, "row_count", "first_date", "last_date"
    )


@job
def dropped_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows dropped by deduplication and the columns that differ from the kept row.

    The earliest row of each line is kept. Duplicates are detected on the key columns alone, so
    only rows with a duplicate key are compared.
    """
    report = read_source(spark, data_dir, "sale_report").drop(UNUSED_COLUMN)
    report = report.withColumnRenamed("row_index", "row_id")
    key_counts = report.groupBy(*LINE_KEY).agg(
        F.min("row_id").alias("kept_row_id"), count("*").alias("copies")
    )
    duplicate_keys = materialize(
        key_counts.where("copies > 1").drop("copies"), "repeated-lines"
    )
    duplicate_rows = filter_by_keys(report, duplicate_keys, LINE_KEY, spread=["row_id"])
    duplicate_rows = materialize(duplicate_rows, "repeated-rows")

    value_columns = [
        name for name in report.columns if name not in ("row_id", *LINE_KEY)
    ]
    kept_df = duplicate_rows.where("row_id = kept_row_id").select(
        "row_id", *value_columns
    )
    dropped_df = duplicate_rows.where("row_id != kept_row_id")
    pairs = lookup(
        dropped_df, prefix_columns(kept_df, "kept_"), ["kept_row_id"], spread=["row_id"]
    )
    differences = changed_columns(value_columns, "kept_").alias("changed_columns")
    return pairs.select("row_id", "kept_row_id", *LINE_KEY, differences)


@job
def cleaning_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each cleaning rule changes per month, to measure reliance on defaults."""
    flags = {name: expr(condition) for name, condition in CORRECTION_CONDITIONS.items()}
    lines = first_rows(
        read_source(spark, data_dir, "sale_report").withColumns(flags), "row_index"
    )
    return lines.groupBy(month_start("order_date").alias("order_month")).agg(
        count("*").alias("line_count"), *[count_if(name).alias(name) for name in flags]
    )
