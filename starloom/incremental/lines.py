"""Incremental appends and change detection for the cleaned order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit, when

from starloom.functions.values import changed_columns
from starloom.incremental.versions import get_matching_report_lines
from starloom.models.lines import (
    LINE_COLUMNS,
    LINE_KEY,
    clean_rows,
    read_lines_with_states,
    get_latest_lines,
)
from starloom.models.states import resolve_states
from starloom.operators.dedupe import first_per_key
from starloom.operators.keyed import join_on, prefix_columns
from starloom.registry import job
from starloom.sources.feed import (
    BATCHES_PER_STEP,
    FeedIncrement,
    iter_pending_increments,
)
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table
from starloom.storage.warehouse import Warehouse

APPENDED_TABLE = "appended_lines"

# Bucketing a report needs several times the table's size in shuffle space. Reports with at least
# this many rows are written unbucketed, which costs two extra passes over each increment's keys.
MIN_LOOSE_ROWS = 1_000_000


def append_delivery(
    table: Table, increment: FeedIncrement, state_mapping: DataFrame
) -> None:
    """Append lines not yet in the table, using each line's first row in its earliest batch.

    Stored keys sort ahead of incoming rows, so a single shuffle drops both duplicates and
    existing lines.
    """
    incoming = clean_rows(increment.rows).withColumn("is_stored", lit(False))
    stored_keys = table.rows_near(incoming).select(
        *LINE_KEY, lit(True).alias("is_stored")
    )
    candidates = incoming.unionByName(stored_keys, allowMissingColumns=True)
    deduplicated = first_per_key(
        candidates, LINE_KEY, [desc("is_stored"), "batch_no", "row_id"]
    )
    new_lines = deduplicated.where(~col("is_stored")).withColumnRenamed(
        "batch_no", "added_in_batch"
    )
    table.append(resolve_states(new_lines, state_mapping), increment.notes)


@job
def append_new_lines(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batches_per_step: int = BATCHES_PER_STEP,
) -> DataFrame:
    """Append new feed lines to the cleaned table. Existing lines are never updated."""
    table = (target or Warehouse.scratch(spark)).table(
        APPENDED_TABLE, bucket_by=LINE_KEY
    )
    if not table.exists():
        null_batch = lit(None).cast("bigint")
        lines = read_lines_with_states(spark, data_dir).withColumn(
            "added_in_batch", null_batch
        )
        row_count = read_source(spark, data_dir, "sale_report").count()
        table.replace(lines, loose=row_count >= MIN_LOOSE_ROWS)
    feed = read_source(spark, data_dir, "report_feed")
    for increment in iter_pending_increments(feed, table.notes(), batches_per_step):
        append_delivery(table, increment, read_source(spark, data_dir, "state_mapping"))
    return table.read()


@job
def feed_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's net inserts and updates to the cleaned lines, listing the changed columns."""
    state_mapping = read_source(spark, data_dir, "state_mapping")
    new_lines = get_latest_lines(
        clean_rows(read_source(spark, data_dir, "report_feed"))
    )
    new_lines = materialize(
        resolve_states(new_lines, state_mapping).select(*LINE_COLUMNS), "feed-lines"
    )
    old_lines = get_matching_report_lines(
        read_source(spark, data_dir, "sale_report"), new_lines
    )
    old_lines = prefix_columns(
        resolve_states(old_lines, state_mapping), "old_", LINE_KEY
    )

    compared_columns = [
        name for name in LINE_COLUMNS if name not in ("row_id", *LINE_KEY)
    ]
    is_update = isnotnull("old_row_id")
    changes = join_on(new_lines, old_lines, LINE_KEY, "left").select(
        *LINE_KEY,
        when(is_update, "update").otherwise("insert").alias("change"),
        when(is_update, changed_columns(compared_columns, "old_")).alias(
            "changed_columns"
        ),
        col("old_order_status").alias("old_status"),
        col("order_status").alias("new_status"),
        col("old_order_value").alias("old_value"),
        col("order_value").alias("new_value"),
    )
    return changes.where("changed_columns IS DISTINCT FROM ''")
