"""Streaming sales totals that are adjusted when an order line is updated or cancelled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.incremental.accounts import SalesAggregator
from starloom.incremental.versions import join_stored_rows
from starloom.models.lines import LINE_KEY, clean_rows, get_latest_lines
from starloom.registry import job
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse
from starloom.streaming.jobs import Batch, StreamJob, read_feed_stream

TOTALS_TABLE = "live_daily_sales"
LINES_TABLE = "live_daily_sales_lines"

DAILY_SALES_AGGREGATION = SalesAggregator(
    ("order_date", "sales_channel"), {"cancelled_lines": "is_cancelled"}
)


def create_daily_sales_job(warehouse: Warehouse, feed_df: DataFrame) -> StreamJob:
    """Create a job that totals the latest lines by day and channel, retracting superseded versions.

    A streaming aggregation does not expose the value it replaced, so lines are kept in a
    bucketed table rather than in the state store.
    """
    totals_table = warehouse.table(TOTALS_TABLE, DAILY_SALES_AGGREGATION.key)
    lines_table = warehouse.table(LINES_TABLE, LINE_KEY)

    def write_batch(batch: Batch) -> None:
        incoming_df = materialize(
            DAILY_SALES_AGGREGATION.shares(get_latest_lines(clean_rows(batch.rows))),
            "offered-lines",
        )
        joined_df = join_stored_rows(lines_table, incoming_df)
        upserts_df = joined_df.where("stored_row_id IS NULL OR row_id > stored_row_id")
        if lines_table.exists():
            upserts_df = materialize(upserts_df, "newer-lines")
        # Update the totals first: once the lines are merged, the values to retract are lost.
        if batch.is_due_for(totals_table):
            totals_df = DAILY_SALES_AGGREGATION.added_up(
                upserts_df, DAILY_SALES_AGGREGATION.taken_back(upserts_df)
            )
            if totals_table.exists():
                totals_df = DAILY_SALES_AGGREGATION.added_up(
                    totals_df, totals_table.rows_for(totals_df)
                )
            totals_table.merge(
                totals_df, batch.notes, remove_where=col("line_count") == 0
            )
        lines_table.merge(upserts_df.select(incoming_df.columns), batch.notes)

    return StreamJob(warehouse, TOTALS_TABLE, feed_df, write_batch)


def daily_sales(totals_df: DataFrame) -> DataFrame:
    """Return the stored totals with one row per day and channel."""
    return DAILY_SALES_AGGREGATION.balances(totals_df, "net_value")


@job
def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Aggregate the feed's sales by order date and channel, using each line's latest version."""
    feed_df = read_feed_stream(spark, data_dir, files_per_trigger)
    return daily_sales(
        create_daily_sales_job(target or Warehouse.scratch(spark), feed_df).catch_up()
    )
