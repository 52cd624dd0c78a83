"""Order line durations: from shipped to delivered, and from pending to any other status.

Both match a line's first opening event to the first closing event at or after it. The state store
holds each line's first opening event and its first and last closing times. That is sufficient
unless the opening falls between the two, so only those lines need a lookup in the closings table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from starloom.functions.dates import hours_between
from starloom.models.lines import LINE_KEY, clean_rows
from starloom.operators.keyed import anti_join
from starloom.operators.membership import filter_by_keys
from starloom.registry import job
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table
from starloom.storage.warehouse import Warehouse
from starloom.streaming.jobs import Batch, StreamJob, read_feed_stream

DELIVERIES_TABLE = "live_delivery_times"
STALLED_TABLE = "live_stalled_lines"


def aggregate_line_states(
    events_df: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events into one bounded-size row per line, plus one per distinct `closing` time."""
    is_opening = col("opens")
    event_time = col("exported_at")
    closing_time = explode(
        array_distinct(array(lit(None), when(~is_opening, event_time)))
    )
    opening_event = struct(event_time.alias("opened_at"), "row_id", *detail_columns)
    return (
        events_df.withColumn("closing", closing_time)
        .groupBy(*LINE_KEY, "closing")
        .agg(
            F.min(when(is_opening, opening_event)).alias("opening"),
            F.min(when(~is_opening, event_time)).alias("first_closing"),
            F.max(when(~is_opening, event_time)).alias("last_closing"),
            F.max(event_time).alias("last_notice"),
        )
    )


def get_first_spans(batch: Batch, closings_table: Table) -> DataFrame:
    """Return opened_at, closed_at and details for each opened line in a materialized state batch.

    Also appends the batch's closing times to `closings_table`, unless already committed.
    """
    states_df = batch.rows.dropna(subset=LINE_KEY)
    if batch.is_due_for(closings_table):
        # Parquet statistics can skip old files on a date column, but not on a timestamp_ntz.
        new_closings_df = states_df.selectExpr(
            *LINE_KEY, "closing", "date(closing) AS day"
        )
        closings_table.append(new_closings_df.dropna(), batch.notes)
    lines_df = states_df.where("closing IS NULL AND opening IS NOT NULL").select(
        "*", "opening.*"
    )
    spans_df = lines_df.selectExpr(
        "*", "if(first_closing < opened_at, NULL, first_closing) AS closed_at"
    )

    unresolved_df = lines_df.where(
        "first_closing < opened_at AND opened_at <= last_closing"
    )
    (min_day,) = unresolved_df.agg(F.min("opened_at").cast("date")).first()
    if min_day is None:
        return spans_df
    recent_df = closings_table.read().where(col("day") >= min_day)
    resolved_df = (
        filter_by_keys(
            recent_df,
            unresolved_df.select(*LINE_KEY, "opened_at"),
            LINE_KEY,
            spread=["closing"],
        )
        .where("closing >= opened_at")
        .groupBy(*LINE_KEY)
        .agg(F.min("closing").alias("found"))
    )
    joined_df = spans_df.join(resolved_df, list(LINE_KEY), "left")
    return joined_df.withColumn("closed_at", coalesce("closed_at", "found"))


def create_delivery_time_job(
    warehouse: Warehouse, feed_df: DataFrame, max_days: int = 14
) -> StreamJob:
    """Create a job that tracks lines delivered within `max_days` of first being shipped."""
    closings_table = warehouse.table(f"{DELIVERIES_TABLE}_closings")
    deliveries_table = warehouse.table(DELIVERIES_TABLE, LINE_KEY)

    def write_batch(batch: Batch) -> None:
        spans_df = get_first_spans(batch.stored(), closings_table).where(
            "first_closing IS NOT NULL"
        )
        delivery_times_df = spans_df.select(
            *LINE_KEY,
            col("opened_at").alias("shipped_at"),
            col("closed_at").alias("delivered_at"),
            hours_between("opened_at", "closed_at").alias("transit_hours"),
            col("ship_service_level").alias("service_level"),
        )
        is_unmatched = expr(f"(transit_hours <= {24 * max_days}) IS NOT TRUE")
        deliveries_table.merge(delivery_times_df, remove_where=is_unmatched)

    events_df = (
        clean_rows(feed_df)
        .dropna(subset=LINE_KEY)
        .where("order_status IN ('shipped', 'delivered')")
        .withColumn("opens", expr("order_status = 'shipped'"))
    )
    states_df = aggregate_line_states(events_df, ["ship_service_level"])
    return StreamJob(warehouse, DELIVERIES_TABLE, states_df, write_batch, "update")


def create_stall_alert_job(
    warehouse: Warehouse, feed_df: DataFrame, max_hours: int = 48
) -> StreamJob:
    """Create a job that keeps an alert for each line that is or was pending for over `max_hours`.

    The current time is the latest export time seen. Pending lines still within the limit are kept
    in a separate table, which each batch rechecks as event time advances.
    """
    closings_table = warehouse.table(f"{STALLED_TABLE}_closings")
    pending_table = warehouse.table(f"{STALLED_TABLE}_waiting")
    alerts_table = warehouse.table(STALLED_TABLE, LINE_KEY)

    def write_batch(batch: Batch) -> None:
        batch = batch.stored()
        previous_max_time = lit(alerts_table.notes().get("clock")).cast("timestamp_ntz")
        (max_event_time,) = batch.rows.agg(
            greatest(F.max("last_notice"), previous_max_time).cast("string")
        ).first()
        pending_until = coalesce("moved_at", lit(max_event_time).cast("timestamp_ntz"))
        is_within_limit = pending_until <= expr(
            f"pending_since + INTERVAL {max_hours} HOURS"
        )

        spans_df = get_first_spans(batch, closings_table).selectExpr(
            *LINE_KEY,
            "opened_at AS pending_since",
            "closed_at AS moved_at",
            "closed_at IS NULL AS still_pending",
        )
        spans_df = materialize(spans_df, "spans")
        pending_df = (
            pending_table.read() if pending_table.exists() else spans_df.limit(0)
        )
        unchanged_df = anti_join(pending_df, spans_df, LINE_KEY)
        alerts_table.merge(
            spans_df.unionByName(unchanged_df.where(~is_within_limit)),
            {"clock": max_event_time},
            is_within_limit,
        )
        pending_table.replace(
            spans_df.unionByName(unchanged_df).where(
                is_within_limit & col("still_pending")
            )
        )

    events_df = clean_rows(feed_df).withColumn(
        "opens", expr("order_status = 'pending'")
    )
    return StreamJob(
        warehouse,
        STALLED_TABLE,
        aggregate_line_states(events_df),
        write_batch,
        "update",
    )


@job
def stream_delivery_times(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Compute each line's transit time by matching its shipping and delivery events."""
    feed_df = read_feed_stream(spark, data_dir, files_per_trigger)
    return create_delivery_time_job(
        target or Warehouse.scratch(spark), feed_df
    ).catch_up()


@job
def stream_stalled_lines(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Alert on lines that stay pending for over 48 hours. Late data can retract an alert."""
    feed_df = read_feed_stream(spark, data_dir, files_per_trigger)
    return create_stall_alert_job(
        target or Warehouse.scratch(spark), feed_df
    ).catch_up()
