"""Status history of order lines.

A line's records are its report row, which has no timestamp and sorts first, followed by its feed
rows in export order. The batch a row arrived in does not affect the ordering.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from starloom.functions.dates import hours_between
from starloom.functions.status import ORDER_STATUSES
from starloom.models.lines import LINE_KEY, clean_rows, read_order_lines
from starloom.operators.dedupe import first_per_key
from starloom.operators.gathered import Gathered
from starloom.operators.membership import filter_by_keys
from starloom.operators.ordered import WindowColumns
from starloom.registry import job
from starloom.sources.feed import (
    BATCHES_PER_STEP,
    FeedIncrement,
    iter_pending_increments,
)
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse

RECORD_ORDER = ("exported_at", "row_id")
TRACKED_COLUMNS = ("order_status", "courier_status")


def get_feed_records(feed: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    return clean_rows(feed).select(*LINE_KEY, *RECORD_ORDER, *tracked_columns)


def union_records(
    report: DataFrame, feed: DataFrame, tracked_columns: Sequence[str]
) -> Gathered:
    """Union the report and feed rows and group them by line key, without deduplicating."""
    report_records = clean_rows(report).select(*LINE_KEY, "row_id", *tracked_columns)
    records = get_feed_records(feed, tracked_columns).unionByName(
        report_records, allowMissingColumns=True
    )
    return Gathered.by(LINE_KEY, records)


def get_changed_records(records: Gathered, tracked_columns: Sequence[str]) -> Gathered:
    """Deduplicate, then keep each line's first record and any that change a tracked column.

    The previous record's tracked values are added as the `before` column.
    """
    state = struct(*tracked_columns)
    lagged = WindowColumns(RECORD_ORDER, previous={"before": state}).per_key(
        records.then(_deduplicate_records)
    )
    return lagged.then(lambda df: df.where(~col("before").eqNullSafe(state)))


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate feed rows and keep only the first report row of each line."""
    dedupe_key = [*LINE_KEY, when(isnotnull("exported_at"), col("row_id"))]
    return first_per_key(records, dedupe_key, ["row_id"])


class StatusHistory:
    """Maintains an SCD Type 2 table of line versions and the feed records they are derived from.

    Records are retained because a late-arriving one can split a version, turning later records
    that were no-ops into changes. They are bucketed by line key, with skewed keys stored separately.
    """

    def __init__(self, warehouse: Warehouse):
        self.versions = warehouse.table("status_history", (*LINE_KEY, "version"))
        self.records = warehouse.table("status_records", bucket_by=LINE_KEY)
        self.crowded_records = warehouse.table("status_records_crowded")

    def start(self, lines: DataFrame) -> None:
        """Initialize the history with version 1 of each cleaned report line."""
        null_timestamps = [
            f"CAST(NULL AS timestamp_ntz) AS {name}"
            for name in ("valid_from", "valid_to")
        ]
        columns = [
            *LINE_KEY,
            "1L AS version",
            *TRACKED_COLUMNS,
            *null_timestamps,
            "true AS is_current",
        ]
        self.versions.replace(lines.selectExpr(*columns))

    def merge(self, increment: FeedIncrement) -> None:
        """Recompute and upsert versions for only the lines in `increment`.

        Adding a record never reduces a line's version count, so no deletes are needed.
        """
        new_records = get_feed_records(increment.rows, TRACKED_COLUMNS)
        new_by_line = Gathered.by(LINE_KEY, new_records)
        self.records.append(new_by_line.ordinary)
        if new_by_line.crowded is not None:
            self.crowded_records.append(new_by_line.crowded)
        records = self._records_of(
            materialize(new_records.select(*LINE_KEY).distinct(), "touched-lines")
        )

        records_by_line = Gathered.by(LINE_KEY, materialize(records, "touched-records"))
        version_columns = WindowColumns(
            RECORD_ORDER,
            running={"version": lit(1)},
            following={"valid_to": col("exported_at")},
        )
        versions = version_columns.per_key(
            get_changed_records(records_by_line, TRACKED_COLUMNS)
        ).rows()
        validity_columns = {
            "valid_from": col("exported_at"),
            "is_current": isnull("valid_to"),
        }
        self.versions.merge(versions.withColumns(validity_columns), increment.notes)

    def _records_of(self, line_keys: DataFrame) -> DataFrame:
        records = self.records.rows_for(line_keys)
        if self.crowded_records.exists():
            skewed = self.crowded_records.read()
            records = records.unionByName(
                filter_by_keys(skewed, line_keys, LINE_KEY, spread=["row_id"])
            )
        first_versions = self.versions.rows_for(
            line_keys.selectExpr("*", "1L AS version")
        )
        report_records = first_versions.where("valid_from IS NULL").select(
            *LINE_KEY, *TRACKED_COLUMNS
        )
        return records.unionByName(report_records, allowMissingColumns=True)


@job
def order_status_history(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batches_per_step: int = BATCHES_PER_STEP,
) -> DataFrame:
    """Maintain each line's full status history, with a validity period for each version."""
    history = StatusHistory(target or Warehouse.scratch(spark))
    if not history.versions.exists():
        history.start(read_order_lines(spark, data_dir))
    feed = read_source(spark, data_dir, "report_feed")
    for increment in iter_pending_increments(
        feed, history.versions.notes(), batches_per_step
    ):
        history.merge(increment)
    return history.versions.read()


@job
def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each status transition and the mean hours before it occurs."""
    report, feed = (
        read_source(spark, data_dir, name) for name in ("sale_report", "report_feed")
    )
    tracked_columns = ["order_status"]
    status_changes = get_changed_records(
        union_records(report, feed, tracked_columns), tracked_columns
    )
    transitions = (
        WindowColumns(RECORD_ORDER, previous={"before_since": col("exported_at")})
        .per_key(status_changes)
        .rows()
        .where("before IS NOT NULL")
        .groupBy(
            expr("before.order_status AS from_status"),
            expr("order_status AS to_status"),
        )
        .agg(
            count("*").alias("moves"),
            avg(hours_between("before_since", "exported_at")).alias("mean_hours"),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return transitions.select(
        "from_status", "to_status", "moves", share.alias("share"), "mean_hours"
    )


@job
def status_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day line counts and units by status for each day in the feed.

    Each line adds a positive delta on the day it enters a status and a negative one on the day it
    leaves. Taking a running sum of the deltas avoids a cross join of lines and days.
    """
    report, feed = (
        read_source(spark, data_dir, name) for name in ("sale_report", "report_feed")
    )
    export_date = col("exported_at").cast("date").alias("as_of_date")

    def get_end_of_day_records(records: DataFrame) -> DataFrame:
        """Return each line's first report row and its latest feed row per day."""
        order_by = [
            when(isnull("exported_at"), col("row_id")),
            *map(desc, RECORD_ORDER),
        ]
        return first_per_key(
            records.select("*", export_date), [*LINE_KEY, "as_of_date"], order_by
        )

    next_date = lead("as_of_date").over(
        Window.partitionBy(*LINE_KEY).orderBy("as_of_date")
    )
    status_intervals = (
        union_records(report, feed, ["order_status", "quantity"])
        .then(get_end_of_day_records)
        .rows()
        .withColumn("left_on", next_date)
        .groupBy("order_status", "as_of_date", "left_on")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    )

    measures = ("line_count", "units")
    unpivot_expr = "stack(2, as_of_date, 1, left_on, -1) AS (as_of_date, sign)"
    deltas = status_intervals.selectExpr("order_status", *measures, unpivot_expr)
    all_statuses = explode(lit(list(ORDER_STATUSES))).alias("order_status")
    date_spine = feed.select(export_date).distinct().select("as_of_date", all_statuses)
    running_window = Window.partitionBy("order_status").orderBy("as_of_date")
    return (
        deltas.where("sign > 0 OR as_of_date IS NOT NULL")
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of_date", "order_status")
        .agg(*[F.sum(col(name) * col("sign")).alias(name) for name in measures])
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .where("as_of_date IS NOT NULL AND line_count > 0")
    )
