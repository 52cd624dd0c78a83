"""Daily sales partitioned by month. Late and updated lines overwrite only the affected partitions."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, year

from starloom.incremental.accounts import SalesAggregator
from starloom.incremental.versions import get_newer_lines
from starloom.models.lines import (
    LINE_KEY,
    clean_rows,
    get_latest_lines,
    read_order_lines,
)
from starloom.registry import job
from starloom.sources.feed import (
    BATCHES_PER_STEP,
    FeedIncrement,
    iter_pending_increments,
)
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse

AFFECTED_MONTHS = "touched_months"

# `feed_lines` counts a day's lines whose current version came from the feed. `report_lines` starts
# at zero and goes negative as the feed replaces them. A month is restated while either is nonzero.
SALES_AGGREGATOR = SalesAggregator(
    ("order_date",), {"feed_lines": "from_feed", "report_lines": "NOT from_feed"}
)


class DailySales:
    """Maintains the current lines, plus their daily aggregates and totals partitioned by month.

    Each increment writes its contributions and retractions as deltas, so a month's lines are never
    reaggregated. The deltas take effect once the lines are committed. Aggregates and totals are then
    written with the same commit metadata, so the next run can recover from a failure in between.
    """

    def __init__(self, warehouse: Warehouse):
        self.bookings = warehouse.table("daily_sales_bookings")
        self.lines = warehouse.table("daily_sales_lines", LINE_KEY)
        self.accounts = warehouse.table("daily_sales_accounts")
        self.totals = warehouse.table("daily_sales")

    def start(self, lines: DataFrame) -> None:
        """Load the cleaned report lines and write their initial deltas."""
        staged = self.lines.stage(_compute_contributions(lines, from_feed=False))
        months = self._book(self.lines.read(staged).withColumn("report_lines", lit(0)))
        self.lines.publish(replace(staged, notes={AFFECTED_MONTHS: months}))

    def merge(self, increment: FeedIncrement) -> None:
        """Write the deltas for new and updated lines, then upsert those lines."""
        incoming = _compute_contributions(
            get_latest_lines(clean_rows(increment.rows)), from_feed=True
        )
        updates = get_newer_lines(self.lines, materialize(incoming, "offered-lines"))
        updates = materialize(updates, "newer-lines")
        months = self._book(updates, SALES_AGGREGATOR.taken_back(updates))
        self.lines.merge(updates, {**increment.notes, AFFECTED_MONTHS: months})

    def add_up(self) -> None:
        """Sync the affected month partitions of the aggregates and totals with the lines table."""
        metadata = self.lines.notes()
        months = metadata[AFFECTED_MONTHS]
        if self.accounts.notes() != metadata:
            stored = (
                [self.accounts.read_partitions("month", months)]
                if self.accounts.exists()
                else []
            )
            merged = SALES_AGGREGATOR.added_up(
                self.bookings.read(), *stored
            ).withColumn("month", _month_partition())
            self.accounts.replace_partitions(merged, "month", months, metadata)
        if self.totals.notes() != metadata:
            totals = _compute_daily_totals(
                self.accounts.read_partitions("month", months)
            )
            self.totals.replace_partitions(totals, "month", months, metadata)

    def _book(self, *contributions: DataFrame) -> list[str]:
        """Write an increment's aggregated deltas and return the affected months."""
        self.bookings.replace(SALES_AGGREGATOR.added_up(*contributions))
        return [
            month
            for (month,) in self.bookings.read()
            .select(_month_partition())
            .distinct()
            .collect()
        ]


def _compute_contributions(lines: DataFrame, from_feed: bool) -> DataFrame:
    return SALES_AGGREGATOR.shares(
        lines.withColumn("from_feed", lit(from_feed)), "from_feed"
    )


def _month_partition() -> Column:
    year_month = year("order_date") * 100 + F.month("order_date")
    return coalesce(year_month.cast("string"), lit("undated"))


def _compute_daily_totals(aggregates: DataFrame) -> DataFrame:
    daily_totals = SALES_AGGREGATOR.balances(aggregates, "order_value").withColumn(
        "month", _month_partition()
    )
    restated_expr = "bool_or(feed_lines != 0 OR report_lines != 0) OVER (PARTITION BY month) AS restated"
    flagged = daily_totals.selectExpr(
        "order_date", "line_count", "units", "order_value", restated_expr, "month"
    )
    return flagged.where("line_count > 0")


@job
def restate_changed_months(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batches_per_step: int = BATCHES_PER_STEP,
) -> DataFrame:
    """Apply pending feed batches to the daily sales table and return the full table."""
    sales = DailySales(target or Warehouse.scratch(spark))
    if not sales.lines.exists():
        sales.start(read_order_lines(spark, data_dir))
    sales.add_up()
    feed = read_source(spark, data_dir, "report_feed")
    for increment in iter_pending_increments(
        feed, sales.lines.notes(), batches_per_step
    ):
        sales.merge(increment)
        sales.add_up()
    return sales.totals.read()
