"""Incremental upserts into the star schema, keeping the latest version of each line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from starloom.incremental.versions import get_newer_lines
from starloom.models.dimensions import CHANNEL, DIMENSIONS, ORDER_STATUS, Dimension
from starloom.models.facts import (
    FACT,
    FACT_COLUMNS,
    FACT_KEY,
    fact_key,
    with_foreign_keys,
)
from starloom.models.lines import (
    LINE_KEY,
    clean_rows,
    read_lines_with_states,
    get_latest_lines,
)
from starloom.models.states import resolve_states
from starloom.operators.keyed import anti_join
from starloom.registry import job
from starloom.session import run_concurrently
from starloom.sources.feed import (
    BATCHES_PER_STEP,
    FeedIncrement,
    iter_pending_increments,
)
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table
from starloom.storage.warehouse import Warehouse

# Low-cardinality dimensions, whose keys compress better in a shuffle than their source columns.
KEYED_BEFORE_SHUFFLE = (CHANNEL, ORDER_STATUS)


class CurrentStar:
    """Maintains the current_<mart> tables. The fact has one row per line, with its own status key."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.fact = warehouse.table(f"current_{FACT}", LINE_KEY)

    def dimension(self, dimension: Dimension) -> Table:
        return self.warehouse.table(
            f"current_{dimension.name}", bucket_by=dimension.natural_key
        )

    def start(self, lines: DataFrame) -> None:
        """Initialize the dimension and fact tables from the cleaned report lines."""
        lines = materialize(lines, "lines")
        self._add_members(lines)
        lines = with_foreign_keys(lines, KEYED_BEFORE_SHUFFLE).withColumn(
            "from_feed", lit(False)
        )
        unkeyed_dimensions = [
            dim for dim in DIMENSIONS if dim not in KEYED_BEFORE_SHUFFLE
        ]
        self.fact.replace(
            lines,
            finish=lambda shuffled: _build_fact_rows(shuffled, unkeyed_dimensions),
        )

    def merge(self, increment: FeedIncrement, state_mapping: DataFrame) -> None:
        """Upsert new and changed lines, loading dimensions first to preserve referential integrity.

        Every line version contributes dimension members, with attributes from the first row of the
        earliest batch, so the dimensions are also independent of how the feed is split into increments.
        """
        rows = resolve_states(clean_rows(increment.rows), state_mapping)
        self._add_members(rows.withColumn("row_id", struct("batch_no", "row_id")))
        incoming = materialize(get_latest_lines(rows), "offered-lines")
        self.fact.merge(
            _build_fact_rows(get_newer_lines(self.fact, incoming)), increment.notes
        )

    def _add_members(self, lines: DataFrame) -> None:
        def append_new_members(dimension: Dimension) -> None:
            table = self.dimension(dimension)
            members = dimension.build(lines)
            if table.exists():
                members = materialize(members, "offered-members")
                members = anti_join(
                    members, table.rows_for(members), dimension.natural_key
                )
            table.append(members)

        run_concurrently(
            self.warehouse.spark, append_new_members, DIMENSIONS, len(DIMENSIONS)
        )


def _build_fact_rows(
    lines: DataFrame, unkeyed_dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    keyed_lines = with_foreign_keys(lines, unkeyed_dimensions).withColumn(
        FACT_KEY, fact_key()
    )
    return keyed_lines.select(*FACT_COLUMNS, "sku", "row_id", "from_feed")


@job
def upsert_fact_sales(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batches_per_step: int = BATCHES_PER_STEP,
) -> DataFrame:
    """Upsert the feed into the fact table. A late-arriving batch never overwrites a newer version."""
    star = CurrentStar(target or Warehouse.scratch(spark))
    if not star.fact.exists():
        star.start(read_lines_with_states(spark, data_dir))
    feed = read_source(spark, data_dir, "report_feed")
    for increment in iter_pending_increments(feed, star.fact.notes(), batches_per_step):
        star.merge(increment, read_source(spark, data_dir, "state_mapping"))
    return star.fact.read().drop("from_feed")
