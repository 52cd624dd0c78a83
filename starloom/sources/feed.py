"""The change feed: order lines inserted or updated since the report was exported.

Every version is a full row, and a higher row_index is newer. Rows arrive in numbered batches and
may be late or delivered more than once.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.dedupe import first_per_key
from starloom.sources.tables import SCHEMAS
from starloom.storage import files
from starloom.storage.scratch import materialize

APPLIED_BATCHES_KEY = "applied_batches"
BATCHES_PER_STEP = 1_000
BYTES_PER_TRIGGER = 64 * 1024**3


@dataclass(frozen=True)
class FeedIncrement:
    """A group of feed batches, and the table metadata to store once they have been applied."""

    rows: DataFrame
    notes: dict


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate cleaned feed rows by row_id. Rows with the same row_id are duplicates."""
    return first_per_key(feed, ["row_id"], ["batch_no"])


def append_new_feed_rows(report: DataFrame, feed: DataFrame) -> DataFrame:
    """Append deduplicated feed rows missing from the report, whose row_index may have gaps.

    The new rows are materialized, so rereading the result does not trigger a shuffle.
    """
    deduplicated = first_per_key(feed, ["row_index"], ["batch_no"])
    new_rows = deduplicated.join(report, "row_index", "left_anti").select(
        report.columns
    )
    return report.unionByName(materialize(new_rows, "added-rows"))


def iter_pending_increments(
    feed: DataFrame, metadata: Mapping, batches_per_step: int = BATCHES_PER_STEP
) -> Iterator[FeedIncrement]:
    """Yield increments of the batches not marked as applied in `metadata`, in ascending order.

    Each increment scans the stored table once, in place, so prefer few increments for a backlog.
    """
    if batches_per_step < 1:
        raise ValueError("batches_per_step must be at least 1")
    applied = metadata.get(APPLIED_BATCHES_KEY, [])
    while True:
        is_applied = " OR ".join(
            f"batch_no BETWEEN {first} AND {last}" for first, last in applied
        )
        pending = feed.where(f"NOT ({is_applied or 'false'})")
        batches = (
            pending.select("batch_no")
            .distinct()
            .orderBy("batch_no")
            .take(batches_per_step)
        )
        if batches:
            applied = _merge_ranges(
                [*applied, *([batch_no, batch_no] for (batch_no,) in batches)]
            )
            increment_df = pending.where(col("batch_no") <= batches[-1].batch_no)
            yield FeedIncrement(increment_df, {APPLIED_BATCHES_KEY: applied})
        if len(batches) < batches_per_step:
            return


def _merge_ranges(ranges: Iterable[list[int]]) -> list[list[int]]:
    """Sort disjoint ranges of batch numbers and merge adjacent ones."""
    merged = []
    for first, last in sorted(ranges):
        if merged and first == merged[-1][1] + 1:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged


def stream_feed(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the feed as a stream from the Parquet file or landing folder at `path`."""
    reader = spark.readStream.schema(SCHEMAS["report_feed"])
    if not files.is_folder(spark, path):
        # File streams require a folder or a glob pattern, so match a single file with a glob.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    return reader.options(**get_trigger_options(files_per_trigger)).parquet(path)


def get_trigger_options(files_per_trigger: int | None) -> dict[str, int]:
    """Return file stream rate limits that keep a backlog from becoming one huge micro-batch."""
    if files_per_trigger:
        return {"maxFilesPerTrigger": files_per_trigger}
    return {"maxBytesPerTrigger": BYTES_PER_TRIGGER}
