"""Checkpointed streaming jobs that write to warehouse tables and can be restarted at any point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.feed import stream_feed
from starloom.sources.tables import source_path
from starloom.storage.scratch import materialize, scratch_step
from starloom.storage.tables import Table
from starloom.storage.warehouse import Warehouse

# State is never evicted, so keep it on disk. Session settings take precedence over these defaults.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Spark replays the uncommitted batch after a restart."""

    rows: DataFrame
    number: int

    @property
    def notes(self) -> dict:
        """Commit metadata to store with each table write from this batch."""
        return {"stream_batch": self.number}

    def stored(self) -> "Batch":
        """Return a materialized copy of the batch that can be reread without recomputation."""
        return Batch(materialize(self.rows, "batch"), self.number)

    def is_due_for(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        return table.notes().get("stream_batch") != self.number


@dataclass(frozen=True)
class StreamJob:
    """A job that calls `store` to write each micro-batch of `rows` to warehouse table `name`."""

    warehouse: Warehouse
    name: str
    rows: DataFrame
    store: Callable[[Batch], None]
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.state_folder(self.name))
            .foreachBatch(self._take_in)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.warehouse.spark):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start().awaitTermination()
        if not self.warehouse.table(self.name).exists():
            self._take_in(
                self.warehouse.spark.createDataFrame([], self.rows.schema), -1
            )
        return self.warehouse.read(self.name)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_step(self.warehouse.spark):
            self.store(Batch(batch_df, batch_id))


def read_feed_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None
) -> DataFrame:
    """Read the report feed in `data_dir` as a streaming DataFrame."""
    return stream_feed(spark, source_path(data_dir, "report_feed"), files_per_trigger)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the RocksDB defaults temporarily, since a query copies the session config on start."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
