"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and is committed by a small version file that lists it. Readers
never see partial writes, and long-running reads are isolated from later writes. A failed write
cleans up its own folder. Nothing else is overwritten or deleted; `unused_folders` lists what a
retention job can remove. A table supports only one writer at a time.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from starloom.functions.values import row_hash
from starloom.operators.dedupe import first_per_key
from starloom.operators.frames import union_all
from starloom.operators.keyed import join_on
from starloom.operators.membership import prefilter_by_keys
from starloom.storage import files
from starloom.storage.buckets import (
    COMPRESSION,
    KEY_HASH,
    FinalTransform,
    read_buckets,
    unchanged,
    write_buckets,
)
from starloom.storage.scratch import materialize

# Each merged row carries a delete marker and the number of the version it was merged into.
TOMBSTONE_COLUMN = "_removed"
WRITE_SEQUENCE_COLUMN = "_written"

# Compact the newest folders once their total row count reaches this multiple of the largest one.
# This limits write amplification: a row is rewritten only when the table grows by this factor.
FOLD_GROWTH = 8


@dataclass(frozen=True)
class Version:
    """A table snapshot. `notes` holds writer metadata that is committed with the data.

    With a `key`, rows in later folders supersede rows with the same key in earlier folders.
    With `by_partition`, each folder holds one partition, which is overwritten as a whole.
    `added_rows` holds the row count of each folder added after the first.
    The first `loose_folders` folders are unbucketed.
    """

    number: int
    schema: dict
    folders: list[str]
    key: list[str]
    notes: dict
    by_partition: bool = False
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0
    added_rows: list[int] = field(default_factory=list)
    loose_folders: int = 0

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def followed_by(self, folders: list[str], notes: Mapping | None) -> "Version":
        notes = {**self.notes, **(notes or {})}
        return replace(self, number=self.number + 1, folders=folders, notes=notes)


class Table:
    """A versioned table stored in `folder`.

    Pass `key` to create a table that supports merges and is bucketed by that key. An append-only
    table can be bucketed by the `bucket_by` columns to support lookups on them.
    `options` are the Parquet writer options for unbucketed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        options: Mapping | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.bucket_by = list(key or bucket_by)
        self.options = dict(options or {})

    def version(self) -> Version | None:
        """Return the published version, or None if no write has been committed."""
        record = files.read_latest_record(self.spark, f"{self.folder}/versions")
        return Version(**record) if record else None

    def published(self) -> Version:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table has been published at {self.folder}")
        return version

    def exists(self) -> bool:
        return self.version() is not None

    def notes(self) -> dict:
        version = self.version()
        return version.notes if version else {}

    def path(self, folder: str) -> str:
        return f"{self.folder}/data/{folder}"

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders left by earlier versions or unpublished writes."""
        version = self.version()
        referenced = (
            {folder.partition("/")[0] for folder in version.folders}
            if version
            else set()
        )
        all_folders = files.list_folder(self.spark, self.path(""))
        return [self.path(folder) for folder in all_folders if folder not in referenced]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a staged version, or the published version by default."""
        version = version or self.published()
        if not version.key or len(version.folders) == 1:
            return self._scan(version.struct, version.folders)
        return _drop_tombstones(
            _get_latest_records(self._scan_buckets(version, version.folders), version)
        )

    def read_partitions(self, column: str, values: Iterable[str]) -> DataFrame:
        """Read the given partitions written by `replace_partitions`, pruning all others."""
        version = self.published()
        partitions = {f"{column}={value}" for value in values}
        folders = [
            folder
            for folder in version.folders
            if folder.partition("/")[2] in partitions
        ]
        return self._scan(version.struct, folders)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match `keys` on the bucket columns.

        The keys are shuffled to match the bucketing. Only matching table rows are shuffled.
        """
        version = self.published()
        keys = keys.select(version.bucket_by)
        candidates_df = self.rows_near(keys, version)
        if version.loose_folders:
            # Otherwise Spark runs the join before the filter and shuffles every unbucketed row.
            candidates_df = materialize(candidates_df, "near-rows")
        return join_on(candidates_df, keys, keys.columns, "left_semi")

    def rows_near(self, keys: DataFrame, version: Version | None = None) -> DataFrame:
        """Return a superset of `rows_for`, for callers that do their own exact key match.

        No table rows are shuffled. Unbucketed rows are prefiltered with a Bloom filter.
        """
        version = version or self.published()
        keys = keys.select(version.bucket_by)
        candidate_dfs = []
        if unbucketed_folders := version.folders[: version.loose_folders]:
            candidate_dfs.append(
                prefilter_by_keys(self._scan(version.struct, unbucketed_folders), keys)
            )
        if bucketed_folders := version.folders[version.loose_folders :]:
            hashes_df = keys.select(row_hash(*keys.columns).alias(KEY_HASH)).distinct()
            bucketed_df = self._scan_buckets(version, bucketed_folders)
            bucketed_df = bucketed_df.join(
                hashes_df.hint("shuffle_hash"), KEY_HASH, "left_semi"
            )
            candidate_dfs.append(
                _drop_tombstones(_get_latest_records(bucketed_df, version))
            )
        return union_all(candidate_dfs)

    def stage(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        partition_by: Sequence[str] = (),
        finish: FinalTransform = unchanged,
        loose: bool = False,
    ) -> Version:
        """Write the next version of the table without publishing it.

        `finish` transforms rows into their stored form after the bucketing shuffle, so derived
        columns are not shuffled. It must not modify the bucket columns.

        With `loose`, the write skips the shuffle and the rows stay unbucketed until `compact`.
        """
        if loose and self.key:
            raise ValueError(
                "a table that rows are merged into keeps all of them in buckets"
            )
        staged = self._next_version(finish(rows).schema, notes)
        layout = replace(staged, bucket_by=[]) if loose else staged
        folder = self._write(rows, layout, partition_by, finish)
        return replace(staged, folders=[folder], loose_folders=int(loose))

    def stage_where(
        self, rows: DataFrame, is_valid: Column, columns: Sequence[str]
    ) -> tuple[Version, DataFrame]:
        """Stage the given columns of the rows that satisfy `is_valid`.

        A single write partitions valid and invalid rows into two folders. Returns the staged
        version and all written rows and columns, so rejects can be reported without recomputation.
        """
        staged = self._next_version(rows.select(*columns).schema)
        folder = self._write(rows.withColumn("fit", is_valid), staged, ["fit"])
        files.make_folder(self.spark, self.path(f"{folder}/fit=true"))
        return replace(staged, folders=[f"{folder}/fit=true"]), self._scan(
            rows.schema, [folder]
        )

    def publish(self, version: Version) -> None:
        files.add_record(
            self.spark, f"{self.folder}/versions", version.number, asdict(version)
        )

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        partition_by: Sequence[str] = (),
        finish: FinalTransform = unchanged,
        loose: bool = False,
    ) -> None:
        self.publish(self.stage(rows, notes, partition_by, finish, loose))

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Append rows, creating the table if needed. Rows and `notes` are committed atomically."""
        if current := self.version():
            self._add(
                current, self._write(rows.select(current.struct.names), current), notes
            )
        else:
            self.replace(rows, notes)

    def append_staged(self, staged: Version, notes: Mapping | None = None) -> None:
        """Publish staged rows as an append instead of an overwrite."""
        if current := self.version():
            self._add(current, *staged.folders, notes)
        else:
            self.publish(replace(staged, notes=dict(notes or {})))

    def merge(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        remove_where: Column | None = None,
    ) -> None:
        """Upsert `rows` by key, deleting those that match `remove_where`. Keys must be unique.

        Changes are written to a new folder without reading the existing rows (merge-on-read).
        """
        flagged_df = rows.withColumn(
            TOMBSTONE_COLUMN, lit(False) if remove_where is None else remove_where
        )
        if current := self.version():
            changes_df = flagged_df.selectExpr(
                *current.struct.names,
                TOMBSTONE_COLUMN,
                f"{current.number}L AS {WRITE_SEQUENCE_COLUMN}",
            )
            self._add(current, self._write(changes_df, current), notes)
        else:
            self.replace(_drop_tombstones(flagged_df), notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        column: str,
        values: Iterable[str],
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the `<column>=<value>` partitions with those of `rows`, keeping all others.

        Unlike a dynamic partition overwrite, this also clears listed partitions with no new rows.
        `column` is used only in folder names and is not part of the table schema.
        """
        schema = rows.drop(column).schema.jsonValue()
        current = self.version() or Version(0, schema, [], [], {}, by_partition=True)
        new_folder = self._write(rows, current, [column])
        new_partitions = [
            name
            for name in files.list_folder(self.spark, self.path(new_folder))
            if "=" in name
        ]
        overwritten = {*new_partitions, *(f"{column}={value}" for value in values)}
        retained = [
            folder
            for folder in current.folders
            if folder.partition("/")[2] not in overwritten
        ]
        self.publish(
            current.followed_by(
                [*retained, *(f"{new_folder}/{name}" for name in new_partitions)], notes
            )
        )

    def compact(self) -> None:
        """Compact an incrementally written table into one folder, a bucket per shuffle partition."""
        current = self.published()
        if current.loose_folders or (
            len(current.folders) > 1 and not current.by_partition
        ):
            table = Table(self.spark, self.folder, current.key, current.bucket_by)
            table.replace(self.read(current), current.notes)

    def _add(self, current: Version, folder: str, notes: Mapping | None) -> None:
        """Publish an additional folder, compacting the newest folders if they reach the threshold."""
        folders = [*current.folders, folder]
        row_counts = [*current.added_rows, self._count(current, folder)]
        if num_to_compact := _count_folders_to_compact(row_counts):
            compacted = self._write(
                _get_latest_records(
                    self._scan_buckets(current, folders[-num_to_compact:]), current
                ),
                current,
            )
            folders[-num_to_compact:], row_counts[-num_to_compact:] = [compacted], [
                self._count(current, compacted)
            ]
        self.publish(
            replace(current.followed_by(folders, notes), added_rows=row_counts)
        )

    def _next_version(
        self, schema: StructType, notes: Mapping | None = None
    ) -> Version:
        current = self.version()
        return Version(
            number=current.number + 1 if current else 1,
            schema=schema.jsonValue(),
            folders=[],
            key=self.key,
            notes=dict(notes or {}),
            bucket_by=self.bucket_by,
            buckets=int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def _write(
        self,
        rows: DataFrame,
        layout: Version,
        partition_by: Sequence[str] = (),
        finish: FinalTransform = unchanged,
    ) -> str:
        with files.whole_folder(self.spark, self.path("")) as folder:
            if layout.bucket_by:
                write_buckets(
                    rows, self.path(folder), layout.bucket_by, layout.buckets, finish
                )
            else:
                writer = finish(rows).write.options(
                    compression=COMPRESSION, **self.options
                )
                writer.partitionBy(*partition_by).parquet(self.path(folder))
        return folder

    def _count(self, version: Version, folder: str) -> int:
        return self._scan(version.struct, [folder]).count()

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = [self.path(folder) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths).to(schema.toNullable())

    def _scan_buckets(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Read all records in the folders in one scan, so equal keys are colocated in one task."""
        schema = version.struct.add(TOMBSTONE_COLUMN, "boolean").add(
            WRITE_SEQUENCE_COLUMN, "long"
        )
        if not version.bucket_by:
            return self._scan(schema, folders)
        pattern = self.path(f"{{{','.join(folders)}}}")
        return read_buckets(self.spark, pattern, schema, version.buckets)


def _count_folders_to_compact(row_counts: Sequence[int]) -> int:
    """Return how many of the newest folders to compact. An empty folder counts as one row."""
    total_rows = max_rows = num_to_compact = 0
    for num_folders, row_count in enumerate(reversed(row_counts), start=1):
        total_rows = total_rows + max(row_count, 1)
        max_rows = max(max_rows, row_count, 1)
        if total_rows >= FOLD_GROWTH * max_rows:
            num_to_compact = num_folders
    return num_to_compact


def _get_latest_records(rows: DataFrame, version: Version) -> DataFrame:
    """Return the latest record per key within each bucket, or all rows if there is no key."""
    if version.key:
        rows = first_per_key(
            rows, [KEY_HASH, *version.key], [desc(WRITE_SEQUENCE_COLUMN)]
        )
    return rows.drop(KEY_HASH)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
        TOMBSTONE_COLUMN, WRITE_SEQUENCE_COLUMN
    )
