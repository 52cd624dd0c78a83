"""Parquet folders in Spark's bucketed layout, which lets joins and windows avoid a shuffle.

Spark reads bucketing metadata from the catalog, so an external table is registered only while a
write runs or a scan is resolved. Dropping it removes the catalog entry but keeps the data files.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.values import row_hash, to_sql_literal

# Rows are bucketed by a hash of their key because null-safe joins cannot use bucketing.
KEY_HASH = "_key_hash"

# Hexadecimal keys make up most of a mart, and the default Snappy codec compresses them poorly.
COMPRESSION = "zstd"

FinalTransform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def write_buckets(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    buckets: int,
    finish: FinalTransform = unchanged,
) -> None:
    """Write one file per bucket, bucketed and sorted by `key`. `finish` runs after the shuffle."""
    bucketed_df = finish(rows.repartition(buckets, row_hash(*key))).withColumn(
        KEY_HASH, row_hash(*key)
    )
    writer = bucketed_df.write.bucketBy(buckets, KEY_HASH).sortBy(*key)
    with _temporary_catalog_table(rows.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=path, compression=COMPRESSION)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read the output of `write_buckets`, including the KEY_HASH column it is partitioned by."""
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}, {KEY_HASH} bigint) USING parquet "
            f"CLUSTERED BY ({KEY_HASH}) INTO {buckets} BUCKETS LOCATION {to_sql_literal(path)}"
        )
        return spark.table(name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"starloom_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
