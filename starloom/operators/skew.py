"""Low-cost detection of skewed keys, which have far more rows than one task should process."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

# A key with fewer rows than this is never worth splitting.
MIN_TASK_ROWS = 10_000

BUCKETS_PER_PARTITION = 32
MAX_BUCKETS = 65_536

# A bucket is skewed if its row count exceeds this multiple of the average.
SKEW_FACTOR = 8

# Target number of rows for one task to sort and aggregate in memory.
TASK_ROWS = 250_000


def get_bucket_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(BUCKETS_PER_PARTITION * shuffle_partitions, MAX_BUCKETS)


def hash_bucket(spark: SparkSession, key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), lit(get_bucket_count(spark)))


def count_rows_per_bucket(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Return the row count for each hash bucket of `key`.

    Counting buckets rather than keys needs very little shuffle, and returns at most MAX_BUCKETS
    counts regardless of key cardinality.
    """
    return dict(rows.groupBy(hash_bucket(rows.sparkSession, key)).count().collect())


def find_skewed_buckets(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map each skewed hash bucket of `key` to the number of splits it needs."""
    return find_skewed_buckets_from_sizes(
        rows.sparkSession, count_rows_per_bucket(rows, key)
    )


def find_skewed_buckets_from_sizes(
    spark: SparkSession, sizes: dict[int, int]
) -> dict[int, int]:
    """Like `find_skewed_buckets`, but using precomputed row counts per bucket."""
    rows_per_split = max(
        SKEW_FACTOR * sum(sizes.values()) / get_bucket_count(spark), MIN_TASK_ROWS
    )
    return {
        bucket: ceil(size / rows_per_split)
        for bucket, size in sizes.items()
        if size > rows_per_split
    }


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `key`, targeting at most about TASK_ROWS rows per partition.

    Spark sizes partitions by compressed bytes, but the data is many times larger in memory. Sizing
    is therefore left to Spark only when all rows fit in a single wave of tasks.
    """
    spark = rows.sparkSession
    num_partitions = ceil(row_count / TASK_ROWS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*key)
    return rows.repartition(num_partitions, *key)
