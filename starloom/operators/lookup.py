"""Skew-aware lookup joins, for data where one key may account for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from starloom.operators.frames import create_literal_df
from starloom.operators.keyed import join_on
from starloom.operators.skew import hash_bucket, find_skewed_buckets
from starloom.storage.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)

# Keys are ranked by row count on a log scale, so there are at most a few hundred ranks.
RANKS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Size:
    rows: int
    bytes: int

    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES


def measure_size(table: DataFrame) -> Size:
    """Estimate the in-memory size. File sizes are unreliable, as repeated strings compress well."""
    (totals,) = table.agg(
        count("*"), coalesce(F.sum(_row_bytes(table)), lit(0))
    ).collect()
    return Size(*totals)


def _row_bytes(table: DataFrame) -> Column:
    size_exprs = [f"{8 * (len(table.columns) + 2)}L"]
    for field in table.schema:
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return expr(" + ".join(size_exprs))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    sized_by: DataFrame | None = None,
    reread: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key. Key types must match.

    The table is measured and broadcast if it is small. Otherwise the keys of `rows` are counted,
    and skewed keys are salted with a hash of the `spread` columns, which should distinguish rows
    that share a key. Both sides may therefore be scanned twice. When chaining lookups, pass the
    input of the first as `sized_by`, so that its keys are counted instead of those of `rows`.

    Set `reread` if rescanning `rows` is cheaper than shuffling it. For a large table, as many of
    the most frequently looked-up keys as fit are then broadcast, and only the rest are shuffled.

    `how` is left, inner, left_semi or left_anti.
    """
    if measure_size(table).fits_broadcast():
        return join_on(rows, broadcast(table), key, how, nulls_match)
    shuffle_join = partial(
        shuffled_lookup, key=key, spread=spread, how=how, nulls_match=nulls_match
    )
    sizing_df = rows if sized_by is None else sized_by
    hot_hashes = (
        _find_hot_key_hashes(sizing_df, table, key)
        if reread and not sizing_df.isStreaming
        else None
    )
    if hot_hashes is None:
        return shuffle_join(rows, table, sized_by=sizing_df)

    def join_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            broadcast(hot_hashes), xxhash64(*key) == col("_popular"), join_type
        )

    hot_rows, hot_table = (join_hot_keys(df, "left_semi") for df in (rows, table))
    cold_rows, cold_table = (join_hot_keys(df, "left_anti") for df in (rows, table))
    cold_joined = shuffle_join(
        cold_rows, cold_table, sized_by=join_hot_keys(sizing_df, "left_anti")
    )
    return join_on(hot_rows, broadcast(hot_table), key, how, nulls_match).unionByName(
        cold_joined
    )


def _find_hot_key_hashes(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Return hashes of the most frequent keys whose `table` rows fit in one broadcast, or None."""
    key_hash = xxhash64(*key).alias("_popular")
    rank = floor(log2(count("*")) * RANKS_PER_DOUBLING).alias("rank")
    key_sizes = table.groupBy(key_hash).agg(F.sum(_row_bytes(table)).alias("bytes"))
    key_stats = materialize(
        rows.groupBy(key_hash).agg(rank).join(key_sizes, "_popular"), "used-keys"
    )

    rank_sizes = sorted(key_stats.groupBy("rank").sum("bytes").collect(), reverse=True)
    hot_rank_count = sum(
        total <= BROADCAST_BYTES for total in accumulate(size for _, size in rank_sizes)
    )
    if not hot_rank_count:
        return None
    return key_stats.where(col("rank") >= rank_sizes[hot_rank_count - 1].rank).select(
        "_popular"
    )


def shuffled_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread: Sequence[str],
    how: str,
    nulls_match: bool,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup` to a table known to be too large to broadcast, salting skewed keys."""
    sizing_df = rows if sized_by is None else sized_by
    # The keys of a streaming DataFrame cannot be counted in advance.
    skewed_buckets = (
        {} if sizing_df.isStreaming else find_skewed_buckets(sizing_df, key)
    )
    if not skewed_buckets:
        return join_on(rows, table, key, how, nulls_match)

    row_salt = pmod(xxhash64(*spread), "_parts")
    all_salts = explode(sequence(lit(0), col("_parts") - 1))
    salted = (
        _add_salt_counts(rows, key, skewed_buckets)
        .withColumn("_salt", row_salt)
        .drop("_parts")
    )
    replicated = (
        _add_salt_counts(table, key, skewed_buckets)
        .withColumn("_salt", all_salts)
        .drop("_parts")
    )
    return join_on(salted, replicated, [*key, "_salt"], how, nulls_match).drop("_salt")


def _add_salt_counts(
    rows: DataFrame, key: Sequence[str], skewed_buckets: dict[int, int]
) -> DataFrame:
    """Add the salt count for each row's key. `skewed_buckets` is bounded by the bucket count."""
    spark = rows.sparkSession
    salt_counts = create_literal_df(
        spark, skewed_buckets.items(), "_bucket bigint, _parts bigint"
    )
    bucketed = rows.withColumn("_bucket", hash_bucket(spark, key))
    joined = join_on(
        bucketed, broadcast(salt_counts), ["_bucket"], "left", nulls_match=False
    )
    return joined.withColumn("_parts", coalesce("_parts", lit(1))).drop("_bucket")
