"""Skew-aware partitioning that lets a chain of per-key transforms share one shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.operators.skew import (
    hash_bucket,
    count_rows_per_bucket,
    find_skewed_buckets_from_sizes,
    repartition_by_row_count,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Gathered:
    """A DataFrame split into non-skewed and skewed rows with disjoint `key` values.

    The non-skewed rows (`ordinary`) are partitioned by the key, so a grouping or window that
    includes it needs no further shuffle. A hot key would overload its task, so any skewed rows
    (`crowded`) keep their partitioning, and each transform shuffles them by its own finer key.
    """

    key: Sequence[str]
    ordinary: DataFrame
    crowded: DataFrame | None = None

    @classmethod
    def by(
        cls, key: Sequence[str], df: DataFrame, sized_by: DataFrame | None = None
    ) -> "Gathered":
        """Split `df` by key skew, measured on `df` or on a cheaper proxy DataFrame, `sized_by`."""
        bucket_sizes = count_rows_per_bucket(df if sized_by is None else sized_by, key)
        skewed_buckets = find_skewed_buckets_from_sizes(df.sparkSession, bucket_sizes)
        non_skewed_count = sum(
            size
            for bucket, size in bucket_sizes.items()
            if bucket not in skewed_buckets
        )
        if not skewed_buckets:
            return cls(key, repartition_by_row_count(df, key, non_skewed_count))
        is_skewed = hash_bucket(df.sparkSession, key).isin(*skewed_buckets)
        non_skewed = repartition_by_row_count(
            df.where(~is_skewed), key, non_skewed_count
        )
        return cls(key, non_skewed, df.where(is_skewed))

    def then(
        self, transform: Transform, if_crowded: Transform | None = None
    ) -> "Gathered":
        """Apply a transform, which must not combine rows with different keys.

        If it would send all rows of a key to one task, pass a skew-safe equivalent as `if_crowded`.
        """
        skewed = (
            None if self.crowded is None else (if_crowded or transform)(self.crowded)
        )
        return Gathered(self.key, transform(self.ordinary), skewed)

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )
