"""Lag, lead, running sums and totals over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.gathered import Gathered
from starloom.storage.scratch import materialize

# Identifies the rows of one group within one slice (range partition).
SLICE_GROUP_KEY = ["_slice", "_group"]


@dataclass(frozen=True)
class WindowColumns:
    """Window columns computed over each group, sorted by `order`, which must have no ties.

    Each mapping is from an output column name to an input expression: `previous` is its lag,
    `following` its lead, `running` its cumulative sum, `total` its group sum, and `record` its
    maximum over the preceding rows. Summed values must not be null.
    """

    order: Sequence[Column | str]
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)
    running: Mapping[str, Column] = field(default_factory=dict)
    total: Mapping[str, Column] = field(default_factory=dict)
    record: Mapping[str, Column] = field(default_factory=dict)

    def per_key(self, gathered: Gathered) -> Gathered:
        """Add the columns per key. Skewed keys are range-partitioned; others use a plain window."""
        return gathered.then(
            lambda unskewed_df: unskewed_df.withColumns(self._within(gathered.key)),
            if_crowded=lambda skewed_df: self.in_slices(skewed_df, gathered.key),
        )

    def in_slices(
        self, df: DataFrame, key: Sequence[str] = (), num_slices: int | None = None
    ) -> DataFrame:
        """Add the columns without sorting a group in one task. With no key, all rows are one group.

        The rows are range-partitioned into slices of roughly equal size. Windows are computed per
        slice, then adjusted with carry-over values for groups that span slice boundaries.
        """
        partitioned = df.repartitionByRange(
            *([num_slices] if num_slices else []), *key, *self.order
        )
        group = struct(*key) if key else lit(0)
        sliced = partitioned.withColumns(
            {"_slice": spark_partition_id(), "_group": group}
        )

        window = Window.partitionBy(*SLICE_GROUP_KEY).orderBy(*self.order)
        carry_inputs = {**self.previous, **self.following, **self.record}
        boundary_columns = {
            "_opens": lag("_slice").over(window).isNull(),
            "_closes": lead("_slice").over(window).isNull(),
            **{f"_own_{name}": value for name, value in carry_inputs.items()},
        }
        partial_df = materialize(
            sliced.withColumns({**self._within(SLICE_GROUP_KEY), **boundary_columns}),
            "slices",
        )
        joined = partial_df.join(
            broadcast(self._carried(partial_df)), SLICE_GROUP_KEY, "left"
        )
        adjusted_columns = self._mended()
        return joined.withColumns(adjusted_columns).select(
            *df.columns, *adjusted_columns
        )

    def _within(self, partition_columns: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_columns).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{name: lag(value).over(window) for name, value in self.previous.items()},
            **{
                name: lead(value).over(window) for name, value in self.following.items()
            },
            **{
                name: F.sum(value).over(running_window)
                for name, value in self.running.items()
            },
            **{
                name: F.sum(value).over(full_window)
                for name, value in self.total.items()
            },
            **{
                name: F.max(value).over(preceding_window)
                for name, value in self.record.items()
            },
        }

    def _carried(self, partial_df: DataFrame) -> DataFrame:
        """Compute carry-over values for groups that span slices, at most two rows per slice."""
        last_groups = (
            partial_df.groupBy("_slice")
            .agg(F.max("_group").alias("_group"))
            .select("_group")
        )
        is_first = col("_opens")
        is_last = col("_closes")
        slice_summaries = (
            partial_df.where(is_first | is_last)
            .join(broadcast(last_groups), "_group", "left_semi")
            .groupBy(*SLICE_GROUP_KEY)
            .agg(
                *[
                    F.max(when(is_last, col(f"_own_{n}"))).alias(n)
                    for n in self.previous
                ],
                *[
                    F.max(when(is_first, col(f"_own_{n}"))).alias(n)
                    for n in self.following
                ],
                *[
                    F.max(when(is_last, col(n))).alias(n)
                    for n in (*self.running, *self.total)
                ],
                *[F.max(greatest(n, f"_own_{n}")).alias(n) for n in self.record],
            )
        )
        window = Window.partitionBy("_group").orderBy("_slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carries = {
            **{name: lag(name).over(window) for name in self.previous},
            **{name: lead(name).over(window) for name in self.following},
            **{name: F.sum(name).over(preceding_window) for name in self.running},
            **{name: F.sum(name).over(full_window) for name in self.total},
            **{name: F.max(name).over(preceding_window) for name in self.record},
        }
        return slice_summaries.select(
            *SLICE_GROUP_KEY,
            *[value.alias(f"_carry_{n}") for n, value in carries.items()],
        )

    def _mended(self) -> dict[str, Column]:
        return {
            **{n: expr(f"if(_opens, `_carry_{n}`, `{n}`)") for n in self.previous},
            **{n: expr(f"if(_closes, `_carry_{n}`, `{n}`)") for n in self.following},
            **{n: expr(f"`{n}` + coalesce(`_carry_{n}`, 0)") for n in self.running},
            **{n: expr(f"coalesce(`_carry_{n}`, `{n}`)") for n in self.total},
            **{n: greatest(f"_carry_{n}", n) for n in self.record},
        }


def compute_lower_medians(
    df: DataFrame, key: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the exact lower `median` and the `value_count` for each key.

    Rows are weighted by the `weight` column if given, and otherwise count once. Equal values are
    aggregated first, so only distinct values are sorted.
    """
    counts = df.groupBy(*key, value_col).agg(F.sum(weight or lit(1)).alias("count"))
    count = col("count")
    window_columns = WindowColumns(
        [value_col], running={"through": count}, total={"value_count": count}
    )
    cumulative = window_columns.per_key(
        Gathered.by(key, materialize(counts, "value-counts"))
    ).rows()
    is_median = "2 * through >= value_count AND 2 * (through - count) < value_count"
    return cumulative.where(is_median).select(
        *key, col(value_col).alias("median"), "value_count"
    )
