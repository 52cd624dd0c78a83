"""Sales aggregates that support exact retraction of a line's contribution."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from starloom.incremental.versions import STORED_PREFIX
from starloom.models.lines import LINE_KEY
from starloom.operators.frames import union_all

# Values are summed as decimals so that retractions leave no rounding error. A value that is too
# large or NaN goes into the `outsize_value` grouping column instead, and is tracked by line count.
EXACT_DECIMAL_TYPE = "decimal(38,14)"
EXACT_DECIMAL_LIMIT = 1e14


@dataclass(frozen=True)
class SalesAggregator:
    """Aggregates line count, units and sales value by `group`. `tallies` defines conditional counts."""

    group: Sequence[str]
    tallies: Mapping[str, str]

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.group, "outsize_value")

    @property
    def counts(self) -> tuple[str, ...]:
        return ("line_count", *self.tallies, "units")

    @property
    def figures(self) -> tuple[str, ...]:
        return (*self.counts, "exact_value")

    def shares(self, lines: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each cleaned line's aggregation key and its contribution to the measures."""
        return lines.withColumn(
            "value", expr("if(is_cancelled, 0, order_value)")
        ).selectExpr(
            *LINE_KEY,
            "row_id",
            *extra_columns,
            *self.group,
            f"if(value < {EXACT_DECIMAL_LIMIT}, NULL, value) AS outsize_value",
            "1L AS line_count",
            *[
                f"bigint({condition}) AS {name}"
                for name, condition in self.tallies.items()
            ],
            "if(is_cancelled, 0, quantity) AS units",
            f"CAST(if(value < {EXACT_DECIMAL_LIMIT}, value, 0) AS {EXACT_DECIMAL_TYPE}) AS exact_value",
        )

    def taken_back(self, updates: DataFrame) -> DataFrame:
        """Return retractions: the negated contributions of the stored lines joined to `updates`."""
        return updates.where(f"{STORED_PREFIX}row_id IS NOT NULL").selectExpr(
            *[f"{STORED_PREFIX}{name} AS {name}" for name in self.key],
            *[f"-{STORED_PREFIX}{name} AS {name}" for name in self.figures],
        )

    def added_up(self, *dfs: DataFrame) -> DataFrame:
        """Sum contributions and existing aggregates into one row per aggregation key."""
        rows = union_all(df.select(*self.key, *self.figures) for df in dfs)
        return rows.groupBy(*self.key).agg(
            *[F.sum(name).alias(name) for name in self.figures]
        )

    def balances(self, aggregates: DataFrame, value_column: str) -> DataFrame:
        """Return one row per group, with its counts and its total value as a double."""
        overflow_total = F.sum(
            expr("if(line_count = 0, NULL, outsize_value * line_count)")
        )
        value = F.sum("exact_value").cast("double") + coalesce(overflow_total, lit(0.0))
        return aggregates.groupBy(*self.group).agg(
            *[F.sum(name).alias(name) for name in self.counts],
            value.alias(value_column),
        )
