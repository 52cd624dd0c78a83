"""Data quality rule types. Null values violate only NotNull."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, isnull


@dataclass(frozen=True)
class Rule:
    """A test on one column of a model, applied to rows matching the SQL predicate `where`."""

    model: str
    column: str
    where: str | None = field(default=None, kw_only=True)

    # The test name, and the metric over suspect rows that is reported as the failure count.
    name = ""
    tally = "rows"

    def value(self) -> Column:
        return col(f"`{self.column}`")

    def is_suspect(self) -> Column:
        """Return a row-level predicate that is true for rows that may violate the rule."""
        predicate = self._is_suspect()
        return expr(self.where) & predicate if self.where else predicate

    def _is_suspect(self) -> Column:
        return isnotnull(self.value())


@dataclass(frozen=True)
class NotNull(Rule):
    """Counts one failure per row with a null value."""

    name = "not_null"

    def _is_suspect(self) -> Column:
        return isnull(self.value())


@dataclass(frozen=True)
class Expression(Rule):
    """Counts one failure per row where `condition`, such as '>= 0', is false for the column."""

    condition: str

    @property
    def name(self) -> str:
        return self.condition

    def _is_suspect(self) -> Column:
        return expr(f"NOT (`{self.column}` {self.condition})")


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Counts one failure per distinct value that is not in `values`."""

    values: tuple

    name = "accepted_values"
    tally = "values"

    def _is_suspect(self) -> Column:
        accepted_values = [value for value in self.values if value is not None]
        return self.value().isNotNull() & ~self.value().isin(accepted_values)


@dataclass(frozen=True)
class Unique(Rule):
    """Counts one failure per distinct value that has duplicates."""

    name = "unique"
    tally = "repeated_values"


@dataclass(frozen=True)
class Relationship(Rule):
    """Counts one failure per row whose value is missing from `parent_column` in model `parent`."""

    parent: str
    parent_column: str

    name = "relationships"
    tally = "orphaned_rows"
