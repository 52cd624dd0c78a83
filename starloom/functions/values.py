"""Column expression helpers shared across jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, when, xxhash64


def is_finite(column: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(column) < float("inf")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if none match."""
    column = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, column).otherwise(0))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def changed_columns(names: Iterable[str], old_prefix: str) -> Column:
    """Return the comma-separated names of the columns that differ from `<old_prefix><name>`."""
    return concat_matching_names(
        {name: expr(f"NOT (`{name}` <=> `{old_prefix}{name}`)") for name in names}
    )


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns, for use as a compact shuffle key."""
    # xxhash64 skips nulls, so include null flags to distinguish their positions.
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
