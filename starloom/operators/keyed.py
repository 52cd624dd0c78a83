"""Null-safe joins for nullable keys, such as the order line key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> DataFrame:
    """Join on columns with the same name, keeping only the left side's key columns."""
    key_aliases = {name: f"_right_{name}" for name in key}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"`{name}` {equality_op} `{alias}`" for name, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `left` rows whose key is not in `right`. Intended for inputs with few rows per key."""
    return join_on(left, right.select(*key), key, "left_anti")


def prefix_columns(
    df: DataFrame, prefix: str, except_for: Sequence[str] = ()
) -> DataFrame:
    """Prefix column names to disambiguate the two sides of a comparison."""
    return df.toDF(
        *[name if name in except_for else prefix + name for name in df.columns]
    )
