"""Rollups and cubes with an exact distinct count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from starloom.operators.gathered import Gathered


def preaggregate_for_rollup(
    gathered: Gathered, group_columns: Sequence[str], sum_exprs: Sequence[Column]
) -> DataFrame:
    """Pre-aggregate rows for a rollup or cube over `group_columns` that counts distinct keys.

    A naive cube shuffles every key once per grouping level. A key that occurs in only one cell
    counts once at every level, so counts of such keys are additive. Only keys that span cells, and
    the few skewed keys, are retained individually. Aggregate the result with `distinct_count()`
    and by summing the columns produced by `sum_exprs`.
    """
    (key,) = map(col, gathered.key)
    per_key = gathered.then(lambda df: df.groupBy(key, *group_columns).agg(*sum_exprs))
    measure_columns = per_key.ordinary.columns[len(group_columns) + 1 :]
    spans_cells = count("*").over(Window.partitionBy(key)) > 1
    flagged = per_key.then(
        lambda unskewed_df: unskewed_df.withColumn("_spanning", when(spans_cells, key)),
        if_crowded=lambda skewed_df: skewed_df.withColumn("_spanning", key),
    ).rows()
    return flagged.groupBy(*group_columns, "_spanning").agg(
        count_if(isnull("_spanning") & key.isNotNull()).alias("_confined"),
        *[F.sum(name).alias(name) for name in measure_columns],
    )


def distinct_count() -> Column:
    """Count the distinct non-null keys in a group of `preaggregate_for_rollup` output."""
    return F.sum("_confined") + count_distinct("_spanning")
