"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, date_add, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def count_model_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row_count of each model."""
    row_count = count("*").alias("row_count")
    return union_all(
        models[name].agg(lit(name).alias("model"), row_count) for name in models
    )


def explode_day_offsets(
    df: DataFrame, date_col: str, offsets: Iterable[int]
) -> DataFrame:
    """Replicate each row per offset, shifting `date_col` forward and recording it in `days_ago`.

    Grouping the result by `date_col` gives trailing periods over calendar days, including gaps,
    without a window that would move all dates into a single partition.
    """
    offset = expr(f"explode(array({', '.join(map(str, offsets))}))")
    return df.withColumn("days_ago", offset).withColumn(
        date_col, date_add(date_col, "days_ago")
    )
