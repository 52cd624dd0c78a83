"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, length, lit

from starloom.functions.values import sum_where
from starloom.operators.frames import create_literal_df, union_all
from starloom.registry import job
from starloom.sources.tables import read_source


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, null count, exact distinct count and string statistics.

    Columns of the same type are unpivoted and aggregated together, so each column is read once
    and each distinct value is shuffled only once per task.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, type_name in df.dtypes:
        columns_by_type.setdefault(type_name, []).append(name)
    stats_df = union_all(
        _compute_column_stats(df, names, dtype == "string")
        for dtype, names in columns_by_type.items()
    )
    column_metadata = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    schema = "column_name string, position bigint, data_type string"
    return (
        create_literal_df(df.sparkSession, column_metadata, schema)
        .join(stats_df, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "padded_count"])
        .withColumn(
            "padded_count", expr("if(data_type = 'string', padded_count, NULL)")
        )
    )


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], is_string: bool
) -> DataFrame:
    unpivoted_df = df.unpivot([], columns, "column_name", "value")
    value_counts = unpivoted_df.groupBy("column_name", "value").count()
    text = col("value") if is_string else lit(None).cast("string")
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        sum_where(isnull("value"), "count").alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(length(text)).cast("bigint").alias("max_length"),
        sum_where(text.startswith(" ") | text.endswith(" "), "count").alias(
            "padded_count"
        ),
    )


@job
def profile_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw report."""
    return profile_columns(read_source(spark, data_dir, "sale_report"))
