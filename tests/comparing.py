"""Helpers for comparing a Spark job's output with the result of its SQL definition."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from starloom.definitions import load_sql_definition
from starloom.models.dimensions import DIMENSIONS
from starloom.sources.tables import SCHEMAS, source_path
from starloom.storage.warehouse import Warehouse

SPARK_TYPES = {
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in data_dir."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(query)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(collect_rows(result_df), expected.fetchall())


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    assert_matches_sql(result_df, load_sql_definition(name), data_dir)


def assert_no_dangling_keys(warehouse: Warehouse) -> None:
    fact_rows = warehouse.read("fact_sales").collect()
    for dim in DIMENSIONS:
        dim_keys = {
            key for (key,) in warehouse.read(dim.name).select(dim.key).collect()
        }
        assert {row[dim.key] for row in fact_rows} <= dim_keys | {None}


def get_expected_rows(name: str, data_dir: str) -> pd.DataFrame:
    """Return a SQL definition's rows, for computing exact baselines for approximate results."""
    relation = connect_duckdb(data_dir).sql(load_sql_definition(name))
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point rounding in sums."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
