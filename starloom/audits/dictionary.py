"""Data dictionary with the description, type, tests and null count of each mart column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.models.glossary import COLUMN_DESCRIPTIONS
from starloom.operators.frames import create_literal_df, union_all
from starloom.plans.build import MARTS, build_from_sources
from starloom.quality.declared import DECLARED_RULES
from starloom.quality.rules import Rule
from starloom.registry import job
from starloom.storage.warehouse import Warehouse

DICTIONARY_SCHEMA = (
    "model string, column_name string, position bigint, data_type string, description string, "
    "tests array<string>"
)


def build_data_dictionary(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    rules: Sequence[Rule] = DECLARED_RULES,
) -> DataFrame:
    """Return one row per model column, scanning each model once for row_count and null_count."""
    entries = []
    for model, df in models.items():
        for position, (column, data_type) in enumerate(df.dtypes, start=1):
            tests = [
                rule.name
                for rule in rules
                if (rule.model, rule.column) == (model, column)
            ]
            entries.append(
                (
                    model,
                    column,
                    position,
                    data_type,
                    COLUMN_DESCRIPTIONS.get(column),
                    tests,
                )
            )
    counts = union_all(_count_nulls(model, df) for model, df in models.items())
    return create_literal_df(spark, entries, DICTIONARY_SCHEMA).join(
        counts, ["model", "column_name"]
    )


def _count_nulls(model: str, df: DataFrame) -> DataFrame:
    null_counts = [
        f"count_if(`{column}` IS NULL) AS `{column}`" for column in df.columns
    ]
    totals = df.selectExpr("count(*) AS row_count", *null_counts).withColumn(
        "model", lit(model)
    )
    return totals.unpivot(
        ["model", "row_count"], df.columns, "column_name", "null_count"
    )


@job
def describe_marts(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the marts and return each column's description, tests and null count."""
    models = build_from_sources(target or Warehouse.scratch(spark), data_dir)
    return build_data_dictionary(spark, {name: models[name] for name in MARTS})
