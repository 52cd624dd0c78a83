"""Write-audit-publish: a new mart version is visible to readers only after it passes its tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.models.facts import FACT, build_marts
from starloom.models.glossary import add_column_comments
from starloom.models.lines import read_lines_with_states
from starloom.operators.frames import create_literal_df, count_model_rows
from starloom.quality.checks import run_rules
from starloom.quality.declared import get_rules_for_models
from starloom.quality.suite import verdicts
from starloom.registry import job
from starloom.session import DEFAULT_THREADS, run_concurrently
from starloom.storage.tables import Version
from starloom.storage.warehouse import Warehouse


def audit_and_publish(
    warehouse: Warehouse, lines: DataFrame, threads: int = DEFAULT_THREADS
) -> DataFrame:
    """Build and stage the six marts, test them, and publish those that pass.

    The fact is published only if all dimensions pass too, since its foreign keys reference them.
    A rejected mart keeps its previous version. Returns each mart's publish status and the row
    count now visible to readers.
    """
    spark = warehouse.spark
    marts = build_marts(lines)

    def stage_mart(name: str) -> tuple[str, Version]:
        return name, warehouse.stage(name, add_column_comments(marts[name]))

    versions = dict(run_concurrently(spark, stage_mart, reversed(marts), threads))
    staged = {name: warehouse.table(name).read(versions[name]) for name in marts}
    test_results = verdicts(run_rules(spark, staged, get_rules_for_models(*marts)))
    failed_tests = dict(test_results.select("model", "failed_tests").collect())

    approved = {name: not failed_tests[name] for name in marts}
    approved[FACT] = all(approved.values())
    for name in filter(approved.get, marts):
        warehouse.publish(name, versions[name])

    visible = {
        name: (
            warehouse.read(name)
            if warehouse.table(name).exists()
            else staged[name].limit(0)
        )
        for name in marts
    }
    decisions = [(name, failed_tests[name], approved[name]) for name in marts]
    schema = "model string, failed_tests bigint, published boolean"
    return (
        count_model_rows(staged)
        .select("model", col("row_count").alias("built_rows"))
        .join(create_literal_df(spark, decisions, schema), "model")
        .join(
            count_model_rows(visible).withColumnRenamed("row_count", "visible_rows"),
            "model",
        )
    )


@job
def publish_audited_marts(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the marts, publishing only those that pass their tests."""
    return audit_and_publish(
        target or Warehouse.scratch(spark), read_lines_with_states(spark, data_dir)
    )
