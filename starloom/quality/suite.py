"""Run the declared data quality tests, per layer or as a full suite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit

from starloom.models.dimensions import build_dimensions
from starloom.models.facts import FACT
from starloom.models.lines import read_lines_with_states
from starloom.models.staging import stage
from starloom.plans.build import build_from_sources
from starloom.quality.checks import Models, run_rules
from starloom.quality.declared import DECLARED_RULES, get_rules_for_models
from starloom.quality.rules import Rule
from starloom.registry import job
from starloom.sources.tables import read_source
from starloom.storage.warehouse import Warehouse

RESULTS_TABLE = "test_results"


@dataclass(frozen=True)
class SuiteOutcome:
    """The stored result of each test, and whether all of them passed."""

    results: DataFrame
    passed: bool


def run_suite(
    warehouse: Warehouse, models: Models, rules: Sequence[Rule] = DECLARED_RULES
) -> SuiteOutcome:
    """Test the built models and overwrite the results table. All tests run even if some fail."""
    results = warehouse.replace(
        RESULTS_TABLE, run_rules(warehouse.spark, models, rules)
    )
    return SuiteOutcome(results, results.where("NOT passed").isEmpty())


def verdicts(results: DataFrame) -> DataFrame:
    """Aggregate test results by model."""
    return results.groupBy("model").agg(
        count("*").alias("tests"),
        count_if(~col("passed")).alias("failed_tests"),
        F.sum("failures").alias("failures"),
        bool_and("passed").alias("passed"),
    )


def _run_declared_rules(spark: SparkSession, models: Models) -> DataFrame:
    return run_rules(spark, models, get_rules_for_models(*models))


@job
def check_source_and_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the raw report and its staging view before downstream models are built."""
    report = read_source(spark, data_dir, "sale_report")
    return _run_declared_rules(
        spark, {"sale_report": report, "stg_sales": stage(report)}
    )


@job
def check_int_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the cleaned order lines."""
    return _run_declared_rules(
        spark, {"int_sales": read_lines_with_states(spark, data_dir)}
    )


@job
def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the five dimensions built from the report."""
    return _run_declared_rules(
        spark, build_dimensions(read_lines_with_states(spark, data_dir))
    )


@job
def check_fact_sales(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the marts and test the fact table, including foreign keys to the stored dimensions."""
    models = build_from_sources(target or Warehouse.scratch(spark), data_dir)
    return run_rules(spark, models, get_rules_for_models(FACT))


@job
def run_test_suite(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build all models, run every declared test, and return a pass/fail summary per model."""
    warehouse = target or Warehouse.scratch(spark)
    outcome = run_suite(warehouse, build_from_sources(warehouse, data_dir))
    return verdicts(outcome.results).withColumn("suite_passed", lit(outcome.passed))
