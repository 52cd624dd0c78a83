"""Diagnostics that identify the values, keys and rows causing test failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from starloom.models.dimensions import (
    CHANNEL,
    DIMENSIONS,
    ORDER_STATUS,
    build_dimensions,
)
from starloom.models.facts import (
    FACT,
    FACT_KEY,
    fact_key,
    with_foreign_keys,
    with_status_matches,
)
from starloom.models.lines import clean_rows, read_lines_with_states, read_order_lines
from starloom.models.states import resolve_states
from starloom.operators.frames import create_literal_df, union_all
from starloom.plans.build import build_from_sources
from starloom.quality.checks import Models, failing_rows, count_suspect_values
from starloom.quality.declared import get_rules_for_models
from starloom.quality.rules import AcceptedValues
from starloom.registry import job
from starloom.sources.feed import deduplicate_feed
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse

FAILING_FACTS_TABLE = "failing_fact_rows"


@job
def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate an AcceptedValues rule, with their row counts."""
    required_cols = ("row_id", "currency", *ORDER_STATUS.inputs, *CHANNEL.inputs)
    lines = materialize(
        read_order_lines(spark, data_dir).select(*required_cols), "lines"
    )
    keyed_df = with_foreign_keys(lines, [ORDER_STATUS])
    models = {
        "sale_report": read_source(spark, data_dir, "sale_report"),
        "int_sales": lines,
        CHANNEL.name: CHANNEL.build(lines),
        FACT: with_status_matches(keyed_df, ORDER_STATUS.build(lines)),
    }
    rules = [
        rule
        for rule in get_rules_for_models(*models)
        if isinstance(rule, AcceptedValues)
    ]
    rules_df = create_literal_df(
        spark,
        [(i, rule.model, rule.column) for i, rule in enumerate(rules)],
        "rule_no int, model string, column_name string",
    )
    return (
        count_suspect_values(spark, models, rules)
        .join(rules_df, "rule_no")
        .selectExpr("model", "column_name", "value AS bad_value", "row_count")
    )


@job
def unique_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in each mart.

    natural_keys indicates the cause: it exceeds 1 when different natural keys concatenate to the
    same string, like ('a-b', 'c') and ('a', 'b-c'), and is 1 when the status join fans out a line.
    """
    required_cols = [
        "row_id",
        "order_id",
        *(name for dimension in DIMENSIONS for name in dimension.inputs),
    ]
    lines = materialize(
        read_lines_with_states(spark, data_dir).select(*required_cols), "lines"
    )
    dimensions = {dimension.name: dimension.build(lines) for dimension in DIMENSIONS}
    keyed_df = with_foreign_keys(lines, [ORDER_STATUS]).withColumn(
        "own_sk", col(ORDER_STATUS.key)
    )
    # After the status join, exactly one row per line has that line's original status key.
    fact_keys = with_status_matches(keyed_df, dimensions[ORDER_STATUS.name]).select(
        lit(FACT).alias("model"),
        fact_key().alias("surrogate_key"),
        (col("own_sk") == col(ORDER_STATUS.key)).alias("is_original"),
    )
    return (
        fact_keys.unionByName(
            _member_keys(dimensions).withColumn("is_original", lit(True))
        )
        .groupBy("model", "surrogate_key")
        .agg(
            count("*").alias("row_count"), count_if("is_original").alias("natural_keys")
        )
        .where("row_count > 1")
    )


def find_missing_members(feed_df: DataFrame, dimensions: Models) -> DataFrame:
    """Find foreign keys in the cleaned feed that are missing from the given dimensions."""
    foreign_keys = [
        struct(lit(dimension.name), dimension.foreign_key()) for dimension in DIMENSIONS
    ]
    join_keys = ["dimension", "missing_key"]
    return (
        feed_df.select("batch_no", inline(array(*foreign_keys)).alias(*join_keys))
        .where("missing_key IS NOT NULL")
        .groupBy(*join_keys)
        .agg(count("*").alias("feed_rows"), F.min("batch_no").alias("first_batch"))
        .join(
            _member_keys(dimensions).toDF(*join_keys).withColumn("known", lit(True)),
            join_keys,
            "left",
        )
        .where("known IS NULL")
        .drop("known")
    )


@job
def relationship_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys that must be added before loading the feed into the fact table."""
    feed_df = deduplicate_feed(clean_rows(read_source(spark, data_dir, "report_feed")))
    feed_df = resolve_states(feed_df, read_source(spark, data_dir, "state_mapping"))
    return find_missing_members(
        feed_df, build_dimensions(read_lines_with_states(spark, data_dir))
    )


@job
def failing_fact_rows(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the marts and store each fact row that fails a test, with the tests it fails."""
    warehouse = target or Warehouse.scratch(spark)
    rules = dict(
        sorted(
            (f"{rule.column} {rule.name}", rule) for rule in get_rules_for_models(FACT)
        )
    )
    id_cols = [FACT_KEY, "order_id", ORDER_STATUS.key]
    violations_df = failing_rows(
        build_from_sources(warehouse, data_dir), rules, id_cols
    )
    return warehouse.replace(
        FAILING_FACTS_TABLE, violations_df.withColumnRenamed("broken", "failed_tests")
    )


def _member_keys(dimensions: Models) -> DataFrame:
    return union_all(
        dimensions[dimension.name]
        .select(lit(dimension.name), dimension.key)
        .toDF("model", "surrogate_key")
        for dimension in DIMENSIONS
    )
