"""State mapping audits: coverage, unmatched values and the impact of a revision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    trim,
    upper,
)

from starloom.models.lines import UNKNOWN, read_lines_with_states, read_order_lines
from starloom.models.states import resolve_states, normalize_state
from starloom.operators.lookup import lookup
from starloom.operators.spelling import find_fuzzy_matches
from starloom.operators.votes import find_majority_values
from starloom.registry import job
from starloom.sources.state_list import parse_entries
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize


@job
def state_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw state value resolves and whether its mapping is missing or ambiguous."""
    state_mapping = read_source(spark, data_dir, "state_mapping")
    cleaned_state = coalesce(normalize_state(col("raw_state")), lit(UNKNOWN))
    state_counts = _count_raw_states(spark, data_dir).withColumn(
        "ship_state", cleaned_state
    )
    resolved = resolve_states(
        state_counts, state_mapping, into="resolved_state", spread=["raw_state"]
    )
    mapping_stats = state_mapping.groupBy("state_code").agg(
        count("*").alias("candidates"),
        (F.min("state_name") != F.max("state_name")).alias("is_ambiguous"),
    )
    keyed_states = resolved.withColumn("state_code", upper("ship_state"))
    return lookup(
        keyed_states, mapping_stats, ["state_code"], spread=["raw_state"]
    ).selectExpr(
        "raw_state",
        "ship_state AS cleaned_state",
        "resolved_state",
        "coalesce(candidates, 0) AS candidates",
        "is_ambiguous IS TRUE AS is_ambiguous",
        "row_count",
    )


@job
def suggest_state_mappings(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest state name for each spelling that matches no known name or code."""
    state_mapping = read_source(spark, data_dir, "state_mapping")
    names = (
        state_mapping.select(trim(lower("state_name")).alias("name"))
        .dropna()
        .distinct()
    )
    spellings = (
        _count_raw_states(spark, data_dir)
        .dropna()
        .groupBy(normalize_state(col("raw_state")).alias("spelling"))
        .agg(F.sum("row_count").alias("row_count"))
        .withColumns({"name": col("spelling"), "state_code": upper("spelling")})
    )
    for lookup_df in (names, state_mapping.select("state_code").distinct()):
        spellings = lookup(
            spellings,
            lookup_df,
            lookup_df.columns,
            spread=["spelling"],
            how="left_anti",
        )
    unresolved = materialize(
        spellings.select("spelling", "row_count"), "unresolved-states"
    )

    matches = find_fuzzy_matches(
        unresolved.select("spelling"), "spelling", names, "name", max_distance
    )
    nearest = matches.groupBy("spelling").agg(
        F.min(struct("distance", "name")).alias("nearest")
    )
    return unresolved.join(nearest, "spelling", "left").selectExpr(
        "spelling", "row_count", "nearest.name AS suggested_name", "nearest.distance"
    )


@job
def repair_state_from_postal_code(
    spark: SparkSession, data_dir: str, min_votes: int = 3
) -> DataFrame:
    """Find lines whose state is missing or differs from the majority for their postal code."""
    lines = read_lines_with_states(spark, data_dir).where(
        "ship_postal_code IS NOT NULL"
    )
    lines = lines.select(
        "row_id", "ship_postal_code", lower("ship_state").alias("given_state")
    )
    lines = materialize(lines, "lines")
    votes = lines.where(~col("given_state").isin(UNKNOWN, ""))
    majority_states = find_majority_values(
        votes, ["ship_postal_code"], "given_state", min_votes
    )
    majority_states = materialize(
        majority_states.withColumnRenamed("winner", "usual_state"), "usual-states"
    )
    joined_df = lookup(
        lines, majority_states, ["ship_postal_code"], spread=["row_id"], how="inner"
    )
    return joined_df.where("given_state != usual_state")


def compute_revision_impact(
    lines: DataFrame, current: DataFrame, revised: DataFrame
) -> DataFrame:
    """Summarize the lines whose state changes if `revised` replaces the `current` mapping.

    The states in `lines` must not be resolved yet. Lines are aggregated first, so each destination
    is resolved only once per mapping.
    """
    location_columns = ["ship_city", "ship_postal_code"]
    destinations = lines.groupBy("ship_state", *location_columns).agg(
        count("*").alias("line_count"), F.sum("order_value").alias("order_value")
    )
    for name, state_mapping in (("old_state", current), ("new_state", revised)):
        destinations = resolve_states(
            destinations, state_mapping, into=name, spread=location_columns
        )
    return (
        destinations.where("old_state != new_state")
        .groupBy("old_state", "new_state")
        .agg(
            F.sum("line_count").alias("line_count"),
            count_distinct(struct(*location_columns)).alias("location_count"),
            F.sum("order_value").alias("order_value"),
        )
    )


@job
def mapping_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines, locations and order value that the revised state mapping would reassign."""
    current = read_source(spark, data_dir, "state_mapping")
    revised = parse_entries(read_source(spark, data_dir, "state_mapping_csv"))
    return compute_revision_impact(read_order_lines(spark, data_dir), current, revised)


def _count_raw_states(spark: SparkSession, data_dir: str) -> DataFrame:
    report = read_source(spark, data_dir, "sale_report")
    by_state = report.groupBy(col("ship_state").alias("raw_state"))
    return by_state.agg(count("*").alias("row_count"))
