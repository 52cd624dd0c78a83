"""Normalization of buyer-entered states to canonical state names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lower, min_by, substring_index, upper

from starloom.operators.lookup import lookup


def normalize_state(raw_state: Column) -> Column:
    """Lowercase the state, keeping only the first of any '/'-separated values."""
    return substring_index(lower(raw_state), "/", 1)


def deduplicate_state_mapping(state_mapping: DataFrame) -> DataFrame:
    """Keep the first state_name per state_code so duplicate codes cannot cause join fan-out."""
    first_state_name = min_by("state_name", "line_no").alias("state_name")
    return state_mapping.groupBy("state_code").agg(first_state_name)


def resolve_states(
    df: DataFrame,
    state_mapping: DataFrame,
    into: str = "ship_state",
    spread: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Map cleaned ship_state codes to state names, leaving unmapped values unchanged."""
    with_code = df.withColumn("state_code", upper("ship_state"))
    joined = lookup(
        with_code,
        deduplicate_state_mapping(state_mapping),
        ["state_code"],
        spread=spread,
    )
    resolved = joined.withColumn(into, coalesce("state_name", "ship_state"))
    return resolved.drop("state_code", "state_name")
