"""Imputation suggestions for missing values that leave fact rows without a dimension key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.models.dimensions import CHANNEL, key_field
from starloom.models.lines import read_order_lines
from starloom.operators.frames import union_all
from starloom.operators.lookup import lookup
from starloom.operators.membership import filter_by_keys
from starloom.operators.votes import find_majority_values
from starloom.registry import job
from starloom.storage.scratch import materialize

# Key fields that normally have the same value across all lines of an order or SKU.
SHARED_FIELDS = {
    "order_id": ("order_date", "ship_postal_code", *CHANNEL.natural_key),
    "sku": ("style", "size"),
}
VOTE_GROUP_COLUMNS = ["peers", "column_name"]


def suggest_missing_values(lines: DataFrame) -> DataFrame:
    """Suggest a value for each missing key field by majority vote within its order or SKU.

    suggested_value is a string. Majorities are computed only for orders and SKUs with a missing
    value.
    """
    fields = [
        name
        for group_key, shared_fields in SHARED_FIELDS.items()
        for name in (group_key, *shared_fields)
    ]
    lines = materialize(lines.select("row_id", *fields), "lines")
    incomplete = lines.where(" OR ".join(f"{name} IS NULL" for name in fields))
    incomplete = materialize(incomplete, "incomplete-lines")

    missing_dfs, vote_dfs = [], []
    for group_key, shared_fields in SHARED_FIELDS.items():
        missing_df = _unpivot_fields(incomplete, group_key, shared_fields).where(
            "value IS NULL AND peers IS NOT NULL"
        )
        affected_keys = missing_df.select(col("peers").alias(group_key)).distinct()
        missing_dfs.append(missing_df)
        vote_dfs.append(
            _unpivot_fields(
                filter_by_keys(lines, affected_keys, [group_key], spread=["row_id"]),
                group_key,
                shared_fields,
            )
        )

    majority_values = find_majority_values(
        union_all(vote_dfs).where("value IS NOT NULL"), VOTE_GROUP_COLUMNS, "value"
    )
    majority_values = materialize(majority_values, "usual-values")
    repairs = lookup(
        union_all(missing_dfs),
        majority_values,
        VOTE_GROUP_COLUMNS,
        spread=["row_id"],
        how="inner",
    )
    return repairs.selectExpr(
        "row_id", "column_name", "winner AS suggested_value", "vote_share"
    )


def _unpivot_fields(
    lines: DataFrame, group_key: str, fields: Sequence[str]
) -> DataFrame:
    string_cols = [key_field(name).cast("string").alias(name) for name in fields]
    return lines.unpivot(
        ["row_id", col(group_key).alias("peers")], string_cols, "column_name", "value"
    )


@job
def suggest_gap_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for missing key fields from other lines with the same order or SKU."""
    return suggest_missing_values(read_order_lines(spark, data_dir))
