"""Row-level comparison of two builds of the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from starloom.functions.values import row_hash
from starloom.models.dimensions import DIMENSIONS, ORDER_STATUS
from starloom.models.facts import FACT, FACT_KEY, build_marts
from starloom.models.lines import clean_lines, read_lines_with_states
from starloom.operators.frames import create_literal_df, union_all
from starloom.registry import job
from starloom.session import run_concurrently
from starloom.sources.feed import append_new_feed_rows
from starloom.sources.state_list import parse_entries
from starloom.sources.tables import read_source

# Columns that uniquely identify a row in each mart. Surrogate keys alone can collide.
MART_KEY_COLUMNS = {
    **{dimension.name: dimension.natural_key for dimension in DIMENSIONS},
    FACT: (FACT_KEY, "order_id", ORDER_STATUS.key),
}

CHANGE_CONDITIONS = {
    "unchanged_rows": "old = new",
    "changed_rows": "old != new",
    "added_rows": "old IS NULL AND new IS NOT NULL",
    "removed_rows": "old IS NOT NULL AND new IS NULL",
}


def compare_marts(
    spark: SparkSession, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the unchanged, changed, added and removed rows of each mart in `old`.

    Only hashes are shuffled: one of each row's content and two of its key, since a single 64-bit
    hash risks collisions across billions of rows.
    """
    schema = (
        "model string, identity_a bigint, identity_b bigint, old bigint, new bigint"
    )
    hash_dfs = [
        create_literal_df(
            spark, [(name, None, None, None, None) for name in old], schema
        )
    ]
    for name in old:
        key_cols = [
            lit(name),
            *(row_hash(*MART_KEY_COLUMNS[name], seed=seed) for seed in (1, 2)),
        ]
        content_hash = row_hash(*old[name].columns)
        null_hash = lit(None)
        hash_dfs.append(old[name].select(*key_cols, content_hash, null_hash))
        hash_dfs.append(new[name].select(*key_cols, null_hash, content_hash))
    return (
        union_all(df.toDF(*hash_dfs[0].columns) for df in hash_dfs)
        .groupBy("model", "identity_a", "identity_b")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .groupBy("model")
        .agg(
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in CHANGE_CONDITIONS.items()
            ]
        )
    )


@job
def preview_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how rebuilding with the feed and the revised state mapping would change each mart."""
    report = read_source(spark, data_dir, "sale_report")
    updated_report = append_new_feed_rows(
        report, read_source(spark, data_dir, "report_feed")
    )
    revised_mapping = parse_entries(read_source(spark, data_dir, "state_mapping_csv"))

    new_lines = clean_lines(updated_report, revised_mapping)
    old, new = run_concurrently(
        spark, build_marts, [read_lines_with_states(spark, data_dir), new_lines]
    )
    return compare_marts(spark, old, new)
