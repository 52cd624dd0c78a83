"""Archive old sales to a separate star schema.

Tables are published in an order that preserves referential integrity throughout: the archive
dimensions, the archive fact, the live fact, then the live dimensions. All are staged and recorded
in a manifest before the first is published. An interrupted run is completed by the next one.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col

from starloom.models.dimensions import DATE, DIMENSIONS
from starloom.models.facts import FACT, FACT_KEY
from starloom.operators.frames import count_model_rows, union_all
from starloom.operators.keyed import anti_join
from starloom.operators.lookup import lookup
from starloom.plans.build import DIMENSION_NAMES, MARTS, build_from_sources
from starloom.registry import job
from starloom.session import run_concurrently
from starloom.storage import files
from starloom.storage.scratch import materialize
from starloom.storage.tables import Version
from starloom.storage.warehouse import Warehouse

# Upsert keys that match a re-archived row to its existing copy in the archive.
MART_KEYS = {
    FACT: (FACT_KEY, "order_id"),
    **{dim.name: dim.natural_key for dim in DIMENSIONS},
}


def archive_before(live: Warehouse, archive: Warehouse, cut_off: date) -> DataFrame:
    """Archive fact rows dated before `cut_off`, and report each mart's live and archived size.

    The dimension rows they reference are copied to the archive, and deleted from the live schema
    unless a live fact row still references them. Undated fact rows and unreferenced dimension rows
    stay live. An archived line restored by a rebuild overwrites its existing archive copy. If
    there is nothing to archive, no table changes.
    """
    if live.folder == archive.folder:
        raise ValueError("the archive needs a schema of its own")
    _publish_staged_changes(live)
    marts_before = {name: live.read(name) for name in MARTS}
    old_dates = marts_before[DATE.name].where(col("order_date") < cut_off)
    old_dates = old_dates.selectExpr(DATE.key, "true AS is_old").distinct()
    flagged_fact = lookup(
        marts_before[FACT], old_dates, [DATE.key], spread=["order_id"]
    )
    flagged_fact = flagged_fact.fillna(False, "is_old")
    if not archive.table(FACT).exists() or not flagged_fact.where("is_old").isEmpty():
        _stage_changes(live, _split_marts(live, archive, flagged_fact))
        _publish_staged_changes(live)
    return (
        count_model_rows(marts_before)
        .withColumnRenamed("row_count", "rows_before")
        .join(_count_mart_rows(live, "live"), "model")
        .join(_count_mart_rows(archive, "archived"), "model")
        .select(
            "model",
            "rows_before",
            "live_rows",
            "archived_rows",
            "live_value",
            "archived_value",
        )
    )


def _split_marts(
    live: Warehouse, archive: Warehouse, flagged_fact: DataFrame
) -> list[tuple[Warehouse, str, DataFrame]]:
    """Return the new contents of all twelve tables, in the order they must be published."""
    foreign_keys = flagged_fact.unpivot(
        "is_old", [dim.key for dim in DIMENSIONS], "column", "key"
    ).dropna()
    key_usage = foreign_keys.groupBy("column", "key").agg(
        bool_or("is_old").alias("copied"), bool_and("is_old").alias("leaves")
    )
    key_usage = materialize(key_usage, "key-uses")

    archived = {FACT: flagged_fact.where("is_old").drop("is_old")}
    retained = {FACT: flagged_fact.where("NOT is_old").drop("is_old")}
    for dim in DIMENSIONS:
        dim_df = live.read(dim.name)
        dim_usage = key_usage.where(col("column") == dim.key).withColumnRenamed(
            "key", dim.key
        )
        flagged_dim = dim_df.join(dim_usage, dim.key, "left")
        archived[dim.name] = flagged_dim.where("copied").select(dim_df.columns)
        retained[dim.name] = flagged_dim.where("leaves IS NOT TRUE").select(
            dim_df.columns
        )

    for name in MARTS:
        if archive.table(name).exists():
            unchanged_df = anti_join(
                archive.read(name), archived[name], MART_KEYS[name]
            )
            archived[name] = unchanged_df.unionByName(archived[name])
    return [
        *((archive, name, archived[name]) for name in (*DIMENSION_NAMES, FACT)),
        *((live, name, retained[name]) for name in (FACT, *DIMENSION_NAMES)),
    ]


def _stage_changes(
    live: Warehouse, changes: list[tuple[Warehouse, str, DataFrame]]
) -> None:
    """Stage the tables without publishing them, then record them in a manifest."""

    def stage_table(change: tuple[Warehouse, str, DataFrame]) -> list:
        warehouse, name, df = change
        return [
            warehouse.root,
            warehouse.schema,
            name,
            asdict(warehouse.stage(name, df)),
        ]

    spark = live.spark
    folder = live.state_folder("archivings")
    last_manifest = files.read_latest_record(spark, folder)
    number = last_manifest["number"] + 1 if last_manifest else 1
    staged = run_concurrently(spark, stage_table, changes)
    files.add_record(spark, folder, number, {"number": number, "staged": staged})


def _publish_staged_changes(live: Warehouse) -> None:
    """Publish the latest manifest's pending tables, skipping any replaced since staging."""
    last_manifest = files.read_latest_record(
        live.spark, live.state_folder("archivings")
    )
    for root, schema, name, staged in last_manifest["staged"] if last_manifest else []:
        warehouse = type(live)(live.spark, root, schema)
        published = warehouse.table(name).version()
        if not published or published.number < staged["number"]:
            warehouse.publish(name, Version(**staged))


def _count_mart_rows(warehouse: Warehouse, prefix: str) -> DataFrame:
    def compute_stats(name: str) -> DataFrame:
        value_sql = "coalesce(sum(order_value), 0)" if name == FACT else "double(NULL)"
        return warehouse.read(name).selectExpr(
            f"'{name}' AS model",
            f"count(*) AS {prefix}_rows",
            f"{value_sql} AS {prefix}_value",
        )

    return union_all(map(compute_stats, MARTS))


@job
def archive_old_sales(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    cut_off: date = date(2024, 4, 1),
) -> DataFrame:
    """Move sales before `cut_off` to the <target>_archive schema, building the target if empty."""
    live = target or Warehouse.scratch(spark)
    if not live.table(FACT).exists():
        build_from_sources(live, data_dir)
    return archive_before(live, live.beside(f"{live.schema}_archive"), cut_off)
