"""A denormalized extract of the fact and its dimensions, for reporting tools that cannot join."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.models.dimensions import DIMENSIONS
from starloom.models.facts import FACT, FACT_KEY
from starloom.operators.lookup import lookup
from starloom.plans.build import build_from_sources
from starloom.registry import job
from starloom.storage.warehouse import Warehouse

EXTRACT_TABLE = "sales_wide"
EXTRACT_PARTITION_COLUMNS = ("year", "month")
EXTRACT_COLUMNS = (
    FACT_KEY,
    "order_id",
    "order_date",
    "year",
    "month",
    "is_weekday",
    "sku",
    "style",
    "category",
    "size",
    "ship_city",
    "ship_state",
    "ship_postal_code",
    "sales_channel",
    "fulfilment",
    "ship_service_level",
    "order_status",
    "courier_status",
    "is_cancelled",
    "b2b",
    "quantity",
    "amount",
    "order_value",
)


def denormalize_fact(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join dimension attributes onto the fact. They are null where a foreign key is null."""
    wide_df = fact_df = marts[FACT]
    for dimension in DIMENSIONS:
        attributes = [name for name in dimension.columns if name in EXTRACT_COLUMNS]
        dim_df = marts[dimension.name].select(dimension.key, *attributes)
        wide_df = lookup(
            wide_df,
            dim_df,
            [dimension.key],
            spread=[FACT_KEY],
            sized_by=fact_df,
            reread=True,
        )
    return wide_df.select(*EXTRACT_COLUMNS)


def write_extract(warehouse: Warehouse, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the extract, partitioned by year and month, and return the written rows."""
    table = warehouse.table(EXTRACT_TABLE)
    # Rebalancing keeps the file count per month low while splitting large months across tasks.
    table.replace(
        denormalize_fact(marts).hint("rebalance", *EXTRACT_PARTITION_COLUMNS),
        partition_by=EXTRACT_PARTITION_COLUMNS,
    )
    return table.read()


@job
def sales_wide_extract(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the marts and export them as one wide table."""
    warehouse = target or Warehouse.scratch(spark)
    return write_extract(warehouse, build_from_sources(warehouse, data_dir))
