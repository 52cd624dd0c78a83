"""The marketplace sales fact table, whose five dimensions are maintained separately.

Their surrogate keys are assigned numbers, so they must be looked up. The product and location
dimensions have nearly as many rows as the order lines. Once too large to broadcast, they use a
shuffle join with skewed keys split across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.dimensions import DIMENSIONS, Dimension
from starloom.models.facts import normalize_natural_key, resolve_fact_keys
from starloom.registry import job
from starloom.session import run_concurrently
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse

MARKET_FACT = "market_fact_sales"

DIMENSION_SOURCE_TABLES = {
    "dim_date": "market_dates",
    "dim_product": "market_products",
    "dim_location": "market_locations",
    "dim_channel": "market_channels",
    "dim_order_status": "market_statuses",
}


def resolve_fact_keys_without_fanout(
    lines: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one fact row per line from five named dimensions that may have duplicate natural keys.

    If several members match a line, the lowest surrogate key is used to avoid double-counting
    sales. Join keys must match exactly. A null courier status is treated as 'unknown'; other nulls
    never match. Unmatched lines get a null foreign key.
    """

    def deduplicate_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        grouped = normalize_natural_key(dimension, dimensions[dimension.name]).groupBy(
            *dimension.natural_key
        )
        deduplicated = grouped.agg(F.min(dimension.key).alias(dimension.key))
        return dimension.name, materialize(deduplicated, "members")

    return resolve_fact_keys(
        lines,
        dict(run_concurrently(lines.sparkSession, deduplicate_dimension, DIMENSIONS)),
    )


@job
def market_fact_sales(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the marketplace fact table by looking up keys in its five stored dimensions."""
    dimensions = {
        name: read_source(spark, data_dir, table)
        for name, table in DIMENSION_SOURCE_TABLES.items()
    }
    fact = resolve_fact_keys_without_fanout(
        read_source(spark, data_dir, "market_lines"), dimensions
    )
    return (target or Warehouse.scratch(spark)).replace(MARKET_FACT, fact)
