"""Incremental upserts from the feed into the product dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, max_by, struct, when

from starloom.incremental.versions import STORED_PREFIX, join_stored_rows
from starloom.models.dimensions import PRODUCT
from starloom.models.lines import clean_rows, read_order_lines
from starloom.registry import job
from starloom.sources.feed import (
    BATCHES_PER_STEP,
    FeedIncrement,
    iter_pending_increments,
)
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table
from starloom.storage.warehouse import Warehouse

MERGED_TABLE = "merged_dim_product"


def initialize_dimension(table: Table, lines: DataFrame) -> None:
    """Initialize the product dimension from the report.

    Each product also stores its original attributes in `built_with`, and the ID of the feed row
    that last set each attribute. This makes the result independent of batch merge order.
    """
    audit_columns = {
        "change": lit("unchanged"),
        "built_with": struct(*PRODUCT.attributes),
        **{f"{name}_row": lit(None).cast("bigint") for name in PRODUCT.attributes},
    }
    table.replace(PRODUCT.build(lines).withColumns(audit_columns))


def merge_products(table: Table, increment: FeedIncrement) -> None:
    """Upsert products, setting each attribute to its latest non-null value in the feed."""
    agg_exprs, merged_columns = [], {}
    for name in PRODUCT.attributes:
        row_id_if_set = when(isnotnull(name), col("row_id"))
        agg_exprs += [
            max_by(name, row_id_if_set).alias(name),
            F.max(row_id_if_set).alias(f"{name}_row"),
        ]
        latest_row_id = greatest(f"{name}_row", f"{STORED_PREFIX}{name}_row")
        value = when(col(f"{name}_row") == latest_row_id, col(name)).otherwise(
            col(STORED_PREFIX + name)
        )
        merged_columns |= {name: value, f"{name}_row": latest_row_id}

    incoming = clean_rows(increment.rows).groupBy(*PRODUCT.natural_key).agg(*agg_exprs)
    original_attributes = col(f"{STORED_PREFIX}built_with")
    change_type = (
        when(original_attributes.isNull(), "inserted")
        .when(original_attributes == struct(*PRODUCT.attributes), "unchanged")
        .otherwise("updated")
    )
    products = join_stored_rows(
        table, materialize(incoming, "feed-products")
    ).withColumns(merged_columns)
    products = products.withColumns(
        {"change": change_type, "built_with": original_attributes}
    )
    table.merge(PRODUCT.describe(products), increment.notes)


@job
def merge_product_dimension(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    batches_per_step: int = BATCHES_PER_STEP,
) -> DataFrame:
    """Merge the feed into the product dimension and return each product with its change type."""
    table = (target or Warehouse.scratch(spark)).table(
        MERGED_TABLE, PRODUCT.natural_key
    )
    if not table.exists():
        initialize_dimension(table, read_order_lines(spark, data_dir))
    feed = read_source(spark, data_dir, "report_feed")
    for increment in iter_pending_increments(feed, table.notes(), batches_per_step):
        merge_products(table, increment)
    return table.read().select(PRODUCT.key, *PRODUCT.columns, "change")
