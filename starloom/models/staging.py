"""Staging layer: renames raw report columns to their warehouse names without changing values."""

from pyspark.sql import DataFrame, SparkSession

from starloom.registry import job
from starloom.sources.tables import REPORT_COLUMNS, read_source

COLUMN_RENAMES = {
    "row_index": "index",
    "order_date": "date",
    "qty": "quantity",
    "promotion_ids": "promotion_id",
}
UNUSED_COLUMN = "unnamed_22"


def stage(raw: DataFrame) -> DataFrame:
    """Rename report or feed columns and drop the unused one. Feed-specific columns pass through."""
    return raw.drop(UNUSED_COLUMN).withColumnsRenamed(COLUMN_RENAMES)


def build_staging_sql(source_table: str) -> str:
    """Build the SQL equivalent of `stage` over a catalog table, for use in a permanent view."""
    source_cols = [name for name in REPORT_COLUMNS if name != UNUSED_COLUMN]
    select_list = ", ".join(
        f"`{name}` AS `{COLUMN_RENAMES.get(name, name)}`" for name in source_cols
    )
    return f"SELECT {select_list} FROM {source_table}"


@job
def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged report and register it as the temp view stg_sales."""
    staged = stage(read_source(spark, data_dir, "sale_report"))
    staged.createOrReplaceTempView("stg_sales")
    return staged
