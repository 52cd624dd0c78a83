"""Quarantine order lines that would fail a declared data quality test."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lower, year

from starloom.functions.values import concat_matching_names
from starloom.models.lines import read_raw_lines
from starloom.quality.declared import COUNTRIES, CURRENCIES, FIRST_YEAR, SERVICE_LEVELS
from starloom.registry import job
from starloom.storage.warehouse import Warehouse

PASSING_TABLE = "passing_lines"
QUARANTINE_TABLE = "quarantined_lines"


def failed_columns() -> Column:
    """Return a comma-separated list of a raw line's columns that would fail any model's tests."""
    service_level = lower("ship_service_level")
    return concat_matching_names(
        {
            "order_id": isnull("order_id"),
            "order_date": isnull("order_date") | (year("order_date") < FIRST_YEAR),
            "status": isnull("status"),
            "fulfilment": isnull("fulfilment"),
            "sales_channel": isnull("sales_channel"),
            "ship_service_level": service_level.isNull()
            | ~service_level.isin(*SERVICE_LEVELS),
            "style": isnull("style"),
            "sku": isnull("sku"),
            "category": isnull("category"),
            "size": isnull("size"),
            "currency": ~col("currency").isin(*CURRENCIES),
            "ship_country": ~col("ship_country").isin(*COUNTRIES),
            "b2b": isnull("b2b"),
        }
    )


def quarantine_invalid_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Split raw lines into the passing and quarantine tables, and return the quarantined lines.

    Both tables preserve the source values, so the passing table can replace the report as a build
    input and quarantined lines can be corrected and reloaded.
    """
    flagged_df = lines.withColumn("failed_columns", failed_columns())
    is_valid = col("failed_columns") == ""
    staged_valid, flagged_df = warehouse.table(PASSING_TABLE).stage_where(
        flagged_df, is_valid, lines.columns
    )
    warehouse.publish(PASSING_TABLE, staged_valid)
    return warehouse.replace(QUARANTINE_TABLE, flagged_df.where("failed_columns != ''"))


@job
def quarantine_failing_lines(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Separate valid from invalid lines, and return the invalid ones with their failed columns."""
    quarantined_df = quarantine_invalid_lines(
        target or Warehouse.scratch(spark), read_raw_lines(spark, data_dir)
    )
    return quarantined_df.selectExpr(
        "row_index AS row_id", "order_id", "sku", "failed_columns"
    )
