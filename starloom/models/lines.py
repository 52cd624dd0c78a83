"""The cleaned order lines that every mart and report is built from.

An order line is keyed by (order_id, sku), using exact, null-safe equality. The report may contain
duplicates of a line; the first row is kept. Values are not trimmed, so whitespace is preserved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, lower, when

from starloom.functions.status import status_class
from starloom.functions.values import is_finite
from starloom.models.staging import stage
from starloom.models.states import resolve_states, normalize_state
from starloom.operators.dedupe import first_per_key
from starloom.operators.gathered import Gathered
from starloom.operators.repeats import deduplicate_by_key
from starloom.registry import job
from starloom.sources.tables import read_source

LINE_KEY = ("order_id", "sku")
UNKNOWN = "unknown"

# SQL for the first two digits of a six-digit postal code; null if the result overflows a tinyint.
POSTAL_REGION = "try_cast(ship_postal_code / 10000 AS tinyint)"

LINE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "order_status",
    "fulfilment",
    "sales_channel",
    "ship_service_level",
    "style",
    "sku",
    "category",
    "size",
    "asin",
    "courier_status",
    "quantity",
    "currency",
    "amount",
    "ship_city",
    "ship_state",
    "ship_postal_code",
    "ship_country",
    "promotion_id",
    "b2b",
    "fulfilled_by",
    "order_value",
    "is_cancelled",
)

# Case-insensitive labels. Codes such as sku, size and currency keep their original case.
LOWERCASE_COLUMNS = (
    "order_status",
    "fulfilment",
    "sales_channel",
    "ship_service_level",
    "category",
    "courier_status",
    "ship_city",
    "ship_country",
)

# Default values for nulls.
DEFAULTS = {
    "currency": "INR",
    "ship_city": UNKNOWN,
    "ship_state": UNKNOWN,
    "ship_country": UNKNOWN,
    "promotion_id": UNKNOWN,
    "fulfilled_by": UNKNOWN,
}


def first_rows(rows: DataFrame, number: str = "row_id") -> DataFrame:
    """Deduplicate order lines, keeping the row with the lowest value in the `number` column."""
    return first_per_key(rows, LINE_KEY, [number])


def get_latest_lines(rows: DataFrame) -> DataFrame:
    """Return each line's cleaned row with the highest row_id, its current version in the feed."""
    return first_per_key(rows, LINE_KEY, [desc("row_id")])


def standardise(staged: DataFrame) -> DataFrame:
    """Rename staged columns to their final names and normalize label values."""
    renamed = staged.withColumnsRenamed(
        {"index": "row_id", "date": "order_date", "status": "order_status"}
    )
    lowercased = {name: lower(name) for name in LOWERCASE_COLUMNS}
    return renamed.withColumns(
        {**lowercased, "ship_state": normalize_state(col("ship_state"))}
    )


def fix_invalid_values(rows: DataFrame) -> DataFrame:
    """Fill nulls, clamp negative quantities to zero and take the absolute value of prices."""
    filled = {name: coalesce(name, lit(default)) for name, default in DEFAULTS.items()}
    inferred_courier_status = when(col("order_status") == "cancelled", "cancelled")
    return rows.withColumns(
        {
            **filled,
            "courier_status": coalesce("courier_status", inferred_courier_status),
            "quantity": greatest("quantity", lit(0)),
            "amount": coalesce(F.abs("amount"), lit(0.0)),
        }
    )


def add_derived_columns(rows: DataFrame) -> DataFrame:
    """Classify order_status and add the order_value and is_cancelled columns."""
    status = col("order_status")
    return rows.withColumns(
        {
            "order_status": status_class(status),
            "order_value": col("quantity") * col("amount"),
            "is_cancelled": status.eqNullSafe("cancelled"),
        }
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """Apply row-level cleaning without dropping rows or resolving state codes."""
    return add_derived_columns(fix_invalid_values(standardise(stage(raw))))


def clean_lines(report: DataFrame, state_mapping: DataFrame) -> DataFrame:
    """Clean and deduplicate lines. For a large report, only potential duplicates are shuffled."""
    lines = deduplicate_by_key(clean_rows(report), LINE_KEY, ["row_id"])
    return resolve_states(lines, state_mapping).selectExpr(*LINE_COLUMNS)


def partition_lines_by_order(
    report: DataFrame, state_mapping: DataFrame | None = None
) -> Gathered:
    """Partition cleaned lines by order_id so order-level jobs reuse the deduplication shuffle.

    States are resolved only if `state_mapping` is provided.
    """
    cleaned = clean_rows(report)
    if state_mapping is not None:
        cleaned = resolve_states(cleaned, state_mapping)
    return Gathered.by(["order_id"], cleaned).then(first_rows)


def is_priced() -> Column:
    """Check whether a cleaned line has a positive, finite unit price."""
    return (col("amount") > 0) & is_finite(col("amount"))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated lines with their raw values, for jobs that need nulls preserved."""
    return first_rows(read_source(spark, data_dir, "sale_report"), "row_index")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned lines without the state mapping, for jobs that do not use ship_state.

    Cleaning runs before deduplication so that the shuffle carries derived flags and numbers
    instead of their source strings.
    """
    return first_rows(clean_rows(read_source(spark, data_dir, "sale_report")))


def sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines that were not cancelled."""
    return read_order_lines(spark, data_dir).where(~col("is_cancelled"))


def read_lines_with_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fully cleaned lines, with resolved states."""
    report = read_source(spark, data_dir, "sale_report")
    return clean_lines(report, read_source(spark, data_dir, "state_mapping"))


@job
def int_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully cleaned lines and register them as the temp view int_sales."""
    lines = read_lines_with_states(spark, data_dir)
    lines.createOrReplaceTempView("int_sales")
    return lines
