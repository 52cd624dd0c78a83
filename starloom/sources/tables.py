"""Source tables and their fixed schemas.

Each table is stored in the data folder as `<name>.parquet`, either a file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

# The columns of the sales export in file order: name, type and CSV header.
REPORT_FIELDS = (
    ("row_index", "bigint", "index"),
    ("order_id", "string", "Order ID"),
    ("order_date", "date", "Date"),
    ("status", "string", "Status"),
    ("fulfilment", "string", "Fulfilment"),
    ("sales_channel", "string", "Sales Channel"),
    ("ship_service_level", "string", "ship-service-level"),
    ("style", "string", "Style"),
    ("sku", "string", "SKU"),
    ("category", "string", "Category"),
    ("size", "string", "Size"),
    ("asin", "string", "ASIN"),
    ("courier_status", "string", "Courier Status"),
    ("qty", "bigint", "Qty"),
    ("currency", "string", "currency"),
    ("amount", "double", "Amount"),
    ("ship_city", "string", "ship-city"),
    ("ship_state", "string", "ship-state"),
    ("ship_postal_code", "double", "ship-postal-code"),
    ("ship_country", "string", "ship-country"),
    ("promotion_ids", "string", "promotion-ids"),
    ("b2b", "boolean", "B2B"),
    ("fulfilled_by", "string", "fulfilled-by"),
    ("unnamed_22", "string", "Unnamed: 22"),
)
REPORT_TYPES = {name: type_name for name, type_name, _ in REPORT_FIELDS}
REPORT_COLUMNS = tuple(REPORT_TYPES)
REPORT_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in REPORT_TYPES.items()
)

SCHEMAS = {
    # The raw export: one row per exported order line, with row_index as the unique key.
    "sale_report": REPORT_SCHEMA,
    # Change feed of order lines inserted or updated since the report. May contain duplicates.
    "report_feed": f"{REPORT_SCHEMA}, batch_no bigint, exported_at timestamp_ntz",
    # Raw text lines of the export files.
    "report_csv": "line_id bigint, file_name string, line_text string",
    # Manually maintained list of state codes and former names.
    "state_mapping": "line_no bigint, state_code string, state_name string",
    # Raw text lines of the next revision of the state list.
    "state_mapping_csv": "line_no bigint, line_text string",
    # Declarative data quality rules for the report, defined by analysts.
    "quality_rules": (
        "rule_id bigint, test_name string, target_column string, accepted array<string>, "
        "comparison string, bound double, scope_column string"
    ),
    # Cleaned order lines from a separate marketplace, with row_id as the unique key.
    "market_lines": (
        "row_id bigint, order_id string, order_date date, order_status string, fulfilment string, "
        "sales_channel string, ship_service_level string, style string, sku string, size string, "
        "courier_status string, quantity bigint, currency string, amount double, ship_city string, "
        "ship_state string, ship_postal_code double, promotion_id string, b2b boolean, "
        "order_value double, is_cancelled boolean"
    ),
    # Marketplace dimension tables, each with a unique numeric surrogate key.
    "market_dates": "date_sk bigint, order_date date",
    "market_products": (
        "product_sk bigint, sku string, style string, asin string, category string, size string"
    ),
    "market_locations": (
        "location_sk bigint, ship_city string, ship_state string, ship_postal_code double, "
        "ship_country string"
    ),
    "market_channels": (
        "channel_sk bigint, sales_channel string, fulfilment string, fulfilled_by string, "
        "ship_service_level string"
    ),
    "market_statuses": (
        "order_status_sk bigint, order_status string, courier_status string, is_cancelled boolean"
    ),
}


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table lazily. The explicit schema avoids opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))
