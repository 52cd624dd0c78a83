"""Descriptions of the warehouse columns, stored as column comments during a build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

COLUMN_DESCRIPTIONS = {
    "row_id": "Number of the export row that the line was taken from.",
    "order_id": "The order, as exported. An order has one line per sku.",
    "order_date": "Day on which the order was placed.",
    "order_status": "pending, shipped, delivered, returned, exception, cancelled or unknown.",
    "courier_status": "What the courier last reported; else cancelled for a cancelled line.",
    "is_cancelled": "Whether order_status is cancelled.",
    "sales_channel": "Where the buyer ordered, in lower case.",
    "fulfilment": "Who packs and sends the order, in lower case.",
    "fulfilled_by": "The delivery method as exported, or unknown.",
    "ship_service_level": "The shipping speed that the buyer chose, in lower case.",
    "sku": "Product code, as exported.",
    "style": "Design code that several skus share.",
    "size": "Size, as exported.",
    "asin": "Marketplace listing code. It describes a product and does not identify it.",
    "category": "Product group, in lower case.",
    "ship_city": "The city that the buyer typed, in lower case, or unknown.",
    "ship_state": "The listed name of the state code; else what was typed, in lower case.",
    "ship_postal_code": "Postal code of the destination. Without it a line has no location_sk.",
    "ship_country": "Country code in lower case, or unknown.",
    "promotion_id": "The promotion codes of the line, separated by commas, or unknown.",
    "b2b": "Whether the buyer is a business.",
    "currency": "Currency of amount and order_value; INR if none was exported.",
    "quantity": "Units ordered; 0 if missing or negative in the export.",
    "amount": "Price of one unit, without sign; 0 if missing in the export.",
    "order_value": "quantity times amount.",
    "year": "Calendar year.",
    "quarter": "Calendar quarter, from 1 to 4.",
    "quarter_label": "Q1 to Q4. Lines without a date count to Q4.",
    "month": "Month of the year, from 1 to 12.",
    "month_name": "Full English name of the month.",
    "day": "Day of the month.",
    "day_name": "Full English name of the weekday.",
    "week_of_year": "ISO 8601 week.",
    "day_of_week": "0 for Sunday to 6 for Saturday.",
    "is_weekday": "False on Saturday and Sunday only.",
    "fact_sales_sk": "Hash of order_id and sku.",
    "date_sk": "Key of dim_date: hash of order_date.",
    "product_sk": "Key of dim_product: hash of sku, style and size.",
    "location_sk": "Key of dim_location: hash of ship_city, ship_state and ship_postal_code.",
    "channel_sk": "Key of dim_channel: hash of sales_channel, fulfilment and ship_service_level.",
    "order_status_sk": "Key of dim_order_status: hash of both statuses and is_cancelled.",
}


def add_column_comments(df: DataFrame) -> DataFrame:
    """Attach each column's description, if it has one, as comment metadata."""
    comments = {
        name: {"comment": COLUMN_DESCRIPTIONS[name]}
        for name in df.columns
        if name in COLUMN_DESCRIPTIONS
    }
    return df.select(
        *[col(name).alias(name, metadata=comments.get(name)) for name in df.columns]
    )
