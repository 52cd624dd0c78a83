"""Helpers for building sample source rows and writing them to a data directory."""

import csv
import io
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.tables import REPORT_COLUMNS, REPORT_FIELDS, SCHEMAS, source_path

FEED_START = datetime(2025, 4, 1)
CSV_HEADER = ",".join(header for _, _, header in REPORT_FIELDS)
DELIVERED = "Shipped - Delivered to Buyer"

# A synthetic, deliberately malformed CSV export line.
TRUNCATED_LINE = "7,O7,03-03-25"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def sale(row_index: int, **values) -> dict:
    """Build a report row that passes all data tests, with its own order ID unless overridden."""
    return {
        "row_index": row_index,
        "order_id": f"O{row_index}",
        "order_date": date(2025, 3, 3),
        "status": "Shipped",
        "fulfilment": "Platform",
        "sales_channel": "Webshop",
        "ship_service_level": "Standard",
        "style": "T1",
        "sku": "T1-M",
        "category": "Tunic",
        "size": "M",
        "asin": "L1",
        "courier_status": "Shipped",
        "qty": 1,
        "currency": "INR",
        "amount": 100.0,
        "ship_city": "Alder",
        "ship_state": "North",
        "ship_postal_code": 110001.0,
        "ship_country": "IN",
        "promotion_ids": None,
        "b2b": False,
        "fulfilled_by": None,
        "unnamed_22": None,
        **values,
    }


def at_hour(hour: float) -> datetime:
    return FEED_START + timedelta(hours=hour)


def notice(row_index: int, hour: float = 0, batch_no: int = 1, **values) -> dict:
    """Build a feed row exported `hour` hours after `FEED_START`."""
    return sale(row_index, batch_no=batch_no, exported_at=at_hour(hour), **values)


def market_line(row_id: int, **values) -> dict:
    """Build a cleaned marketplace order line, including the columns of all five dimensions."""
    cleaned = {
        "row_id": row_id,
        "order_status": "shipped",
        "courier_status": "shipped",
        "is_cancelled": False,
        "quantity": 1,
        "order_value": 100.0,
        "promotion_id": "unknown",
    }
    return sale(row_id, **cleaned | values)


def states(*entries: tuple[str | None, str | None]) -> list[dict]:
    return [
        {"line_no": line_no, "state_code": code, "state_name": name}
        for line_no, (code, name) in enumerate(entries, start=1)
    ]


def csv_line(row: dict) -> str:
    """Format a row as a CSV export line. Strings in typed columns are written unchanged."""
    values = [row[name] for name in REPORT_COLUMNS]
    fields = [
        f"{value:%m-%d-%y}" if isinstance(value, date) else value for value in values
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def add_rows(data_dir: str, table: str, rows: Iterable[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in columns])
    table_dir = Path(source_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    name = f"{uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    for name in SCHEMAS:
        add_rows(str(data_dir), name, tables.get(name, []))
    return str(data_dir)
