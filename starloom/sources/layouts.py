"""Load exports with differing layouts by resolving each file's columns from its header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from starloom.functions.csv_text import split_raw_fields, unquote_field
from starloom.operators.lookup import lookup
from starloom.sources.export import (
    REPORT_TABLE,
    ExportRefused,
    LoadedExport,
    parse_records,
    publish_export,
    read_lines,
)
from starloom.sources.tables import REPORT_COLUMNS, REPORT_FIELDS
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse

REJECTED_FILES_TABLE = "refused_files"


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Detect each file's column layout from its first line.

    `width` is the column count and `places` holds the positions of the expected headers, matched
    case-insensitively. `missing` and `repeated` list those that are absent or duplicated.
    """
    # The task that reads a file's first split sees its lines in order.
    first_splits = lines.where("part_offset = 0").withColumn(
        "read", monotonically_increasing_id()
    )
    headers = first_splits.groupBy("part", "file_name").agg(
        min_by("line_text", "read").alias("header")
    )
    names = transform(
        split_raw_fields(col("header")), lambda field: lower(unquote_field(field))
    )
    expected_headers = lit([header for _, _, header in REPORT_FIELDS])

    def count_occurrences(header: Column) -> Column:
        return size(F.filter("names", lambda name: name == lower(header)))

    positions = transform(
        expected_headers, lambda header: array_position("names", lower(header))
    )
    return headers.withColumn("names", coalesce(names, array())).select(
        *headers.columns,
        size("names").alias("width"),
        positions.alias("places"),
        F.filter(expected_headers, lambda header: count_occurrences(header) == 0).alias(
            "missing"
        ),
        F.filter(expected_headers, lambda header: count_occurrences(header) > 1).alias(
            "repeated"
        ),
    )


def load_by_header(
    warehouse: Warehouse,
    path: str,
    guarded: bool = False,
    origin: Mapping[str, Column] | None = None,
) -> LoadedExport:
    """Replace the raw report with the CSV files at `path`, regardless of their column order.

    Unknown columns are ignored. Files with missing or duplicate expected headers are recorded in
    the refused_files table, and the rest are loaded as in `load_export`. If no file is valid, the
    export is rejected. `origin` defines provenance columns to prepend, as expressions on file_name.
    """
    origin = dict(origin or {})
    lines = read_lines(warehouse.spark, path)
    layouts = materialize(detect_file_layouts(lines), "layouts")
    is_accepted = expr("size(missing) + size(repeated) = 0")
    rejected_files = layouts.where(~is_accepted).select(
        "file_name", "part", "missing", "repeated"
    )
    warehouse.replace(REJECTED_FILES_TABLE, rejected_files)
    accepted_files = layouts.where(is_accepted).select(
        "part", "header", "width", "places"
    )
    if accepted_files.isEmpty():
        raise ExportRefused(
            f"no file has all the usual headers once; see {REJECTED_FILES_TABLE}"
        )

    lines_with_layout = lookup(
        lines, accepted_files, ["part"], spread=["line_text"], how="inner"
    )
    records = lines_with_layout.where("line_text NOT IN ('', header)")
    records = records.withColumn("fields", split_raw_fields(col("line_text")))
    columns = [
        unquote_field(expr(f"fields[int(places[{index}]) - 1]")).alias(name)
        for index, name in enumerate(REPORT_COLUMNS)
    ]
    parsed = parse_records(
        records, when(expr("size(fields) = width"), struct(*columns))
    )
    staged, parsed = warehouse.table(REPORT_TABLE).stage_where(
        parsed.withColumns(origin), isnull("reason"), [*origin, *REPORT_COLUMNS]
    )
    return publish_export(warehouse, staged, parsed, guarded)
