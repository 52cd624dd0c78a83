"""Load the CSV sales export into the raw report table."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starloom.functions.csv_text import PARSERS, is_valid_record, parse_fields
from starloom.registry import job
from starloom.sources.tables import (
    REPORT_COLUMNS,
    REPORT_FIELDS,
    REPORT_TYPES,
    read_source,
)
from starloom.storage import files
from starloom.storage.tables import Table, Version
from starloom.storage.warehouse import Warehouse

REPORT_TABLE = "sale_report"
REJECTED_TABLE = "rejected_lines"
HEADER_START = f"{REPORT_FIELDS[0][2]},"
HEADER = ",".join(header for _, _, header in REPORT_FIELDS)
PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


class ExportRefused(Exception):
    """Raised when an export fails validation. The raw report is left unchanged."""


@dataclass(frozen=True)
class LoadedExport:
    """The report and rejected-lines tables written by a load."""

    report: DataFrame
    rejected: DataFrame


def read_lines(
    spark: SparkSession,
    path: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read the file_name and line_text of each line of the files at `path`, as a batch or stream.

    Records never span lines, so Spark can split a large file across tasks. A multi-part export
    is stored in a subfolder, whose name is used as its file_name. `part` is the path of the
    individual file, and `part_offset` is the start offset of the task's input split.
    """
    file_name = col("_metadata.file_name")
    if files.is_folder(spark, path):
        child_pattern = (
            rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{files.depth(spark, path)}}}/([^/]+)"
        )
        file_name = regexp_extract("_metadata.file_path", child_pattern, 1)
    # The scan returns URI-encoded names. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(replace(file_name, lit("+"), lit("%2B")))
    text = col("value")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    raw_df = (reader or spark.read).text(path, lineSep="\n", recursiveFileLookup=True)
    return raw_df.select(
        file_name.alias("file_name"),
        line.alias("line_text"),
        col("_metadata.file_path").alias("part"),
        col("_metadata.file_block_start").alias("part_offset"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the report columns, skipping empty lines and headers.

    `reason` is null for a valid line. Otherwise it is 'shape' for a malformed record, or the name
    of the first field that fails to parse, and line_text holds the original line.
    """
    line = col("line_text")
    record = when(
        is_valid_record(line, len(REPORT_COLUMNS)), parse_fields(line, REPORT_COLUMNS)
    )
    return parse_records(
        lines.where((line != "") & ~line.startswith(HEADER_START)), record
    )


def parse_records(lines: DataFrame, record: Column) -> DataFrame:
    """Parse a struct of string fields as in `parse_lines`. A null `record` means malformed."""
    # Using a generator ensures each record is split only once, regardless of downstream filters.
    records = lines.select(
        "file_name", "line_text", explode(array(record)).alias("record")
    )

    columns = {}
    error_reasons = [when(col("record").isNull(), "shape")]
    for name, type_name in REPORT_TYPES.items():
        columns[name] = text = col(f"record.{name}")
        if type_name in PARSERS:
            columns[name] = PARSERS[type_name](text)
            must_parse = lit(True) if name == "row_index" else text.isNotNull()
            error_reasons.append(when(must_parse & col(name).isNull(), name))

    parsed = records.withColumns(columns).withColumn("reason", coalesce(*error_reasons))
    rejected_text = when(col("reason").isNotNull(), col("line_text")).alias("line_text")
    return parsed.select("file_name", rejected_text, "reason", *REPORT_COLUMNS)


def stage_export(table: Table, lines: DataFrame) -> tuple[Version, DataFrame]:
    """Stage valid lines as report rows, and return the staged version and all parsed lines."""
    return table.stage_where(parse_lines(lines), isnull("reason"), REPORT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("reason").isNotNull()).select(
        "file_name", "line_text", "reason"
    )


def load_export(warehouse: Warehouse, path: str, guarded: bool = False) -> LoadedExport:
    """Replace the raw report with the CSV files at `path`, and quarantine invalid lines.

    The files are parsed and written once. The table's schema and a few sample rows are logged.
    If `guarded`, the export is rejected unless every file has the expected header and at least
    one row is valid.
    """
    lines = read_lines(warehouse.spark, path)
    if guarded:
        _check_headers(lines)
    return publish_export(
        warehouse, *stage_export(warehouse.table(REPORT_TABLE), lines), guarded
    )


def publish_export(
    warehouse: Warehouse, staged: Version, parsed: DataFrame, guarded: bool
) -> LoadedExport:
    """Write the rejected lines and publish the staged report, raising if `guarded` and empty."""
    rejected = warehouse.replace(REJECTED_TABLE, rejected_lines(parsed))
    if guarded and warehouse.table(REPORT_TABLE).read(staged).isEmpty():
        raise ExportRefused(f"0 rows loaded, {rejected.count()} lines rejected")
    report = warehouse.publish(REPORT_TABLE, staged)
    if log.isEnabledFor(logging.INFO):
        log.info("loaded %s\n%s", warehouse.qualified(REPORT_TABLE), preview(report))
    return LoadedExport(report, rejected)


def _check_headers(lines: DataFrame) -> None:
    """Validate each file's header. Fields are positional, so a mismatch would misalign columns."""
    line = col("line_text")
    is_expected = when(
        line.startswith(HEADER_START), regexp_replace(line, " +,", ",") == HEADER
    )
    header_checks = lines.groupBy("file_name").agg(
        bool_and(is_expected).alias("is_usual")
    )
    invalid_files = header_checks.where("is_usual IS NOT TRUE")
    count, example = invalid_files.agg(F.count("*"), F.min("file_name")).first()
    if count:
        raise ExportRefused(
            f"files without the usual header: {count}, such as {example}"
        )


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> str:
    """Format the schema and first `num_rows` rows of a DataFrame for display."""
    sample_rows = [", ".join(map(str, row)) for row in df.take(num_rows)]
    return "\n".join([df.schema.treeString().rstrip(), *sample_rows])


def drop_duplicate_and_conflicting_rows(report: DataFrame) -> DataFrame:
    """Deduplicate identical rows, and drop all rows of any row_index with conflicting values.

    Partial aggregation removes duplicates before the shuffle. Conflicts are detected by comparing
    the min and max row per key, so no task needs all the rows for one row_index.
    """
    row_struct = struct(*REPORT_COLUMNS)
    min_max_df = report.groupBy("row_index").agg(
        F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest")
    )
    return min_max_df.where(col("least") == col("greatest")).select("least.*")


def from_export_headers(df: DataFrame) -> DataFrame:
    """Convert an externally loaded table that uses the export's headers to the raw report schema.

    Typed columns may still be strings, as dates often are. An unparseable value fails the job.
    """
    source_types = dict(df.dtypes)
    columns = []
    for name, type_name, header in REPORT_FIELDS:
        value = text = col(f"`{header}`")
        if source_types[header] == "string" and type_name in PARSERS:
            parse_error = raise_error(concat(lit(f"not a valid {header}: "), text))
            value = when(
                text.isNotNull(), coalesce(PARSERS[type_name](text), parse_error)
            )
        columns.append(value.cast(type_name).alias(name))
    return df.select(*columns)


@job
def load_rejected_lines(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Quarantine the export lines that cannot be loaded, with their text and rejection reason."""
    parsed = parse_lines(read_source(spark, data_dir, "report_csv"))
    return (target or Warehouse.scratch(spark)).replace(
        REJECTED_TABLE, rejected_lines(parsed)
    )
