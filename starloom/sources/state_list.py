"""Load the manually maintained state code list. The first entry for a code takes precedence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from starloom.functions.csv_text import is_valid_record, parse_fields
from starloom.operators.frames import create_literal_df
from starloom.operators.ordered import WindowColumns
from starloom.sources.export import read_lines
from starloom.sources.india_states import INDIA_STATES
from starloom.sources.tables import SCHEMAS
from starloom.storage.warehouse import Warehouse

STATE_TABLE = "state_mapping"
FIELDS = ("state_code", "state_name")
HEADER = ",".join(FIELDS)


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse non-header lines with exactly two fields into line_no, state_code and state_name."""
    line = col("line_text")
    entries = lines.where((line != HEADER) & is_valid_record(line, len(FIELDS)))
    return entries.select("line_no", inline(array(parse_fields(line, FIELDS))))


def number_entries(entries: DataFrame) -> DataFrame:
    """Number the entries consecutively and flag the first entry for each state code."""
    numbered = WindowColumns(["line_no"], running={"file_position": lit(1)}).in_slices(
        entries
    )
    code = col("state_code")
    is_first = row_number().over(Window.partitionBy(code).orderBy("file_position")) == 1
    return numbered.select(
        "file_position", *FIELDS, (code.isNotNull() & is_first).alias("in_effect")
    )


def load_state_list(warehouse: Warehouse, path: str) -> DataFrame:
    """Replace the state table with the CSV file at `path`, and return the written rows."""
    # Lines are ordered only within an input split, so split offsets are needed for file order.
    split_columns = ("_metadata.file_path", "_metadata.file_block_start")
    sort_key = struct(*split_columns, monotonically_increasing_id().alias("row"))
    lines = read_lines(warehouse.spark, path).withColumn("line_no", sort_key)
    return warehouse.replace(STATE_TABLE, number_entries(parse_entries(lines)))


def read_state_mapping(warehouse: Warehouse) -> DataFrame:
    """Return the last loaded list, or the bundled default, with the state_mapping source schema."""
    if not warehouse.table(STATE_TABLE).exists():
        return india_state_mapping(warehouse.spark)
    return warehouse.read(STATE_TABLE).select(
        col("file_position").alias("line_no"), *FIELDS
    )


def india_state_mapping(spark: SparkSession) -> DataFrame:
    """Return the bundled list of Indian states with the state_mapping source schema."""
    entries = [(line_no, *entry) for line_no, entry in enumerate(INDIA_STATES, start=1)]
    return create_literal_df(spark, entries, SCHEMAS["state_mapping"])
