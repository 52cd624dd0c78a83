"""Helpers for matching incoming rows to their stored versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.models.lines import LINE_KEY, clean_rows, first_rows
from starloom.operators.keyed import join_on, prefix_columns
from starloom.operators.membership import filter_by_keys
from starloom.storage.tables import Table

STORED_PREFIX = "stored_"


def join_stored_rows(table: Table, df: DataFrame) -> DataFrame:
    """Left join `df` (one row per key) to the table, adding the table's columns as stored_<name>.

    The table is first filtered to the keys in `df`, so `df` should be cheap to read twice. A
    table that does not exist yet is treated as empty, with the schema of `df`.
    """
    stored = table.rows_for(df) if table.exists() else df.limit(0)
    return join_on(
        df, prefix_columns(stored, STORED_PREFIX, table.key), table.key, "left"
    )


def get_newer_lines(table: Table, feed_lines: DataFrame) -> DataFrame:
    """Return the feed lines that are new or supersede a stored row, joined to that row.

    Feed rows always supersede report rows, so the table tracks each line's source in `from_feed`.
    """
    joined = join_stored_rows(table, feed_lines.withColumn("from_feed", lit(True)))
    return joined.where("stored_from_feed IS NOT TRUE OR row_id > stored_row_id")


def get_matching_report_lines(report: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the cleaned report rows for distinct `lines`, filtering first to avoid a full sort."""
    matched = filter_by_keys(
        report, lines.select(*LINE_KEY), LINE_KEY, spread=["row_index"]
    )
    return first_rows(clean_rows(matched))
