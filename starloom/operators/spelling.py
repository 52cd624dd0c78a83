"""Fuzzy string matching by edit distance, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    lag,
    length,
    levenshtein,
    lit,
    md5,
    octet_length,
    overlay,
    sequence,
    when,
)

from starloom.operators.lookup import lookup

DIGEST_LENGTH = 32


def find_one_edit_edges(
    df: DataFrame, text_col: str, group_columns: Sequence[str]
) -> DataFrame:
    """Return edges (a, b) connecting distinct strings that are one edit apart within a group.

    Two strings are one edit apart if deleting a character turns one into the other, or deleting
    the same position from both makes them equal. Each string is therefore blocked on itself and on
    each single-deletion variant, and linked to one other string in the same block. This yields the
    same connected components as linking all such pairs. A block holds only one-character
    extensions of its key, so its size is bounded by the alphabet rather than the group size.
    """
    text, position = col(text_col), col("_place")
    deletion_variant = overlay(text, lit(""), position, lit(1))
    variants = (
        df.select(
            *group_columns,
            text_col,
            explode(sequence(lit(0), length(text))).alias("_place"),
        )
        .withColumn("_rest", when(position == 0, text).otherwise(deletion_variant))
        .withColumn("_rest", _digest_if_long(col("_rest")))
    )
    block_window = Window.partitionBy(*group_columns, "_rest").orderBy(
        position, text_col
    )
    neighbours = variants.withColumns(
        {
            "_first": first(text).over(block_window),
            "_first_place": first(position).over(block_window),
            "_before": lag(text).over(block_window),
            "_before_place": lag(position).over(block_window),
        }
    )
    matched_text = when(col("_first_place") == 0, col("_first")).when(
        col("_before_place") == position, col("_before")
    )
    return (
        neighbours.select(matched_text.alias("a"), text.alias("b"))
        .where("a != b")
        .distinct()
    )


def _digest_if_long(text: Column) -> Column:
    """Hash long strings to keep shuffle volume linear in string length."""
    return when(octet_length(text) < DIGEST_LENGTH, text).otherwise(md5(text))


def find_fuzzy_matches(
    texts_df: DataFrame,
    text_col: str,
    names_df: DataFrame,
    name_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct text and name pairs within `max_distance` edits, with their `distance`.

    Any other columns must be the same in both DataFrames, and are used as exact-match join keys.

    Each name is split into `max_distance` + 1 segments, so at least one segment is unedited and
    appears in a matching text near its original position (Li, Deng, Wang and Feng, "Pass-Join",
    2011). An equi-join on segments therefore finds the candidates with no false negatives.
    """
    group_columns = [column for column in texts_df.columns if column != text_col]
    num_segments = max_distance + 1
    segment_index = (
        names_df.withColumn("_size", length(name_col))
        .withColumn("_no", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("_piece", _piece(name_col, num_segments, shift="0"))
    )
    # The first unedited segment is preceded by as many edits as segments; other edits follow it.
    probe_structs = ", ".join(
        f"named_struct('_longer', {length_diff}, '_no', {segment_no}, '_shift', {shift})"
        for length_diff in range(-max_distance, num_segments)
        for segment_no in range(num_segments)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_distance - segment_no
    )
    probes = (
        texts_df.selectExpr("*", f"inline(array({probe_structs}))")
        .withColumn("_size", length(text_col) - col("_longer"))
        .withColumn("_piece", _piece(text_col, num_segments, shift="_shift"))
    )
    join_key = [*group_columns, "_size", "_no", "_piece"]
    candidates = lookup(probes, segment_index, join_key, spread=[text_col], how="inner")
    distance = (
        levenshtein(text_col, name_col, max_distance).cast("bigint").alias("distance")
    )
    return (
        candidates.select(*group_columns, text_col, name_col, distance)
        .where("distance >= 0")
        .distinct()
    )


def _piece(text_col: str, num_segments: int, shift: str) -> Column:
    """Extract the substring at segment `_no` of a name of length `_size`, offset by `shift`."""
    start = f"_no * _size div {num_segments}"
    end = f"(_no + 1) * _size div {num_segments}"
    return expr(f"substring(`{text_col}`, {start} + {shift} + 1, {end} - {start})")
