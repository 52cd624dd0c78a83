"""Strict parsing of CSV lines and their typed values.

Spark's CSV reader and casts tolerate stray quotes, whitespace around numbers, exponents and more.
These indicate a corrupt export, so the text is validated before it is cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# Matches one RFC 4180 field. Possessive quantifiers avoid backtracking on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# Use the double quote as the only escape character. By default, backslash and NUL also escape.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Two-digit years at or above this value are interpreted as 19xx.
CENTURY_PIVOT = "69"


def is_valid_record(line: Column, field_count: int) -> Column:
    """Check whether the line is a single RFC 4180 record with exactly `field_count` fields."""
    return line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{field_count - 1}}}\z")


def parse_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a record into a struct of unquoted, untrimmed fields. Empty fields become null."""
    schema = ", ".join(f"`{name}` string" for name in field_names)
    return from_csv(line, schema, QUOTE_OPTIONS)


def split_raw_fields(line: Column) -> Column:
    """Split a record into any number of fields, preserving quotes. Return null if malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)
    return when(line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), fields)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from `split_raw_fields`. Empty fields become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_integer(text: Column) -> Column:
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    return when(text.rlike(r"\A-?(?:\d+\.?\d*|\.\d+)\z"), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_date(text: Column) -> Column:
    """Parse an MM-DD-YY string, returning null if it is not a valid date."""
    year = substring(text, 7, 2)
    century = when(year < CENTURY_PIVOT, "20").otherwise("19")
    iso_date = concat(century, year, lit("-"), substring(text, 1, 5))
    return when(text.rlike(r"\A\d\d-\d\d-\d\d\z"), iso_date.try_cast("date"))


# Parsers keyed by type name. Each returns null for invalid input.
PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "boolean": parse_boolean,
    "date": parse_date,
}
