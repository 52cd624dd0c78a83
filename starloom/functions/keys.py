"""Deterministic surrogate keys, hashed from natural keys so jobs can derive them independently."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_replace,
    when,
)

from starloom.functions.values import is_finite

# Separator and null placeholder used in the hash input. Changing either invalidates stored keys.
FIELD_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Number format with enough decimal places for any double.
FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def surrogate_key(*fields: Column | str) -> Column:
    """Return the hex MD5 of the fields as strings. Use `plain_decimal_text` on doubles first."""
    columns = [col(field) if isinstance(field, str) else field for field in fields]
    string_cols = [
        coalesce(column.cast("string"), lit(NULL_PLACEHOLDER)) for column in columns
    ]
    return md5(concat_ws(FIELD_SEPARATOR, *string_cols))


def plain_decimal_text(number: Column) -> Column:
    """Format a double without scientific notation, e.g. 12345678.0 rather than 1.2345678E7.

    Whole numbers end in '.0'. Non-finite values are formatted as nan, inf or -inf.
    """
    # Adding zero normalizes -0.0 to 0.0, since grouping treats them as the same value.
    text = (number + 0.0).cast("string")
    magnitude = F.abs(number)
    return (
        when(((magnitude >= 1e-3) & (magnitude < 1e7)) | (magnitude == 0), text)
        .when(
            is_finite(number),
            call_function("format_number", number, lit(FULL_PRECISION_FORMAT)),
        )
        .otherwise(regexp_replace(lower(text), "infinity", "inf"))
    )
