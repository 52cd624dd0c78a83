"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def uniform_draw(*cols: Column | str) -> Column:
    """Hash `cols` to a uniform value in (0, 1), exclusive. Deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52
