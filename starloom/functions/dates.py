"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

SECONDS_PER_HOUR = 3600


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= 5


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from `start` to `end`, both TIMESTAMP_NTZ columns."""
    seconds = (col(end) - col(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_HOUR


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension's attribute expressions, keyed by column name.

    Weeks are ISO weeks and day_of_week starts at 0 for Sunday. A null date defaults to is_weekday
    true and quarter_label Q4, because reports filter on these columns and must not drop undated
    lines.
    """
    date_parts = {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "week_of_year": weekofyear(date_col),
        "day": dayofmonth(date_col),
        "day_of_week": dayofweek(date_col) - 1,
    }
    return {
        **{name: part.cast("bigint") for name, part in date_parts.items()},
        "day_name": date_format(date_col, "EEEE"),
        "month_name": date_format(date_col, "MMMM"),
        "is_weekday": coalesce(~is_weekend(date_col), lit(True)),
        "quarter_label": concat(
            lit("Q"), coalesce(quarter(date_col), lit(4)).cast("string")
        ),
    }
