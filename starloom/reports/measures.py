"""Order line aggregations shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starloom.functions.values import sum_where


def line_count() -> Column:
    return count("*").alias("line_count")


def cancelled_lines() -> Column:
    return count_if("is_cancelled").alias("cancelled_lines")


def cancel_rate() -> Column:
    return (count_if("is_cancelled") / count("*")).alias("cancel_rate")


def units() -> Column:
    return F.sum("quantity").alias("units")


def order_value() -> Column:
    return F.sum("order_value").alias("order_value")


def net_value() -> Column:
    """Sum the order value of non-cancelled lines."""
    return sum_where(~col("is_cancelled"), "order_value").alias("net_value")


def sum_measures(*names: str) -> list[Column]:
    """Sum measures that were pre-aggregated at a finer grain."""
    return [F.sum(name).alias(name) for name in names]
