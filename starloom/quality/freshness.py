"""Source freshness checks based on the latest order date in the raw report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, explode, lit, when

from starloom.registry import job
from starloom.sources.tables import read_source

WARN_AFTER_DAYS = 7
ERROR_AFTER_DAYS = 30

# Dates on either side of each threshold, for a report ending on 31 March 2025.
CHECK_DAYS = (date(2025, 4, 7), date(2025, 4, 8), date(2025, 4, 30), date(2025, 5, 1))


def freshness(
    report: DataFrame,
    as_of: Sequence[date],
    warn_after_days: int = WARN_AFTER_DAYS,
    error_after_days: int = ERROR_AFTER_DAYS,
) -> DataFrame:
    """Return the report's age and status per `as_of` date. A report with no dates gets 'error'.

    Dates are passed in rather than read from the system clock to keep checks reproducible.
    """
    latest_date_df = report.agg(F.max("order_date").alias("newest_date"))
    checks = latest_date_df.select(
        explode(lit(list(as_of))).alias("as_of"), "newest_date"
    )
    age = datediff("as_of", "newest_date").cast("bigint")
    status = when(age <= warn_after_days, "pass").when(age <= error_after_days, "warn")
    return checks.withColumns({"age_days": age, "status": status.otherwise("error")})


@job
def source_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[date] = CHECK_DAYS
) -> DataFrame:
    """Report 'warn' if the latest order is over 7 days old, and 'error' if over 30."""
    return freshness(read_source(spark, data_dir, "sale_report"), as_of)
