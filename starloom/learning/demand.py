"""Daily demand forecasts per category, in units.

A forecast is the category's recent level multiplied by two shop-wide factors: a day-of-week factor
and a seasonal factor from the same weeks a year earlier. All three use medians, so they are robust
to outliers such as promotion days or days with no exports.
"""

from datetime import date
from statistics import fmean, median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
)

from starloom.models.lines import sold_lines
from starloom.registry import job
from starloom.storage.scratch import materialize

LAST_HISTORY_DAY = date(2025, 3, 3)
HORIZON_DAYS = 28
LEVEL_DAYS = 28
PATTERN_WEEKS = 26
YEAR_DAYS = 364

# One prior year is weak evidence, so damp the seasonal ratio by this exponent and cap it at this factor.
SEASON_WEIGHT = 0.5
MAX_SEASON_FACTOR = 1.25


def forecast_demand(lines: DataFrame, last_history_day: date) -> DataFrame:
    """Return forecast_units and actual_units per category for each day of the forecast horizon."""
    day_offset = datediff("order_date", lit(last_history_day)).alias("day")
    daily_units = (
        lines.groupBy("category", day_offset)
        .agg(F.sum("quantity").alias("units"))
        .dropna()
    )
    daily_units = materialize(daily_units, "daily-units")

    last_year = daily_units.where(col("day").between(-YEAR_DAYS - LEVEL_DAYS, 0))
    shop_units = dict(last_year.groupBy("day").sum("units").collect())
    weekday_factor = lit(_compute_weekday_factors(shop_units))[pmod("day", lit(7))]

    day_offsets = explode(sequence(lit(1 - LEVEL_DAYS), lit(HORIZON_DAYS))).alias("day")
    is_history = col("day") <= 0
    date_spine = (
        daily_units.where(is_history)
        .select("category")
        .distinct()
        .select("category", day_offsets)
    )
    zero_filled = date_spine.join(daily_units, ["category", "day"], "left").fillna(
        0, "units"
    )
    level = coalesce(F.median(try_divide("units", weekday_factor)), lit(0.0))
    levels = zero_filled.where(is_history).groupBy("category").agg(level.alias("level"))
    return (
        zero_filled.where(~is_history)
        .join(levels, "category")
        .select(
            "category",
            date_add(lit(last_history_day), "day").alias("forecast_date"),
            col("units").alias("actual_units"),
            (
                col("level") * weekday_factor * _compute_seasonal_factor(shop_units)
            ).alias("forecast_units"),
        )
    )


def _compute_weekday_factors(units_by_day: dict[int, int]) -> list[float]:
    """Return each weekday's sales relative to the daily mean, indexed by day offset modulo 7."""
    weeks = [
        range(-7 * weeks_ago - 6, -7 * weeks_ago + 1)
        for weeks_ago in range(PATTERN_WEEKS)
    ]
    units_by_week = [
        {day % 7: units_by_day.get(day, 0) for day in week} for week in weeks
    ]
    active_weeks = [week for week in units_by_week if any(week.values())]
    if len(active_weeks) < 3:
        return [1.0] * 7
    return [
        median(week[day] / fmean(week.values()) for week in active_weeks)
        for day in range(7)
    ]


def _compute_seasonal_factor(units_by_day: dict[int, int]) -> float:
    """Estimate the ratio of upcoming to recent demand from the same weeks a year earlier."""
    before = median(
        units_by_day.get(day - YEAR_DAYS, 0) for day in range(1 - LEVEL_DAYS, 1)
    )
    after = median(
        units_by_day.get(day - YEAR_DAYS, 0) for day in range(1, HORIZON_DAYS + 1)
    )
    if not before or not after:
        return 1.0
    return min(
        max((after / before) ** SEASON_WEIGHT, 1 / MAX_SEASON_FACTOR), MAX_SEASON_FACTOR
    )


@job
def category_demand_forecast(
    spark: SparkSession, data_dir: str, last_history_day: date = LAST_HISTORY_DAY
) -> DataFrame:
    """Forecast four weeks of daily units per category, with actuals for comparison."""
    return forecast_demand(sold_lines(spark, data_dir), last_history_day)
