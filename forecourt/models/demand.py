"""Daily workshop demand forecast: a trend per service type, times month and weekday factors.

Visits are aggregated by service type and day in one pass, and all later steps use those counts.
The factors are pooled across service types, since rare types are too noisy to fit separately.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import materialize

# Exactly 52 weeks, so that weekday effects cancel out of yearly means and the trend.
SEASONAL_PERIOD_DAYS = 364
# The trend is fitted on the full history, with weights that decay at this half-life.
HALF_LIFE_DAYS = SEASONAL_PERIOD_DAYS
# Regularizes the slope, which is halved when the training days have this weighted standard
# deviation, so a short history gives a nearly flat trend.
SLOPE_PRIOR_DAYS = 30
# Added to a factor's numerator and denominator to shrink it towards 1 when there are few visits.
PRIOR_VISITS = 10


def forecast_visits(visits: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Forecast daily visits for an inclusive date range from earlier visits, alongside actuals."""
    daily_counts = (
        visits.dropna(subset=["service_type", "service_date"])
        .groupBy(F.upper("service_type").alias("service_type"), "service_date")
        .agg(F.count("*").alias("visits"))
    )
    calendar = materialize(
        _fill_missing_days(materialize(daily_counts, "daily"), start_date, end_date),
        "calendar",
    )
    history = calendar.filter(F.col("day_no") < 0)

    rolling_window = Window.partitionBy("service_type").orderBy("day_no")
    rolling_window = rolling_window.rowsBetween(
        -SEASONAL_PERIOD_DAYS // 2, SEASONAL_PERIOD_DAYS // 2 - 1
    )
    levels = history.withColumns(
        {
            "level": F.avg("visits").over(rolling_window),
            "span": F.count("*").over(rolling_window),
        }
    )
    factor = (F.sum("visits") + PRIOR_VISITS) / (F.sum("level") + PRIOR_VISITS)
    month_factors = (
        levels.filter(F.col("span") == SEASONAL_PERIOD_DAYS)
        .groupBy("month")
        .agg(factor.alias("season"))
    )
    weekday_factors = levels.groupBy("weekday").agg(factor.alias("rhythm"))
    with_factors = (
        calendar.join(F.broadcast(month_factors), "month", "left")
        .join(F.broadcast(weekday_factors), "weekday", "left")
        .fillna(1.0, ["season", "rhythm"])
    )
    forecast = (
        F.greatest(_weighted_linear_trend(), F.lit(0.0))
        * F.col("season")
        * F.col("rhythm")
    )
    return (
        with_factors.withColumn("forecast_visits", forecast)
        .filter(F.col("day_no") >= 0)
        .withColumnRenamed("visits", "actual_visits")
        .select("service_type", "service_date", "actual_visits", "forecast_visits")
    )


def _fill_missing_days(
    daily_counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per day for each service type with history, filling gaps with zero visits."""
    history = daily_counts.filter(F.col("service_date") < start_date)
    history_start = history.agg(F.min("service_date")).scalar()
    return (
        history.select("service_type")
        .distinct()
        .withColumn("days", F.sequence(history_start, F.lit(end_date)))
        .select("service_type", F.explode("days").alias("service_date"))
        .join(daily_counts, ["service_type", "service_date"], "left")
        .fillna(0, ["visits"])
        .withColumns(
            {
                "day_no": F.datediff("service_date", F.lit(start_date)),
                "month": F.month("service_date"),
                "weekday": F.dayofweek("service_date"),
            }
        )
    )


def _weighted_linear_trend() -> Column:
    """Fit a weighted linear trend to each service type's seasonally adjusted counts."""
    type_window = Window.partitionBy("service_type")
    day = F.col("day_no").cast("double")
    weight = F.when(day < 0, 2 ** (day / HALF_LIFE_DAYS))
    level = F.col("visits") / F.col("season")

    def mean(value: Column) -> Column:
        return F.sum(weight * value).over(type_window) / F.sum(weight).over(type_window)

    variance = mean(day * day) - mean(day) ** 2
    slope = (mean(day * level) - mean(day) * mean(level)) / (
        variance + SLOPE_PRIOR_DAYS**2
    )
    return mean(level) + slope * (day - mean(day))
