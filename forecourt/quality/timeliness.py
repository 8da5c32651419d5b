"""Checks for missing daily files, volume anomalies and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.labels import month_label


def build_feed_calendar(address_drops: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Return each day in the feed's date range, with gaps and volume against a trailing average.

    The windows process one row per calendar day, regardless of file size.
    """
    daily_counts = address_drops.groupBy("file_date").agg(F.count("*").alias("rows"))
    date_range = daily_counts.agg(
        F.min("file_date").alias("first"), F.max("file_date").alias("last")
    )
    date_spine = date_range.select(
        "first", F.explode(F.sequence("first", "last")).alias("file_date")
    )
    date_window = Window.partitionBy("first").orderBy("file_date")
    last_file_date = F.max(F.when(F.isnotnull("rows"), F.col("file_date"))).over(
        date_window
    )
    trailing_avg = F.avg("rows").over(date_window.rowsBetween(-lookback_days, -1))
    row_count = F.coalesce("rows", F.lit(0))
    return date_spine.join(daily_counts, "file_date", "left").select(
        "file_date",
        row_count.alias("row_count"),
        F.isnull("rows").alias("is_missing"),
        F.datediff("file_date", last_file_date).alias("days_since_file"),
        trailing_avg.alias("usual_rows"),
        (row_count / trailing_avg).alias("volume_ratio"),
    )


def compute_arrival_lags(df: DataFrame, event_col: str, arrival_col: str) -> DataFrame:
    """Summarise the lag in days between event date and arrival date, per event month."""
    event_date = F.col(event_col).cast("date")
    arrival_date = F.col(arrival_col).cast("date")
    lag_days = F.datediff(arrival_date, event_date)
    monthly_lags = (
        df.dropna(subset=[event_col, arrival_col])
        .groupBy(F.trunc(event_date, "month").alias("periode"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lag_days > 0).alias("late_rows"),
            F.count_if(arrival_date > F.last_day(event_date)).alias("after_month_rows"),
            F.max(lag_days).alias("max_lag_days"),
            F.avg(lag_days).alias("mean_lag_days"),
        )
    )
    return monthly_lags.withColumn("periode", month_label(F.col("periode")))
