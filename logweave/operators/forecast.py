"""Hourly request series and a seasonal forecast of the next hours.

Tables here have one row per hour that has requests, or per hour ahead. Hours
without requests count as 0 by the length of the span, so that one line with a
date centuries back adds one row and not all hours since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.stage import materialize


def hourly_series(logs: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``h`` (UTC hour start) and ``y`` (requests), one row per hour with requests."""
    hourly = logs.groupBy(F.window(time_col, "1 hour").start.alias("h")).agg(F.count(F.lit(1)).alias("requests"))
    return hourly.select("h", F.col("requests").cast("double").alias("y"))


def _times(first: Column, last: Column, phase: Column, period: int) -> Column:
    """How many of the numbers from ``first`` to ``last`` leave the remainder ``phase``."""
    return F.floor((last - phase) / period) - F.floor((first - 1 - phase) / period)


def seasonal_forecast(series: DataFrame, horizon_hours: int = 24, recent_days: int = 7) -> DataFrame:
    """Forecast ``horizon_hours`` hours after the last hour of ``series`` (columns ``h``, ``y``); no rows without one.

    A blend of weekly and daily seasonality: the mean of the same hour of the
    week over all past weeks, scaled by the ratio of the last ``recent_days``
    days' level to the overall level, averaged with the mean of the same hour
    of the day over the last ``recent_days`` days. Hours that ``series`` leaves
    out between its first and last count as 0.
    """
    # Stored, since it is read several times: otherwise each time would parse all log lines again.
    hours = materialize(series.select(F.floor(F.unix_seconds("h") / 3600).alias("hour"), "y"))
    # One row per hour with requests: a window over all of them is small.
    hours = hours.withColumn("recent", F.col("hour") > F.max("hour").over(Window.partitionBy()) - 24 * recent_days)
    weekly = hours.groupBy(F.pmod("hour", F.lit(168)).alias("of_week")).agg(F.sum("y").alias("week_sum"))
    daily = hours.where("recent").groupBy(F.pmod("hour", F.lit(24)).alias("of_day")).agg(F.sum("y").alias("day_sum"))
    span = hours.agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("y").alias("total"), F.sum(F.when(F.col("recent"), F.col("y"))).alias("recent_total")
    ).where("last IS NOT NULL")
    first, last, recent = F.col("first"), F.col("last"), F.greatest("first", F.col("last") - 24 * recent_days + 1)
    steps = span.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"))
    ahead = steps.select(
        (last + F.col("step")).alias("hour"), "first", "last", recent.alias("recent"),
        (F.col("total") / (last - first + 1)).alias("overall"), (F.col("recent_total") / (last - recent + 1)).alias("recent_level"),
    ).withColumns({"of_week": F.pmod("hour", F.lit(168)), "of_day": F.pmod("hour", F.lit(24))})
    joined = ahead.join(weekly, "of_week", "left").join(daily, "of_day", "left")
    weeks, days = _times(first, last, F.col("of_week"), 168), _times(F.col("recent"), last, F.col("of_day"), 24)
    weekly_c = F.when(weeks > 0, F.coalesce("week_sum", F.lit(0.0)) / weeks).otherwise(F.col("overall"))
    daily_c = F.when(days > 0, F.coalesce("day_sum", F.lit(0.0)) / days).otherwise(F.col("recent_level"))
    trend = F.when(F.col("overall") > 0, F.col("recent_level") / F.col("overall")).otherwise(F.lit(1.0))
    return joined.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
        F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("window_end"),
        (0.5 * weekly_c * trend + 0.5 * daily_c).alias("forecast_requests"),
        weekly_c.alias("weekly_component"),
        daily_c.alias("daily_component"),
    )
