"""Live aggregates over a stream of clean records (event-time windows, sessions)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators import traffic as TR


def is_ahead(days: int = 2) -> Column:
    """Whether a line's event_time is over ``days`` days after the end of the day in its file_name.

    False where the name has no date. One such line would move a stream's
    watermark so far that every later line counts as late.
    """
    day = F.try_to_timestamp(F.regexp_extract("file_name", r"(\d{8})\D*$", 1), F.lit("yyyyMMdd"))
    return F.coalesce(F.col("event_time") >= day + F.expr(f"interval {days + 1} days"), F.lit(False))


def live_traffic(clean: DataFrame, interval: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Requests and bytes per event-time window, with a watermark of ``delay``.

    In complete output mode the whole table is re-emitted each batch and
    state is kept for every window, so no late row is dropped. In append
    mode each window is emitted once, after the watermark passes its end,
    rows behind the watermark are ignored and closed windows leave the state.
    """
    agg = clean.withWatermark("event_time", delay).groupBy(F.window("event_time", interval).alias("w")).agg(
        *TR.requests_and_bytes()
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "bytes")


def live_errors(
    clean: DataFrame,
    interval: str = "5 minutes",
    delay: str = "10 minutes",
    min_errors: int = 20,
    min_share: float = 0.2,
) -> DataFrame:
    """Requests and server errors (status >= 500) per window, with a surge ``alert``."""
    agg = clean.withWatermark("event_time", delay).groupBy(F.window("event_time", interval).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors")
    )
    errors = F.col("errors").cast("bigint")
    return agg.select(
        F.col("w.start").alias("window_start"),
        "requests",
        errors.alias("errors"),
        ((errors >= min_errors) & (errors >= F.lit(min_share) * F.col("requests"))).alias("alert"),
    )


def live_status_counts(documents: DataFrame) -> DataFrame:
    """Requests and bytes per status code (running totals; complete output mode)."""
    return documents.groupBy("status").agg(*TR.requests_and_bytes())


def live_sessions(clean: DataFrame, gap: str = "30 minutes", delay: str = "30 minutes") -> DataFrame:
    """Client sessions (no gap over ``gap``) emitted in append mode as the watermark closes them."""
    agg = clean.withWatermark("event_time", delay).groupBy("host", F.session_window("event_time", gap).alias("s")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        *TR.requests_and_bytes(),
    )
    return agg.select("host", "session_start", "session_end", "requests", "bytes")
