"""Traffic aggregates over clean records (requests, bytes, errors, hosts)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_instant(moment: datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC, whatever the session zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment).cast("timestamp")


def requests_and_bytes() -> list[Column]:
    """``requests`` (rows) and ``bytes`` (sum of content_size, NULL if too large for a bigint) aggregate columns."""
    return [F.count(F.lit(1)).alias("requests"), F.try_sum("content_size").alias("bytes")]


def exact_bytes(sizes: str | Column = "content_size") -> Column:
    """Sum of sizes as a decimal, which no number of valid sizes makes too large."""
    return F.sum((F.col(sizes) if isinstance(sizes, str) else sizes).cast("decimal(28,0)"))


def bytes_total(total: str | Column) -> Column:
    """An :func:`exact_bytes` sum as BIGINT; NULL if it is too large for one."""
    return (F.col(total) if isinstance(total, str) else total).try_cast("bigint")


def errors(threshold: int = 400) -> Column:
    """Rows whose status is at least ``threshold`` (0 when there are none)."""
    return F.count_if(F.col("status") >= threshold)


def traffic_over_time(
    logs: DataFrame,
    interval: str,
    slide: str | None = None,
    by: Sequence[str] = (),
    time_col: str = "event_time",
) -> DataFrame:
    """Requests and bytes per UTC time window of ``interval`` (sliding by ``slide``).

    Windows without rows are omitted. The aggregation is partial per task, so a
    window holding a large share of the rows is still one counter per task.
    """
    w = F.window(time_col, interval, slide) if slide else F.window(time_col, interval)
    agg = logs.groupBy(w.alias("w"), *by).agg(*requests_and_bytes())
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        "bytes",
        *by,
    )


def traffic_summary(logs: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: requests, distinct hosts, errors, and sum/min/max/mean of size.

    With ``approx`` the distinct-host count is a HyperLogLog++ estimate with
    relative standard deviation ``rsd`` (fixed memory per task instead of a
    shuffle of every distinct host).
    """
    hosts = F.approx_count_distinct("host", rsd) if approx else F.count_distinct("host")
    agg = logs.agg(
        F.count(F.lit(1)).alias("requests"),
        hosts.alias("distinct_hosts"),
        errors().alias("errors"),
        exact_bytes().alias("total_bytes"),
        F.min("content_size").alias("min_bytes"),
        F.max("content_size").alias("max_bytes"),
    )
    return agg.select(
        "requests",
        F.col("distinct_hosts").cast("bigint").alias("distinct_hosts"),
        F.col("errors").cast("bigint").alias("errors"),
        bytes_total("total_bytes").alias("total_bytes"),
        "min_bytes",
        "max_bytes",
        F.try_divide(F.col("total_bytes").cast("double"), F.col("requests")).alias("mean_bytes"),
    )


def search_logs(
    logs: DataFrame,
    start: datetime,
    end: datetime,
    where: Column | None = None,
    n: int = 100,
    time_col: str = "event_time",
    tie: str = "line_id",
) -> DataFrame:
    """The newest ``n`` rows with ``start <= time < end`` matching ``where``.

    A take-ordered: each task keeps its newest ``n`` and one task merges them.
    """
    cond = (F.col(time_col) >= utc_instant(start)) & (F.col(time_col) < utc_instant(end))
    if "log_date" in logs.columns:
        # A four-digit offset moves the written date by up to 100 hours, so this
        # wider date range keeps every match and lets a table partitioned by
        # log_date skip the other dates' files.
        first = (start.astimezone(timezone.utc) if start.tzinfo else start).date() - timedelta(days=5)
        last = (end.astimezone(timezone.utc) if end.tzinfo else end).date() + timedelta(days=5)
        cond = cond & F.col("log_date").between(F.lit(first), F.lit(last))
    if where is not None:
        cond = cond & where
    return logs.filter(cond).orderBy(F.col(time_col).desc(), F.col(tie).asc()).limit(n)
