"""Per-day reports by the calendar date written in each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import fields as D
from logweave.operators import traffic as TR
from logweave.plans.common import clean_with_time


def requests_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes and errors per written date."""
    return (
        clean_with_time(spark, folder)
        .groupBy("log_date")
        .agg(*TR.requests_and_bytes(), TR.errors().cast("bigint").alias("errors"))
    )


def unique_hosts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client hosts and requests per written date."""
    return (
        clean_with_time(spark, folder)
        .groupBy("log_date")
        .agg(F.count_distinct("host").alias("hosts"), F.count(F.lit(1)).alias("requests"))
    )


def requests_per_host_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Average requests per distinct host, per written date."""
    per_day = clean_with_time(spark, folder).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts")
    )
    return per_day.select("log_date", (F.col("requests") / F.col("hosts")).cast("double").alias("avg_requests_per_host"))


def new_hosts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts seen for the first time on each written date (0 on days with none).

    One chain over the per-(host, day) aggregate: each host's first day is a
    window minimum over its own days (at most one row per day of the span, so
    even the busiest host is a small partition), then every day counts the
    hosts whose first day it is. Days without new hosts keep their row.
    """
    host_days = clean_with_time(spark, folder).groupBy("host", "log_date").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("log_date").over(Window.partitionBy("host"))
    flagged = host_days.select("log_date", (F.col("log_date") == first).alias("_first"))
    return flagged.groupBy("log_date").agg(F.count_if("_first").cast("bigint").alias("new_hosts"))


def status_mix_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status class (1xx ... 5xx, other) per written date."""
    classes = ["s1xx", "s2xx", "s3xx", "s4xx", "s5xx", "other"]
    logs = clean_with_time(spark, folder).withColumn("cls", D.status_class("status"))
    aggs = [F.count_if(F.col("cls") == c).cast("bigint").alias(c) for c in classes]
    return logs.groupBy("log_date").agg(*aggs)


def top_endpoints_per_day(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most requested endpoints of each written date.

    The per-day rank filter is planned as a window group limit: each task keeps
    only its best ``k`` per day before the shuffle.
    """
    per_day = clean_with_time(spark, folder).groupBy("log_date", "endpoint").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("log_date").orderBy(F.col("requests").desc(), F.col("endpoint").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("log_date", "rank", "endpoint", "requests")


def daily_bytes_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per written date and the running total since the first date.

    The running sum is over the per-day aggregate (one row per day).
    """
    per_day = clean_with_time(spark, folder).groupBy("log_date").agg(TR.exact_bytes().alias("bytes"))
    w = Window.orderBy("log_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "log_date", TR.bytes_total("bytes").alias("bytes"), TR.bytes_total(TR.exact_bytes("bytes").over(w)).alias("cumulative_bytes")
    ).orderBy("log_date")


def distinct_endpoints_per_day_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact requests and estimated distinct endpoints per written date."""
    return (
        clean_with_time(spark, folder)
        .groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("endpoint", rsd).alias("endpoints"))
        .select("log_date", "requests", F.greatest(F.col("endpoints"), F.lit(1)).cast("bigint").alias("endpoints"))
    )


def content_size_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size.

    Greenwald-Khanna summaries per task, merged once: rank error at most
    ``1/accuracy`` of the rows.
    """
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return clean_with_time(spark, folder).agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
