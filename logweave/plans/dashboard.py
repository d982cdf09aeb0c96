"""Dashboard tables and charts over the clean request records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import fields as D
from logweave.operators import traffic as TR
from logweave.operators.rank import value_counts, with_rank
from logweave.plans.common import clean_with_time


def requests_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests and bytes per status code, most requested first, with rank."""
    return value_counts(clean_with_time(spark, folder), "status")


def top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten client hosts with most requests, with their bytes and rank."""
    return value_counts(clean_with_time(spark, folder), "host", k=10)


def top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested endpoints, with their bytes and rank."""
    return value_counts(clean_with_time(spark, folder), "endpoint", k=10)


def requests_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per request method, every method, with rank.

    Methods are free text in dirty logs, so their number is not bounded: the
    rank is computed without gathering all of them in one task.
    """
    return value_counts(clean_with_time(spark, folder), "method", distributed=True)


def requests_by_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per protocol, every protocol, with rank (distributed, as for methods)."""
    return value_counts(clean_with_time(spark, folder), "protocol", distributed=True)


def traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: requests, distinct hosts, errors and size statistics."""
    return TR.traffic_summary(clean_with_time(spark, folder))


def traffic_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The summary with the distinct-host count estimated by HyperLogLog++."""
    return TR.traffic_summary(clean_with_time(spark, folder), approx=True)


def traffic_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per UTC hour holding at least one request."""
    return TR.traffic_over_time(clean_with_time(spark, folder), "1 hour")


def traffic_per_day_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per UTC day and status code."""
    return TR.traffic_over_time(clean_with_time(spark, folder), "1 day", by=("status",))


def sliding_traffic_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes in one-hour windows sliding every fifteen minutes."""
    return TR.traffic_over_time(clean_with_time(spark, folder), "60 minutes", slide="15 minutes")


SEARCH_START = datetime(2024, 3, 10)
SEARCH_END = datetime(2024, 3, 17)


def search_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest 404 responses between 10 and 17 March 2024 (UTC)."""
    logs = clean_with_time(spark, folder)
    return TR.search_logs(logs, SEARCH_START, SEARCH_END, where=F.col("status") == 404, n=100)


def top_error_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The ten endpoints that most often answer 404 Not Found."""
    agg = (
        clean_with_time(spark, folder)
        .filter(F.col("status") == 404)
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("not_found"))
    )
    return with_rank(agg, [F.col("not_found").desc(), F.col("endpoint").asc()], k=10)


def top_error_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten client hosts with most error responses (status 400 or above)."""
    agg = (
        clean_with_time(spark, folder)
        .groupBy("host")
        .agg(TR.errors().alias("errors"), F.count(F.lit(1)).alias("requests"))
        .filter(F.col("errors") > 0)
    )
    ranked = with_rank(agg, [F.col("errors").desc(), F.col("host").asc()], k=10)
    return ranked.select("host", F.col("errors").cast("bigint").alias("errors"), "requests", "rank")


def top_hosts_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten client hosts that downloaded the most bytes."""
    agg = clean_with_time(spark, folder).groupBy("host").agg(
        TR.exact_bytes().alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    ranked = with_rank(agg, [F.col("bytes").desc(), F.col("host").asc()], k=10)
    return ranked.withColumn("bytes", TR.bytes_total("bytes"))


def error_rate_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors and error share per UTC hour."""
    agg = clean_with_time(spark, folder).groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), TR.errors().alias("errors")
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        "requests",
        F.col("errors").cast("bigint").alias("errors"),
        (F.col("errors") / F.col("requests")).cast("double").alias("error_rate"),
    )


def busiest_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten UTC minutes with most requests, with their bytes and rank."""
    agg = clean_with_time(spark, folder).groupBy(F.window("event_time", "1 minute").start.alias("minute_start")).agg(
        *TR.requests_and_bytes()
    )
    return with_rank(agg, [F.col("requests").desc(), F.col("minute_start").asc()], k=10)


def hot_host_share(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest client host and its share of all requests.

    One aggregation per host, then one global pass that keeps both the total
    and the best host (most requests, then smallest name): no join.
    """
    per_host = clean_with_time(spark, folder).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    best = per_host.agg(
        F.sum("requests").alias("total"),
        F.min_by(F.struct("host", "requests"), F.struct((-F.col("requests")).alias("r"), F.col("host"))).alias("best"),
    )
    return best.filter(F.col("best").isNotNull()).select(
        F.col("best.host").alias("host"),
        F.col("best.requests").alias("requests"),
        (F.col("best.requests") / F.col("total")).cast("double").alias("share"),
    )


def endpoint_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint: requests and total, min, max and mean response size."""
    return clean_with_time(spark, folder).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        TR.bytes_total(TR.exact_bytes()).alias("total_bytes"),
        F.min("content_size").alias("min_bytes"),
        F.max("content_size").alias("max_bytes"),
        (TR.exact_bytes().cast("double") / F.count(F.lit(1))).alias("mean_bytes"),
    )


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes by the hour written in the line (server clock)."""
    logs = clean_with_time(spark, folder)
    return logs.groupBy(D.written_hour("timestamp").alias("hour")).agg(*TR.requests_and_bytes())


def requests_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes and number of days per ISO weekday of the written date."""
    logs = clean_with_time(spark, folder)
    return logs.groupBy(D.iso_weekday("log_date").alias("weekday")).agg(
        *TR.requests_and_bytes(), F.count_distinct("log_date").alias("days")
    )


def host_domain_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, hosts and bytes per client top-level domain ('ip' for addresses)."""
    logs = clean_with_time(spark, folder)
    return logs.groupBy(D.host_domain("host").alias("domain")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        TR.bytes_total(TR.exact_bytes()).alias("bytes"),
    )


def file_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per requested file extension."""
    logs = clean_with_time(spark, folder)
    return logs.groupBy(D.file_extension("endpoint").alias("extension")).agg(*TR.requests_and_bytes())


def response_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per power-of-two response-size bucket."""
    logs = clean_with_time(spark, folder)
    return logs.groupBy(D.size_bucket("content_size").alias("bucket")).agg(*TR.requests_and_bytes())


def crawler_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that fetched /robots.txt, with all their traffic."""
    logs = clean_with_time(spark, folder)
    per_host = logs.groupBy("host").agg(
        F.count_if(D.request_path("endpoint") == "/robots.txt").alias("robots_requests"),
        F.count(F.lit(1)).alias("requests"),
        TR.bytes_total(TR.exact_bytes()).alias("bytes"),
        F.count_distinct("endpoint").alias("distinct_endpoints"),
    )
    return per_host.filter(F.col("robots_requests") > 0).select(
        "host", F.col("robots_requests").cast("bigint").alias("robots_requests"), "requests", "bytes", "distinct_endpoints"
    )


def traffic_spikes(spark: SparkSession, folder: str, factor: float = 3.0, history_hours: int = 24) -> DataFrame:
    """UTC hours whose requests exceed ``factor`` times the mean of the preceding day.

    Hours are first counted (one row per non-empty hour, bounded by the time
    span, not the data volume); the trailing sum is a range window over epoch
    seconds, so hours without requests count as zero without being generated.
    """
    hourly = (
        clean_with_time(spark, folder)
        .groupBy(F.window("event_time", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("t", F.unix_seconds("window_start"))
    )
    span = history_hours * 3600
    trailing = Window.orderBy("t").rangeBetween(-span, -1)
    everything = Window.orderBy("t").rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scored = hourly.select(
        "window_start",
        "requests",
        "t",
        (F.coalesce(F.sum("requests").over(trailing), F.lit(0)) / float(history_hours)).alias("trailing_mean"),
        F.min("t").over(everything).alias("first_t"),
    )
    return scored.filter(
        (F.col("t") >= F.col("first_t") + span) & (F.col("requests") > factor * F.col("trailing_mean"))
    ).select("window_start", "requests", F.col("trailing_mean").cast("double"))


def endpoint_error_rates(spark: SparkSession, folder: str, min_requests: int = 20) -> DataFrame:
    """Per endpoint with at least ``min_requests`` requests: requests, errors (>= 400) and error share."""
    agg = clean_with_time(spark, folder).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), TR.errors().cast("bigint").alias("errors")
    )
    return agg.filter(F.col("requests") >= min_requests).select(
        "endpoint", "requests", "errors", (F.col("errors") / F.col("requests")).cast("double").alias("error_rate")
    )


def scanner_candidates(spark: SparkSession, folder: str, min_distinct_not_found: int = 10) -> DataFrame:
    """Hosts that asked for many different missing pages, as vulnerability scanners do.

    Per host with at least ``min_distinct_not_found`` distinct endpoints
    answered 404: those distinct endpoints, its 404 responses, all its
    requests and the share of them that were 404.
    """
    logs = clean_with_time(spark, folder)
    not_found = F.col("status") == 404
    per_host = logs.groupBy("host").agg(
        F.count_distinct(F.when(not_found, F.col("endpoint"))).alias("distinct_not_found"),
        F.count_if(not_found).cast("bigint").alias("not_found"),
        F.count(F.lit(1)).alias("requests"),
    )
    return per_host.filter(F.col("distinct_not_found") >= min_distinct_not_found).select(
        "host", "distinct_not_found", "not_found", "requests",
        (F.col("not_found") / F.col("requests")).cast("double").alias("not_found_share"),
    )
