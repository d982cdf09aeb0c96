"""Client behaviour: sessions, navigation, late lines, heavy hitters, clusters, forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators import forecast as FC
from logweave.operators import sessions as SE
from logweave.operators.rank import heavy_hitters
from logweave.operators.stage import materialize
from logweave.operators.traffic import exact_bytes
from logweave.operators.walk import stationary_rank
from logweave.plans.common import clean_with_time
from logweave.streaming.live import is_ahead

SESSION_GAP_SECONDS = 30 * 60


def host_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per client host: runs of requests with no gap over thirty minutes."""
    return SE.sessions(clean_with_time(spark, folder), gap_seconds=SESSION_GAP_SECONDS)


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions by length: requests per session in power-of-two buckets.

    bucket k holds sessions with 2^(k-1) <= requests < 2^k; per bucket the
    number of sessions, their requests and their mean duration in seconds.
    """
    s = host_sessions(spark, folder)
    bucket = F.length(F.bin("requests")).cast("int")
    return s.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.avg(F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("mean_duration_seconds"),
    )


def endpoint_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often visitors go from one endpoint to the next within a session."""
    return SE.transitions(clean_with_time(spark, folder), gap_seconds=SESSION_GAP_SECONDS)


def entry_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Where visits begin and end, and where they do both with a single request."""
    return SE.entries_and_exits(clean_with_time(spark, folder), gap_seconds=SESSION_GAP_SECONDS)


def endpoint_stationary_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run visit share of each endpoint under a random walk over session transitions."""
    edges = materialize(endpoint_transitions(spark, folder))
    return stationary_rank(edges).select(F.col("node").alias("endpoint"), "score")


def endpoint_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoints with at least 1% of requests, found in one pass by a sketch."""
    return heavy_hitters(clean_with_time(spark, folder), "endpoint", percent=1).withColumnRenamed("count_est", "requests_est")


def late_lines_report(spark: SparkSession, folder: str, late_seconds: int = 3600) -> DataFrame:
    """Clean lines whose event time is over an hour before an earlier line of the same file.

    See :func:`logweave.operators.sessions.late_rows`.
    """
    clean = clean_with_time(spark, folder, keep=("line_id", "file_name", "line_no"))
    slim = materialize(clean.select("line_id", "file_name", "line_no", "event_time"))
    return SE.late_rows(slim, late_seconds)


def host_features(logs: DataFrame) -> DataFrame:
    """Per host: requests, error share, mean bytes, active UTC hours, distinct endpoints."""
    return logs.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_if(F.col("status") >= 400) / F.count(F.lit(1))).alias("error_share"),
        (exact_bytes().cast("double") / F.count(F.lit(1))).alias("mean_bytes"),
        F.count_distinct(F.window("event_time", "1 hour").start).alias("active_hours"),
        F.count_distinct("endpoint").alias("endpoints"),
    )


def host_behavior_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Hosts grouped by traffic behaviour with k-means on scaled, log-damped features.

    Clusters are numbered by their mean request volume (0 = lightest), so a
    proxy or crawler cluster keeps a stable, meaningful id. Training runs as
    distributed MLlib iterations over the per-host table.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = host_features(clean_with_time(spark, folder)).select(
        "host", "requests", "error_share", "mean_bytes", "active_hours", "endpoints",
        F.log1p("requests").alias("f_requests"),
        F.col("error_share").alias("f_errors"),
        F.log1p("mean_bytes").alias("f_bytes"),
        F.log1p("active_hours").alias("f_hours"),
        F.log1p(F.col("endpoints") / F.col("requests")).alias("f_spread"),
    ).checkpoint()
    columns = ["host", "cluster", "requests", "error_share", "mean_bytes", "active_hours", "endpoints"]
    if feats.select("f_requests", "f_errors", "f_bytes", "f_hours", "f_spread").distinct().limit(2).count() < 2:
        return feats.withColumn("cluster", F.lit(0)).select(*columns)  # k-means needs two points
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_requests", "f_errors", "f_bytes", "f_hours", "f_spread"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_raw"),
    ])
    assigned = pipeline.fit(feats).transform(feats)
    order = assigned.groupBy("cluster_raw").agg(F.avg("requests").alias("_mean"))
    ids = order.select("cluster_raw", (F.row_number().over(Window.orderBy("_mean", "cluster_raw")) - 1).alias("cluster"))
    return assigned.join(F.broadcast(ids), "cluster_raw").withColumn("cluster", F.col("cluster").cast("int")).select(*columns)


def hourly_traffic_forecast(spark: SparkSession, folder: str, horizon_hours: int = 24) -> DataFrame:
    """Requests forecast for each hour of the day after the last observed hour.

    Seasonal-naive blend on the UTC hourly series (see
    :func:`logweave.operators.forecast.seasonal_forecast`). Lines dated well
    after their file's day are left out: the series would reach up to them.
    """
    logs = clean_with_time(spark, folder, keep=("line_id", "file_name")).where(~is_ahead())
    series = FC.hourly_series(logs)
    return FC.seasonal_forecast(series, horizon_hours)
