"""Laws that tie the jobs together, on the sf0.01 and odd tables."""

import json

import pytest
from pyspark.sql import functions as F

from logweave.operators import topic as TP
from logweave.plans import behaviour, cleaning, daily, dashboard, topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_audit_laws(spark, folder):
    a = cleaning.log_file_audit(spark, folder).first()
    assert a.clean_rows + a.rejected_rows == a.total_lines
    assert a.lines_with_nulls + a.lines_without_nulls == a.total_lines
    assert a.clean_rows <= a.complete_lines
    assert a.clean_rows == cleaning.clean_access_logs(spark, folder).count()


def test_lenient_contains_strict_with_same_values(spark, folder):
    strict = cleaning.clean_access_logs(spark, folder)
    lenient = cleaning.clean_access_logs_lenient(spark, folder)
    assert strict.subtract(lenient).count() == 0
    assert lenient.count() >= strict.count()


def test_rejects_per_file_law(spark, folder):
    per_file = {r.file_name: r.lines - r.rejected for r in cleaning.rejects_per_file(spark, folder).collect()}
    clean = cleaning.clean_access_logs(spark, folder).select("line_id")
    lines = spark.read.parquet(f"{folder}/access_lines.parquet").select("line_id", "file_name")
    counts = {r.file_name: r["count"] for r in lines.join(clean, "line_id").groupBy("file_name").count().collect()}
    assert {k: v for k, v in per_file.items() if v} == counts


def test_new_hosts_sum_to_distinct_hosts(spark, folder):
    total = daily.new_hosts_per_day(spark, folder).agg(F.sum("new_hosts")).first()[0]
    assert total == dashboard.traffic_summary(spark, folder).first().distinct_hosts


def test_status_mix_sums_to_day_rows(spark, folder):
    mix = daily.status_mix_per_day(spark, folder).select("log_date", (F.col("s1xx") + F.col("s2xx") + F.col("s3xx")
                                                                      + F.col("s4xx") + F.col("s5xx") + F.col("other")).alias("n"))
    per_day = daily.requests_per_day(spark, folder).select("log_date", F.col("requests").alias("n"))
    assert mix.subtract(per_day).count() == 0 and per_day.subtract(mix).count() == 0


def test_published_lines_decode_back_exactly(spark, folder):
    published = topic.publish_lines(spark, folder).select(
        F.lit("weblogs").alias("topic"), F.lit(0).alias("partition"), F.col("line_id").alias("offset"), "value", "key"
    )
    assert published.filter(F.col("key").isNotNull()).count() == 0
    back = TP.decode_messages(published).select(F.col("offset").alias("line_id"), F.col("line").alias("value"))
    lines = spark.read.parquet(f"{folder}/access_lines.parquet").filter("value IS NOT NULL").select("line_id", "value")
    # A stored line that ends in \r is published as ...\r\n, and decoding removes that \r\n as one
    # line terminator; every other line comes back exactly.
    expected = lines.select("line_id", F.regexp_replace("value", "\r\\z", "").alias("value"))
    assert back.subtract(expected).count() == 0 and expected.subtract(back).count() == 0


def test_encoded_records_decode_back(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    enc = {r.line_id: json.loads(bytes(r.value).decode()) for r in topic.encode_records_as_json(spark, folder).collect()}
    clean = {r.line_id: r.asDict() for r in cleaning.clean_access_logs(spark, folder).collect()}
    assert enc.keys() == clean.keys()
    for k, rec in clean.items():
        rec.pop("line_id")
        assert enc[k] == rec


def test_documents_and_rejected_messages_cover_topic(spark, folder):
    docs = topic.topic_documents(spark, folder).select("doc_id")
    rejected = topic.quarantine_rejected_messages(spark, folder).select(
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"))
    total = spark.read.parquet(f"{folder}/topic_messages.parquet").count()
    assert docs.count() + rejected.count() == total
    assert docs.intersect(rejected).count() == 0


def test_approximate_jobs_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = dashboard.traffic_summary(spark, folder).first()
    approx = dashboard.traffic_summary_approx(spark, folder).first()
    assert abs(approx.distinct_hosts - exact.distinct_hosts) <= 0.05 * exact.distinct_hosts
    assert approx.requests == exact.requests and approx.total_bytes == exact.total_bytes

    logs = cleaning.clean_logs_with_time(spark, folder)
    n = logs.count()
    ex = {r.log_date: r.e for r in logs.groupBy("log_date").agg(F.count_distinct("endpoint").alias("e")).collect()}
    for r in daily.distinct_endpoints_per_day_approx(spark, folder).collect():
        assert abs(r.endpoints - ex[r.log_date]) <= max(0.05 * ex[r.log_date], 1)

    sizes = sorted(r.content_size for r in logs.select("content_size").collect())
    q = daily.content_size_quantiles_approx(spark, folder).first()
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        lo = sum(1 for s in sizes if s < v) + 1
        hi = sum(1 for s in sizes if s <= v)
        assert hi >= p * n - 0.01 * n and lo <= p * n + 0.01 * n

    counts = {r.endpoint: r["count"] for r in logs.groupBy("endpoint").count().collect()}
    hits = {r.endpoint: r.requests_est for r in behaviour.endpoint_heavy_hitters_approx(spark, folder).collect()}
    for e, c in counts.items():
        if c >= 0.01 * n:
            assert e in hits and abs(hits[e] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert e not in hits


def test_forecast_and_clusters_are_well_formed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fc = behaviour.hourly_traffic_forecast(spark, folder).collect()
    assert len(fc) == 24 and all(r.forecast_requests >= 0 for r in fc)
    clusters = behaviour.host_behavior_clusters(spark, folder)
    hosts = cleaning.clean_logs_with_time(spark, folder).select("host").distinct().count()
    assert clusters.count() == hosts
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_date_table_and_quarantine_split_every_line(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    table = cleaning.clean_logs_by_date(spark, folder, path=str(tmp_path / "out"))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "outcome=rejected")).select("line_id", "raw", "reasons")
    want = cleaning.rejected_lines(spark, folder)
    assert quarantine.subtract(want).count() == 0 and want.subtract(quarantine).count() == 0
    total = spark.read.parquet(f"{folder}/access_lines.parquet").count()
    assert table.count() + quarantine.count() == total


def test_single_pass_topic_split_matches_batch_paths(spark, folder):
    msgs = spark.read.parquet(f"{folder}/topic_messages.parquet")
    classified = TP.classify_messages(msgs)
    for a, b in ((TP.documents_of(classified), TP.topic_documents(msgs)),
                 (TP.rejects_of(classified), TP.rejected_messages(msgs))):
        assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_forecast_beats_flat_mean_on_held_out_day(spark, data_dir):
    from logweave.operators import forecast as FC

    series = FC.hourly_series(cleaning.clean_logs_with_time(spark, f"{data_dir}/sf0.1")).toPandas()
    series = series.sort_values("h").reset_index(drop=True)
    history, held_out = series.iloc[:-24], series.iloc[-24:]
    hist_df = spark.createDataFrame(history[["h", "y"]])
    fc = FC.seasonal_forecast(hist_df, 24).toPandas().sort_values("window_start").reset_index(drop=True)
    assert list(fc.window_start) == list(held_out.h)
    model_mae = (fc.forecast_requests.values - held_out.y.values).__abs__().mean()
    flat_mae = (history.y.mean() - held_out.y.values).__abs__().mean()
    assert model_mae < flat_mae


def test_busiest_host_is_in_the_top_volume_cluster(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clusters = behaviour.host_behavior_clusters(spark, folder)
    top = dashboard.hot_host_share(spark, folder).first().host
    assert clusters.filter(F.col("host") == top).first().cluster == clusters.agg(F.max("cluster")).first()[0]
