"""Stream jobs: batch parity under any split, resume, retry without repeats, restart policy."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logweave import schema as S
from logweave.operators.clean import clean_logs
from logweave.operators.traffic import traffic_over_time
from logweave.plans import live
from logweave.plans.cleaning import read_clean_table
from logweave.sources.files import stream_table
from logweave.streaming.control import run_with_restart
from logweave.streaming.ingest import checkpointed_ingest, clean_table_writer
from tests.helpers import assert_same_rows, collect


def split_table(src: str, dest: str, name: str, parts: int) -> None:
    """Write ``src`` as ``parts`` files named ``<name>-<k>.parquet`` in ``dest``."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), f"{dest}/{name}-{k:03d}.parquet")


@pytest.fixture(scope="module")
def landing(data_dir, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("landing"))
    split_table(f"{data_dir}/sf0.01/access_lines.parquet", dest, "access_lines", 5)
    split_table(f"{data_dir}/sf0.01/topic_messages.parquet", dest, "topic_messages", 3)
    return dest


def landed_lines(spark, folder):
    return spark.read.schema(S.ACCESS_LINES).option("pathGlobFilter", "access_lines*.parquet").parquet(folder)


def batch_hourly(spark, folder):
    lines = landed_lines(spark, folder)
    return collect(traffic_over_time(clean_logs(lines, keep=("line_id",), with_time=True), "1 hour"))


def test_live_hourly_equals_batch_for_any_split(spark, landing):
    want = batch_hourly(spark, landing)
    for max_files in (1, 2, None):
        got = collect(live.live_traffic_per_hour(spark, landing, max_files=max_files))
        assert_same_rows(got, want, f"max_files={max_files}")


def test_quality_counters_sum_over_batches(spark, landing):
    got = live.live_quality_counts(spark, landing, max_files=2).first()
    assert got.clean_rows + got.rejected_rows == got.total_lines == 17185
    assert got.clean_rows <= got.complete_lines


def test_stream_table_resumes_and_survives_a_failed_batch(spark, landing, tmp_path, data_dir):
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    src = str(tmp_path / "src")
    os.makedirs(src)
    files = sorted(f for f in os.listdir(landing) if f.startswith("access_lines"))
    for f in files[:2]:
        os.link(f"{landing}/{f}", f"{src}/{f}")
    writer = clean_table_writer(root)
    failures = {"left": 1}

    def flaky(batch, batch_id):
        writer(batch, batch_id)
        if failures["left"]:
            failures["left"] -= 1
            raise RuntimeError("sink failed after writing")  # made-up failure for the test

    def start():
        stream = stream_table(spark, src, "access_lines", S.ACCESS_LINES, max_files=1)
        return checkpointed_ingest(stream, flaky, ckpt, trigger={"availableNow": True})

    assert run_with_restart(start, max_restarts=2, backoff_seconds=0) == 1
    for f in files[2:]:
        os.link(f"{landing}/{f}", f"{src}/{f}")
    run_with_restart(start, max_restarts=0)
    run_with_restart(start, max_restarts=0)
    got = read_clean_table(spark, f"{root}/outcome=clean")
    rejected = spark.read.parquet(f"{root}/outcome=rejected")
    assert rejected.count() + got.count() == 17185
    ids = [r.line_id for r in got.select("line_id").collect()]
    assert len(ids) == len(set(ids))
    want = clean_logs(spark.read.parquet(f"{data_dir}/sf0.01/access_lines.parquet"), keep=("line_id",), with_time=True)
    assert_same_rows(collect(got, drop=("batch",)), collect(want), "stream table")


class FakeQuery:
    def __init__(self, error=None):
        self.error = error

    def awaitTermination(self):
        if self.error:
            raise self.error


def failing(n_failures):
    calls = {"n": 0}

    def start():
        calls["n"] += 1
        if calls["n"] <= n_failures:
            return FakeQuery(StreamingQueryException(message="boom", errorClass=None, messageParameters=None))
        return FakeQuery()

    return start, calls


def test_restart_policy_restarts_then_stops_cleanly():
    start, calls = failing(2)
    waits = []
    assert run_with_restart(start, max_restarts=3, backoff_seconds=1, sleep=waits.append) == 2
    assert calls["n"] == 3 and waits == [1, 2]


def test_restart_policy_does_not_restart_a_clean_stop():
    start, calls = failing(0)
    assert run_with_restart(start, max_restarts=3, sleep=lambda s: None) == 0 and calls["n"] == 1


def test_restart_policy_gives_up():
    start, calls = failing(10)
    with pytest.raises(StreamingQueryException):
        run_with_restart(start, max_restarts=2, backoff_seconds=0, sleep=lambda s: None)
    assert calls["n"] == 3


def test_live_errors_equal_batch_for_any_split(spark, landing):
    from pyspark.sql import functions as F

    lines = landed_lines(spark, landing)
    clean = clean_logs(lines, keep=("line_id",), with_time=True)
    want = clean.groupBy(F.window("event_time", "5 minutes").start.alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 500).alias("e"))
    want = [(r.s, r.n, r.e, r.e >= 20 and r.e >= 0.2 * r.n) for r in want.collect()]
    got = collect(live.live_error_counts(spark, landing, max_files=1))
    assert_same_rows(got, want, "live errors")


def test_append_mode_ignores_late_lines(spark, landing):
    got = {tuple(r)[0]: r.requests for r in live.live_traffic_append(spark, landing, max_files=1).collect()}
    full = {tuple(r)[0]: tuple(r)[2] for r in batch_hourly(spark, landing)}
    assert got and set(got) <= set(full)
    assert all(got[k] <= full[k] for k in got)


def test_console_stream_reads_each_message_once(spark, landing, tmp_path, data_dir):
    ckpt = str(tmp_path / "console-ckpt")
    total = spark.read.parquet(f"{data_dir}/sf0.01/topic_messages.parquet").count()
    assert live.topic_to_console(spark, landing, ckpt, max_files=1) == total
    assert live.topic_to_console(spark, landing, ckpt, max_files=1) == 0


def test_production_jobs_with_file_streams_for_their_sources(spark, landing, tmp_path, data_dir, monkeypatch):
    # The socket and Kafka readers are replaced by file streams of the same rows,
    # and the search connector by Parquet; everything else runs as in production.
    from pyspark.sql import functions as F

    from logweave.operators import topic as TP
    from logweave.sinks.index import IndexConnection
    from logweave.streaming import ingest

    monkeypatch.setattr(ingest, "read_socket", lambda s, h, p: stream_table(s, landing, "access_lines", S.ACCESS_LINES).select("value"))
    monkeypatch.setattr(ingest, "read_kafka", lambda s, srv, t: stream_table(s, landing, "topic_messages", S.TOPIC_ENVELOPE))
    conn = IndexConnection("es.local")
    once = {"availableNow": True}
    ingest.socket_ingest(spark, "localhost", 9999, str(tmp_path / "lines"), conn, str(tmp_path / "c1"), fmt="parquet", trigger=once)
    want = clean_logs(landed_lines(spark, landing))
    assert spark.read.parquet(str(tmp_path / "lines")).count() == want.count()

    ingest.topic_ingest(spark, "broker:9092", "weblogs", str(tmp_path / "docs"), conn, str(tmp_path / "c2"),
                        str(tmp_path / "quarantine"), fmt="parquet", trigger=once)
    msgs = spark.read.parquet(f"{data_dir}/sf0.01/topic_messages.parquet")
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert docs.select("doc_id").distinct().count() == TP.topic_documents(msgs).count()
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rejected.count() + docs.count() == msgs.count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0
