"""Cases in which rows or values were once lost."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logweave.functions.extract import extract_timestamp
from logweave.functions.messages import chat_fields, payload_kind
from logweave.operators.clean import clean_logs
from logweave.operators.parse import parse_logs
from logweave.operators.traffic import requests_and_bytes, search_logs

from logweave.plans import behaviour, daily, dashboard, live


def line(time: str, size: str = "5", status: str = "404") -> str:
    """A log line made up for the test."""
    return f'a.example.com - - [{time}] "GET /x HTTP/1.0" {status} {size}'


def test_search_finds_lines_with_any_written_offset(spark):
    times = ["12/Mar/2024:12:00:00 -0400", "10/Mar/2024:12:00:00 -4800", "09/Mar/2024:12:00:00 -9900"]
    logs = clean_logs(spark.createDataFrame([(i, line(t)) for i, t in enumerate(times)], "line_id long, value string"), keep=("line_id",), with_time=True)
    found = search_logs(logs, datetime(2024, 3, 10), datetime(2024, 3, 17))
    assert {row.line_id for row in found.collect()} == {0, 1, 2}


def test_byte_totals_beyond_a_bigint_are_null(spark):
    rows = spark.createDataFrame([(1, 9 * 10**18), (1, 9 * 10**18), (2, 7)], "k int, content_size long")
    assert {r.k: (r.requests, r.bytes) for r in rows.groupBy("k").agg(*requests_and_bytes()).collect()} == {1: (2, None), 2: (1, 7)}


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (dashboard.traffic_summary, "total_bytes"), (dashboard.traffic_summary_approx, "total_bytes"), (dashboard.top_hosts_by_bytes, "bytes"),
        (dashboard.endpoint_size_stats, "total_bytes"), (dashboard.host_domain_rollup, "bytes"), (dashboard.crawler_candidates, "bytes"),
        (behaviour.host_sessions, "bytes"), (behaviour.session_length_histogram, None), (behaviour.host_behavior_clusters, None),
        (daily.daily_bytes_running_total, "cumulative_bytes"),
    ],
)
def test_huge_sizes_fail_no_job(spark, tmp_path, job, column):
    lines = [(i, "/landing/access.log-20240305.gz", i, line("05/Mar/2024:10:00:00 -0000", str(9 * 10**18)).replace("/x", "/robots.txt")) for i in range(2)]
    rows = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, value string")
    rows.write.parquet(f"{tmp_path}/access_lines.parquet")
    got = job(spark, str(tmp_path)).collect()
    assert len(got) == 1 and (column is None or got[0][column] is None)


@pytest.mark.parametrize(("end", "size"), [("", "5"), ("\n", "5"), ("\r\n", "5"), ("\u0085", "5"), ("\u2028", "5"), ("\u2029\n", ""), ("\n\n", ""), ("\u0085\u0085", "")])
def test_line_ends_after_the_size(spark, end, size):
    text = line("05/Mar/2024:10:00:00 -0000") + end
    assert parse_logs(spark.createDataFrame([(text,)], "value string")).first().content_size == size


def test_objects_may_repeat_keys(spark):
    payload = F.lit('{"message":"a","x":{"k":1,"k":2},"user_id":1,"user_id":7}').cast("binary")
    assert tuple(spark.range(1).select(payload_kind(payload), *chat_fields(payload)).first()) == ("chat_message", 7, None, "a")


def test_lenient_time_is_the_strict_one_if_there_is_one(spark):
    text = "[01/Mar/2024:00:00:00 +0100] [02/Mar/2024:00:00:00 -0400]"
    row = spark.range(1).select(extract_timestamp(F.lit(text), lenient=True).alias("t")).first()
    assert row.t == "02/Mar/2024:00:00:00 -0400"


@pytest.mark.parametrize(
    ("payload", "kind"),
    [("{} {}", "not_json"), ('{"user_id":1} junk }', "not_json"), (' {"user_id":1} ', "chat_message"), ("[1] [2]", "not_json"), ("[1, 2]", "other_json"),
     ('{"k":1,"k":2} {}', "not_json"), ('{"k":1,"k":2}, {}', "not_json"), ("{'k':1,'k':2}", "not_json"), ('{"k":1,"k":2', "not_json")],
)
def test_payload_is_one_value_as_a_whole(spark, payload, kind):
    assert spark.range(1).select(payload_kind(F.lit(payload).cast("binary")).alias("k")).first().k == kind


@pytest.fixture(scope="module")
def folder_table(spark, data_dir, tmp_path_factory):
    """The smallest landing table as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("landing"))
    spark.read.parquet(f"{data_dir}/sf0.001/access_lines.parquet").repartition(3).write.parquet(f"{folder}/access_lines.parquet")
    return folder


@pytest.mark.parametrize("job", [live.live_traffic_per_hour, live.live_quality_counts, live.stream_logs_to_table, live.socket_logs_to_index])
def test_streams_read_folder_tables(spark, data_dir, folder_table, job):
    rows = [sorted(map(str, job(spark, folder).collect())) for folder in (f"{data_dir}/sf0.001", folder_table)]
    assert rows[0] and rows[0] == rows[1]


def test_future_dated_line_costs_no_later_window(spark, tmp_path):
    def file(name: str, day: int, *times: str) -> None:
        rows = [(day * 10 + i, f"/landing/access.log-202403{day:02}.gz", i, line(t)) for i, t in enumerate(times)]
        frame = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string").coalesce(1)
        frame.write.parquet(f"{tmp_path}/written-{name}")
        part = next((tmp_path / f"written-{name}").glob("part-*.parquet"))
        shutil.copy(part, tmp_path / f"access_lines-{name}.parquet")

    file("1", 1, "01/Mar/2024:10:00:00 -0000", "01/Jan/2099:00:00:00 -0000")
    for day in range(2, 5):
        file(str(day), day, f"{day:02}/Mar/2024:10:00:00 -0000")
    windows = live.live_traffic_append(spark, str(tmp_path), max_files=1).collect()
    assert sorted(w.window_start.day for w in windows) == [1, 2, 3]  # the last one is still open
    sessions = live.live_host_sessions(spark, str(tmp_path), max_files=1).collect()
    assert sorted((s.session_start.day, s.requests, s.bytes) for s in sessions) == [(1, 1, 5), (2, 1, 5), (3, 1, 5)]
