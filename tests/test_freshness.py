"""Indexing delays, first and last pages of visits, and a forecast over a very long span, on rows made up for the tests."""

import json
from datetime import datetime, timedelta

from logweave.operators.forecast import hourly_series, seasonal_forecast
from logweave.operators.sessions import entries_and_exits
from logweave.operators.topic import indexing_delays

NOON = datetime(2022, 5, 3, 12)
MESSAGES = "value binary, topic string, partition int, offset long, timestamp timestamp"
COMMITS = "batch_id long, topic string, partition int, start_offset long, end_offset long, committed_at timestamp"


def message(partition, offset, seconds):
    at = NOON + timedelta(seconds=seconds)
    line = f'a.example.com - - [{at:%d/%b/%Y:%H:%M:%S} -0000] "GET /x HTTP/1.0" 200 5'
    return json.dumps(line).encode(), "logs", partition, offset, at


def test_delay_counts_to_the_first_commit_that_holds_the_document(spark):
    rows = [message(0, 1, 0), message(0, 1, 0), message(0, 2, 10), message(0, 5000, 20), message(1, 1, 30), message(0, 9000, 3600)]
    commits = [
        (1, "logs", 0, 0, 3, None),
        (2, "logs", 0, 0, 3, NOON + timedelta(seconds=60)),
        (3, "logs", 0, 2, 6000, NOON + timedelta(seconds=90.5)),
        (4, "other", 1, 0, 9, NOON),
    ]
    got = indexing_delays(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(commits, COMMITS)).orderBy("window_start").collect()
    assert [tuple(row) for row in got] == [(NOON, 4, 1, 60.0, 70.5), (NOON + timedelta(hours=1), 1, 1, None, None)]


def test_visits_begin_end_and_bounce(spark):
    def at(minutes):
        return NOON + timedelta(minutes=minutes)

    visits = [("a", at(0), 1, "/in"), ("a", at(25), 2, "/mid"), ("a", at(50), 3, "/out"), ("a", at(90), 4, "/in"), ("b", at(0), 5, "/in"), ("b", at(0), 6, "/in")]
    got = entries_and_exits(spark.createDataFrame(visits, "host string, event_time timestamp, line_id long, endpoint string"))
    assert {tuple(row) for row in got.collect()} == {("/in", 3, 2, 1), ("/out", 0, 1, 0)}


def test_forecast_counts_empty_hours_without_a_row_for_each(spark):
    times = [datetime(1024, 1, 1), *(NOON + timedelta(hours=i) for i in range(48))]
    series = hourly_series(spark.createDataFrame([(time,) for time in times], "event_time timestamp"))
    assert series.count() == 49
    ahead = seasonal_forecast(series, 24).orderBy("window_start").collect()
    assert ahead[0].window_start == NOON + timedelta(hours=48) and len(ahead) == 24
    assert all(abs(row.daily_component - 2 / 7) < 1e-9 for row in ahead)
