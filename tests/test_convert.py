"""Time conversion is independent of the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators.clean import clean_logs


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_instant_and_date_ignore_session_zone(spark, zone):
    line = 'a.example.com - - [05/Mar/2024:23:30:00 -0400] "GET /x HTTP/1.0" 200 1'
    df = spark.createDataFrame([(1, line)], "line_id long, value string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = clean_logs(df, keep=("line_id",), with_time=True).selectExpr(
            "timestamp", "unix_seconds(event_time) AS t", "CAST(log_date AS STRING) AS d"
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.timestamp == "2024-03-05T23:30:00-0400"
    assert row.t == int(dt.datetime(2024, 3, 6, 3, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row.d == "2024-03-05"


def test_dst_gap_wall_clock_is_kept(spark):
    # 02:30 on 10 March does not exist in US Eastern time; the written text and offset still define it.
    line = 'a.example.com - - [10/Mar/2024:02:30:00 -0500] "GET /x HTTP/1.0" 200 1'
    df = spark.createDataFrame([(1, line)], "line_id long, value string")
    row = clean_logs(df, keep=("line_id",), with_time=True).selectExpr("timestamp", "unix_seconds(event_time) AS t").first()
    assert row.timestamp == "2024-03-10T02:30:00-0500"
    assert row.t == int(dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.timezone.utc).timestamp())


def test_time_buckets_ignore_session_zone(spark, data_dir):
    from logweave.plans import behaviour, dashboard
    from tests.helpers import assert_same_rows, collect

    folder = f"{data_dir}/sf0.001"
    jobs = [dashboard.traffic_per_hour, dashboard.traffic_per_day_by_status, dashboard.busiest_minutes,
            dashboard.sliding_traffic_windows, behaviour.hourly_traffic_forecast]

    def run_all():
        # Instants compared as epoch seconds, so the comparison itself does not depend on the zone.
        out = []
        for job in jobs:
            df = job(spark, folder)
            cols = [f"unix_seconds(`{f.name}`) AS `{f.name}`" if f.dataType.simpleString() == "timestamp" else f"`{f.name}`"
                    for f in df.schema.fields]
            out.append(collect(df.selectExpr(*cols)))
        return out

    before = spark.conf.get("spark.sql.session.timeZone")
    utc = run_all()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        other = run_all()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for a, b, job in zip(utc, other, jobs):
        assert_same_rows(a, b, job.__name__)


def test_random_times_match_python_datetime(spark):
    import random

    from logweave.functions import convert as C

    rnd = random.Random(17)
    months = ["Jan", "feb", "MAR", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Foo"]
    texts = []
    for _ in range(5000):
        year = rnd.choice([1900, 1999, 2000, 2023, 2024, 2100, 2400, rnd.randint(1, 9999)])
        text = (f"{rnd.randint(0, 32):02d}/{rnd.choice(months)}/{year:04d}:{rnd.randint(0, 24):02d}:"
                f"{rnd.randint(0, 60):02d}:{rnd.randint(0, 60):02d} {rnd.choice('+-')}{rnd.randint(0, 14):02d}{rnd.choice([0, 30, 45]):02d}")
        texts.append((text,))
    df = spark.createDataFrame(texts, "ts string").select(
        "ts", C.iso_timestamp("ts").alias("iso"), F.unix_seconds(C.event_time("ts")).alias("t"),
        C.log_date("ts").cast("string").alias("d"))
    for row in df.collect():
        try:
            moment = dt.datetime.strptime(row.ts, "%d/%b/%Y:%H:%M:%S %z")
        except ValueError:
            assert (row.iso, row.t, row.d) == (None, None, None), row.ts
            continue
        # Four-digit year (Python's %Y does not pad years below 1000).
        assert row.iso == f"{moment.year:04d}" + moment.strftime("-%m-%dT%H:%M:%S%z"), row.ts
        assert row.t == int((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()), row.ts
        assert row.d == moment.date().isoformat(), row.ts
