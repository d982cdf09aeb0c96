"""Jobs that keep stored tables up to date, share logs, and report what is missing."""

import datetime as dt
import gzip
import hmac
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.clean import clean_logs
from logweave.operators.combined import split_combined
from logweave.plans import behaviour, cleaning, upkeep
from logweave.plans.common import clean_with_time
from logweave.sinks.dated import DatedTable, merge_small_files
from logweave.streaming import folder as landing_folder
from logweave.streaming.folder import ingest_log_folder, ingested_files

LINES = "line_id long, file_name string, line_no long, value string"


def line(host: str, day: int, size: int = 5, clock: str = "10:00:00") -> str:
    """A log line made up for the test."""
    return f'{host} - - [{day:02}/Mar/2024:{clock} -0000] "GET /x?q=1 HTTP/1.0" 200 {size}'


def data_files(folder) -> dict[str, float]:
    return {str(path): path.stat().st_mtime for path in folder.rglob("*.parquet") if "/_" not in str(path) and path.is_file()}


def fresh_counts(lines) -> set:
    return {tuple(r) for r in clean_logs(lines, with_time=True).groupBy("log_date").agg(F.count("*"), F.sum("content_size"), F.count_distinct("host")).collect()}


def test_refreshed_traffic_equals_a_fresh_count(spark, tmp_path):
    old = [(1, "a.gz", 1, line("a.b.cc", 1)), (2, "a.gz", 2, line("a.b.cc", 2)), (3, "a.gz", 3, line("d.b.cc", 2)), (4, "a.gz", 4, None)]
    new = [(5, "b.gz", 1, line("a.b.cc", 2, 9 * 10**18)), (6, "b.gz", 2, line("e.b.cc", 3, 7)), (7, "b.gz", 3, line("e.b.cc", 3, 8)), (8, "c.gz", 1, "junk")]
    state = str(tmp_path / "state")
    first = upkeep.refresh_traffic(spark.createDataFrame(old, LINES), state)
    assert sorted(tuple(r)[1:] for r in first.collect()) == [(0, 1, 5, 1), (0, 2, 10, 2)]
    days = {path for path in data_files(tmp_path / "state/hosts/data")}
    lines = spark.createDataFrame(old + new, LINES)
    got = {r.log_date.day: tuple(r)[1:] for r in upkeep.refresh_traffic(lines, state).collect()}
    assert got == {2: (2, 3, 9 * 10**18 + 10, 2), 3: (0, 2, 15, 1)}
    added = {path for path in data_files(tmp_path / "state/hosts/data")} - days
    assert added and not any("log_date=2024-03-01" in path for path in added)
    stored = DatedTable(spark, f"{state}/hosts", upkeep.HOST_TRAFFIC).read().groupBy("log_date").agg(F.sum("requests"), F.sum("bytes").cast("long"), F.count("*"))
    assert {tuple(r) for r in stored.collect()} == fresh_counts(lines)
    before = data_files(tmp_path)
    assert upkeep.refresh_traffic(lines, state).count() == 0 and data_files(tmp_path) == before


def test_refresh_that_fails_can_be_repeated(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(1, "a.gz", 1, line("a.b.cc", 1))], LINES)
    write = DatedTable.write

    def fail(self, rows, replace):
        rows.write.partitionBy("log_date").parquet(f"{self.path}/data/write={self.next_write()}")
        raise OSError("made-up loss of the store")

    monkeypatch.setattr(DatedTable, "write", fail)
    with pytest.raises(OSError):
        upkeep.refresh_traffic(lines, str(tmp_path))
    monkeypatch.setattr(DatedTable, "write", write)
    assert [tuple(r)[1:] for r in upkeep.refresh_traffic(lines, str(tmp_path)).collect()] == [(0, 1, 5, 1)]


def test_merging_keeps_every_row(spark, tmp_path, monkeypatch):
    table = DatedTable(spark, str(tmp_path / "t"), T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())]))
    for part in range(3):
        rows = spark.range(100).selectExpr("id % 40 n", "if(id % 7 = 0, null, 'x') s", f"date_add(date'2024-03-01', int(id % 2) * {part}) log_date")
        table.write(rows.repartition(2), replace=False)
    rows = Counter(map(tuple, table.read().collect()))

    def fail(self, moved, replace):
        moved.write.partitionBy("log_date").parquet(f"{self.path}/data/write={self.next_write()}")
        raise OSError("made-up loss of the store")

    with monkeypatch.context() as broken:
        broken.setattr(DatedTable, "write", fail)
        with pytest.raises(OSError):
            merge_small_files(table)
    assert Counter(map(tuple, table.read().collect())) == rows
    got = {r.log_date.day: tuple(r)[1:] for r in merge_small_files(table).collect()}
    assert got == {1: (200, 6, 1), 2: (50, 2, 1), 3: (50, 2, 1)}
    assert Counter(map(tuple, table.read().collect())) == rows
    before = data_files(tmp_path)
    assert {tuple(r)[2:] for r in merge_small_files(table).collect()} == {(1, 1)} and data_files(tmp_path) == before


def test_large_days_keep_several_files(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), T.StructType([T.StructField("n", T.LongType())]))
    table.write(spark.range(20_000).selectExpr("id n", "date'2024-03-01' log_date").repartition(12), replace=False)
    size = sum(path.stat().st_size for path in tmp_path.rglob("part-*.parquet") if "data" in str(path))
    whole = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(whole, "false")  # so small a day would otherwise go to one task
    try:
        row = merge_small_files(table, target_bytes=size // 3).first()
    finally:
        spark.conf.unset(whole)
    assert row.files_before == 12 and 1 < row.files_after <= 4 and table.read().select("n").distinct().count() == 20_000


def test_peaks_equal_trying_every_instant(spark):
    pick, zero = random.Random(2), dt.datetime(2024, 3, 1)
    spans = [(0, 0), (86_400, 86_400), (0, 86_400), (3 * 86_400 - 1, 3 * 86_400)]
    spans += [(start, start + pick.choice([0, 5, 3600, 90_000])) for start in (pick.randrange(4 * 86_400) for _ in range(60))]
    rows = spark.createDataFrame([(zero + dt.timedelta(seconds=a), zero + dt.timedelta(seconds=b)) for a, b in spans], "session_start timestamp, session_end timestamp")
    want = {}
    for day in range(8):
        instants = sorted({day * 86_400, *(a for a, _ in spans if a // 86_400 == day)})
        counts = [(sum(a <= at <= b for a, b in spans), at) for at in instants]
        most = max(n for n, _ in counts)
        if most:
            want[(zero + dt.timedelta(days=day)).date()] = (most, zero + dt.timedelta(seconds=next(at for n, at in counts if n == most)))
    for seconds in (3600, 7):
        assert {r.day: (r.peak_sessions, r.peak_at) for r in upkeep.peak_sessions(rows, seconds).collect()} == want
    assert upkeep.peak_sessions(rows.limit(0)).count() == 0


def test_pseudonyms_are_keyed_digests(spark, data_dir):
    folder, secret = f"{data_dir}/odd", "a made-up secret"
    shared = upkeep.share_anonymous_logs(spark, folder, secret)
    plan = shared._jdf.queryExecution().toString()
    pads = [bytes(k ^ pad for k in secret.encode()) for pad in (0x36, 0x5C)]
    assert secret not in plan and not any(pad.hex() in plan.lower() or str(list(pad))[1:-1] in plan for pad in pads)
    hosts = {r.line_id: (r.host, r.endpoint) for r in cleaning.clean_access_logs(spark, folder).collect()}
    rows = shared.collect()
    assert len(rows) == len(hosts)
    for row in rows:
        host, endpoint = hosts[row.line_id]
        assert row.client == hmac.new(secret.encode(), host.encode(), "sha256").hexdigest() and row.endpoint == endpoint.split("?")[0]
    long = spark.range(1).select(upkeep.keyed_pseudonym(F.lit("é"), spark, "k" * 100)).first()[0]
    assert long == hmac.new(b"k" * 100, "é".encode(), "sha256").hexdigest()


def test_quoted_texts_come_off_the_end(spark):
    pick = random.Random(4)
    pieces = ['"', '\\', '\\"', ' "', '" ', '" "', "5", " ", "a", "-", "é", "\n", "\\\\", '5 "']
    texts = ['5 "-" "x"', '5 "" ""', 'x "a" "b"', '5 "a\\"b" "c\\\\"', '5  "a" "b"', '5 "a" "b" "c"', '5 "a" "b" ', '5 "a" "b"\r\n', '5 "a\\\n" "b"', None, ""]
    texts += ["".join(pick.choice(pieces) for _ in range(pick.randint(1, 14))) for _ in range(4000)]
    texts += [f'5 "{"".join(pick.choice(pieces) for _ in range(4))}" "{pick.choice(pieces)}"' for _ in range(2000)]
    pattern = re.compile(r'(?<=[0-9]) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"\Z')
    rows = split_combined(spark.createDataFrame(list(enumerate(texts)), "id long, value string"), keep=("id",)).orderBy("id").collect()
    for text, row in zip(texts, rows, strict=True):
        stripped = re.sub(r"(\r\n|\r|\n)\Z", "", text or "")
        found = pattern.search(stripped)
        assert tuple(row)[1:] == ((stripped[: found.start()], *found.groups()) if found else (text, None, None)), text


def test_long_junk_takes_linear_time(spark):
    junk = ['1 "' * 300_000 + '"', "\\" * 500_000 + '"', '\\"' * 300_000 + '"', '1 "' + '\\"' * 300_000 + '" "a"']
    start = time.time()
    rows = split_combined(spark.createDataFrame([(text,) for text in junk], "value string")).collect()
    assert [row.user_agent for row in rows] == [None, None, None, "a"] and time.time() - start < 30


def test_combined_cleaning_adds_rows_only(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = upkeep.clean_combined_logs(spark, folder)
    common = rows.where("user_agent IS NULL").drop("referer", "user_agent")
    clean = cleaning.clean_access_logs(spark, folder)
    assert common.exceptAll(clean).count() == clean.exceptAll(common).count() == 0 < rows.count() - clean.count()


def test_missing_days_reach_to_the_last_day_of_any_server(spark):
    names = ["/a/log-20240228.gz", "/a/log-20240302.gz", "/a/log-20240302.gz", "/b/x/log-20240305.gz", "/A/log-20240304.gz", "/a/log-20240230.gz", "/a/readme", "/c/log-20240306.gz.tmp"]
    got = sorted(tuple(r) for r in upkeep.missing_days(spark.createDataFrame([(name,) for name in names], "file_name string")).collect())
    day = dt.date
    assert got == [
        ("/A", day(2024, 3, 5), 1), ("/a", day(2024, 2, 29), 1), ("/a", day(2024, 3, 1), 2), ("/a", day(2024, 3, 3), 1), ("/a", day(2024, 3, 4), 2), ("/a", day(2024, 3, 5), 3),
    ]
    assert upkeep.missing_days(spark.createDataFrame([("x",)], "file_name string")).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_retention_equals_sets_of_hosts(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    weeks = defaultdict(set)
    for row in clean_with_time(spark, folder).select("host", "log_date").distinct().collect():
        weeks[row.host].add(row.log_date - dt.timedelta(days=row.log_date.weekday()))
    want = Counter((min(own), (week - min(own)).days // 7) for own in weeks.values() for week in own)
    rows = upkeep.host_retention_by_week(spark, folder).collect()
    assert {(r.cohort_week, r.weeks_later): r.hosts for r in rows} == want
    assert all(r.share == r.hosts / want[r.cohort_week, 0] for r in rows)
    assert sum(r.hosts for r in rows if r.weeks_later == 0) == len(weeks)


def test_landing_folder_is_read_once_and_archived(spark, tmp_path):
    landing = tmp_path / "landing"

    def deliver(name: str, *lines: str) -> None:
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress("".join(f"{text}\n" for text in lines).encode()))

    def run() -> int:
        return ingest_log_folder(spark, str(landing), str(tmp_path / "state"), str(tmp_path / "archive"))

    deliver("s 1/b+c.gz", line("a.b.cc", 1), line("a.b.cc", 1), "", "junk")
    deliver("s2/d.gz", line("a.b.cc", 2))
    assert run() == 1
    deliver("s2/e.gz", "junk")
    assert run() == 2
    want = {("/s 1/b+c.gz", 1, 4, 2), ("/s2/d.gz", 1, 1, 1), ("/s2/e.gz", 2, 1, 0)}
    assert {tuple(r) for r in ingested_files(spark, str(tmp_path / "state")).collect()} == want
    run()
    assert {tuple(r) for r in ingested_files(spark, str(tmp_path / "state")).collect()} == want
    assert len(list((tmp_path / "archive").rglob("*.gz"))) + len(list(landing.rglob("*.gz"))) == 3
    assert list((tmp_path / "archive").rglob("d.gz")), "a stored file is archived once a later batch is planned"


def test_new_files_are_looked_up_by_few_tasks(spark, tmp_path, monkeypatch):
    tasks, write = [], landing_folder.write_outcomes
    monkeypatch.setattr(landing_folder, "write_outcomes", lambda *rows, **how: tasks.append(int(spark.conf.get(landing_folder.LOOKUP_TASKS))) or write(*rows, **how))
    before = spark.conf.get(landing_folder.LOOKUP_TASKS)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.gz").write_bytes(gzip.compress(b"junk\n"))
    ingest_log_folder(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/archive")
    assert tasks == [4 * spark.sparkContext.defaultParallelism] and spark.conf.get(landing_folder.LOOKUP_TASKS) == before


def test_peak_job_reads_the_sessions(spark, data_dir):
    folder = f"{data_dir}/odd"
    days = upkeep.peak_concurrent_sessions(spark, folder).collect()
    sessions = behaviour.host_sessions(spark, folder).collect()
    for row in days:
        assert row.peak_sessions == sum(s.session_start <= row.peak_at <= s.session_end for s in sessions)
