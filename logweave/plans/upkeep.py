"""Jobs that keep stored tables up to date, share them, and tell what is missing."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.clean import clean_logs
from logweave.operators.combined import clean_combined
from logweave.operators.stage import materialize
from logweave.operators.traffic import bytes_total, exact_bytes
from logweave.plans.behaviour import host_sessions
from logweave.plans.common import clean_records, clean_with_time
from logweave.session import names_below
from logweave.sinks.dated import DatedTable
from logweave.sources import tables

HOST_TRAFFIC = T.StructType(
    [T.StructField("host", T.StringType()), T.StructField("requests", T.LongType()), T.StructField("bytes", T.DecimalType(38, 0))]
)


def _per_host(rows: DataFrame, requests: Column, sizes: str) -> DataFrame:
    totals = requests.alias("requests"), exact_bytes(sizes).cast("decimal(38,0)").alias("bytes")
    return rows.groupBy("log_date", "host").agg(*totals)


def refresh_traffic(lines: DataFrame, state: str) -> DataFrame:
    """Take the log files that are new in ``lines`` into the traffic stored under ``state``.

    What is stored is each day's traffic per host, so that a host seen in old
    and new files counts once without reading the old files again. Only days
    with new lines are rewritten; without new files nothing is. The names of the
    files taken in are stored before the days and count once these are complete,
    so a run that fails can be repeated. Returns the changed days:
    ``requests_before``, ``requests``, ``bytes`` and ``hosts``.
    """
    spark = lines.sparkSession
    table = DatedTable(spark, f"{state}/hosts", HOST_TRAFFIC)
    seen = [path for number in table.writes() for path in names_below(spark, f"{state}/files/{number}")]
    new = lines.join(spark.read.parquet(*seen), "file_name", "left_anti") if seen else lines
    files = materialize(new.select("file_name").distinct())
    clean = clean_logs(new, keep=("file_name",), with_time=True)
    added = materialize(_per_host(clean, F.count(F.lit(1)), "content_size"))
    days = [row[0] for row in added.select(F.col("log_date").cast("string")).distinct().collect()]
    before = table.read(days)
    counted = before.groupBy("log_date").agg(F.sum("requests").alias("requests_before"))
    if not files.isEmpty():
        files.write.mode("overwrite").parquet(f"{state}/files/{table.next_write()}")
        merged = _per_host(before.unionByName(added), F.sum("requests"), "bytes")
        counted = materialize(counted)
        table.write(merged.hint("rebalance", "log_date"), replace=True)
    totals = table.read(days).groupBy("log_date").agg(
        F.sum("requests").alias("requests"), bytes_total(exact_bytes("bytes")).alias("bytes"), F.count("*").alias("hosts")
    )
    return totals.join(counted, "log_date", "left").select(
        "log_date", F.coalesce("requests_before", F.lit(0)).cast("bigint").alias("requests_before"), "requests", "bytes", "hosts"
    )


def peak_sessions(sessions: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """Most sessions (session_start, session_end) open at one instant of each UTC day, and the first such instant.

    A session is open from its first to its last request, both included. Starts
    and ends are counted per instant first. The running number is then summed
    within ranges of time, each of which starts from the sum of those before it.
    """
    day = 86_400_000_000
    spans = sessions.select(F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"))
    spans = materialize(spans.groupBy("start", "end").agg(F.count("*").alias("n")))
    starts, ends = spans.select(F.col("start").alias("at"), F.col("n")), spans.select((F.col("end") + 1).alias("at"), (-F.col("n")).alias("n"))
    # A session that runs past midnight is open when the day begins.
    nights = spans.select(F.floor(F.col("start") / day).alias("first"), F.floor(F.col("end") / day).alias("last")).where("last > first").distinct()
    midnights = nights.select(F.explode(F.sequence(F.col("first") + 1, "last")).alias("day")).distinct().select((F.col("day") * day).alias("at"), F.lit(0).alias("n"))
    changes = starts.unionByName(ends).unionByName(midnights).groupBy("at").agg(F.sum("n").alias("n"))
    changes = materialize(changes.withColumn("range", F.floor(F.col("at") / (range_seconds * 1_000_000))))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range of time
    carried = changes.groupBy("range").agg(F.sum("n").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("range").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.withColumn("within", F.sum("n").over(within)).join(carried, "range")
    counted = counted.select("at", F.floor(F.col("at") / day).cast("int").alias("day"), (F.col("carried") + F.col("within")).alias("open")).where("open > 0")
    best = counted.groupBy("day").agg(F.max(F.struct("open", (-F.col("at")).alias("back"))).alias("best"))
    return best.select(
        F.date_from_unix_date("day").alias("day"), F.col("best.open").cast("bigint").alias("peak_sessions"),
        F.timestamp_micros(-F.col("best.back")).alias("peak_at"),
    )


def keyed_pseudonym(value: Column, spark: SparkSession, secret: str) -> Column:
    """HMAC-SHA-256 of a text under a secret, in hexadecimal, from built-in functions.

    The key reaches the query as a value of a one-row table, so that no plan shows it.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = spark.createDataFrame([tuple(bytearray(k ^ pad for k in key) for pad in (0x36, 0x5C))], "inner binary, outer binary")
    inner = F.unhex(F.sha2(F.concat(pads.select("inner").scalar(), value.cast("binary")), 256))
    return F.sha2(F.concat(pads.select("outer").scalar(), inner), 256)


def share_anonymous_logs(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Clean logs for outsiders: a pseudonym for each client, no query strings.

    The same secret gives a client the same pseudonym in every run; without it
    nobody can tell a client by trying out names or addresses.
    """
    if not secret:
        raise ValueError("an empty secret protects nobody")
    return clean_records(spark, folder).select(
        "line_id", keyed_pseudonym(F.col("host"), spark, secret).alias("client"), "timestamp", "method",
        F.substring_index("endpoint", "?", 1).alias("endpoint"), "protocol", "status", "content_size",
    )


def clean_combined_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records of files that mix Common and Combined Log Format, with referer and user agent where a line has them."""
    return clean_combined(tables.access_lines(spark, folder), keep=("line_id",))


def missing_days(files: DataFrame) -> DataFrame:
    """Days without a file between a server's first file and the latest day of any server.

    ``files`` has (file_name); the server is its folder and the day the eight
    digits before ``.gz``. Other names are ignored. ``days_silent`` counts the
    days since the server's last file before.
    """
    day = F.call_function("try_to_date", F.regexp_extract("file_name", r"([0-9]{8})\.gz\z", 1), F.lit("yyyyMMdd"))
    known = materialize(files.select(F.regexp_extract("file_name", r"(?s)\A(.*)/", 1).alias("server"), day.alias("day")).where("day IS NOT NULL").distinct())
    latest = known.agg(F.max("day")).first()[0]
    following = F.coalesce(F.lead("day").over(Window.partitionBy("server").orderBy("day")), F.date_add(F.lit(latest).cast("date"), 1))
    gaps = known.select("server", "day", following.alias("next")).where(F.datediff("next", "day") > 1)
    silent = gaps.select("server", "day", F.explode(F.sequence(F.lit(1), F.datediff("next", "day") - 1)).alias("days_silent"))
    return silent.select("server", F.date_add("day", F.col("days_silent")).alias("missing_day"), "days_silent")


def missing_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Days for which a server delivered no log file, up to the latest day of any server."""
    files = tables.access_lines(spark, folder, parallel=False).select("file_name").union(tables.file_log(spark, folder).select("file_name"))
    return missing_days(files)


def host_retention_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Of the hosts first seen in a week, how many and which share are active so many weeks later.

    Weeks start on Monday. A host has one row per active week when its first one is looked up.
    """
    weeks = clean_with_time(spark, folder).select("host", F.trunc("log_date", "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("host"))
    later = weeks.select(first.alias("cohort_week"), (F.datediff("week", first) / 7).cast("int").alias("weeks_later"))
    hosts = later.groupBy("cohort_week", "weeks_later").agg(F.count("*").alias("hosts"))
    everyone = F.first("hosts").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return hosts.select("cohort_week", "weeks_later", "hosts", (F.col("hosts") / everyone).alias("share"))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The most client sessions open at the same moment on each UTC day, and when that was first so."""
    return peak_sessions(host_sessions(spark, folder))
