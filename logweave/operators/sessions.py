"""Ordered work per key without one task per key: sessions and late rows.

Gap-based sessions per key (client host):

A session is a run of a key's rows, ordered by time (then a tie-breaker),
with no gap longer than ``gap_seconds``. A window partitioned by the key
alone would send every row of a busy key (a proxy can send a large share of
all requests) to one task. Instead:

1. Rows are windowed per (key, time bucket), so a busy key is spread over
   as many tasks as it has buckets.
2. Each bucket learns the last row of the key's previous non-empty bucket
   from a per-(key, bucket) aggregate; that row is added to the bucket as a
   marker (a union, not a join), so the first real row of every bucket sees
   its true predecessor.
3. Rows then carry ``new_session`` and the previous row's attributes; a
   bucket's rows before its first new session continue an earlier session.
   Partial sessions (one per bucket and local index) are stitched per key on
   a table whose size is bounded by the number of buckets and sessions, not
   by the number of rows.

Late rows (a running maximum per file over line numbers) use the same idea
with chunks of line numbers in place of time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.stage import materialize
from logweave.operators.traffic import bytes_total, exact_bytes


def mark_session_starts(
    rows: DataFrame,
    key: str = "host",
    time_col: str = "event_time",
    tie: str = "line_id",
    carry: Sequence[str] = ("endpoint",),
    gap_seconds: int = 1800,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Rows plus ``bucket``, ``new_session``, ``local_session`` and ``prev_<c>`` for each carried column.

    ``new_session`` is true at a key's first row and wherever the gap to the
    previous row exceeds ``gap_seconds`` (a gap of exactly ``gap_seconds``
    continues the session). ``local_session`` counts session starts within the
    row's (key, bucket), so 0 means the row continues a session begun in an
    earlier bucket.
    """
    micros = F.unix_micros(F.col(time_col))
    if "bucket" not in rows.columns:
        rows = rows.withColumn("bucket", F.floor(F.unix_seconds(F.col(time_col)) / bucket_seconds))
    extra = [c for c in rows.columns if c not in (key, time_col, tie, "bucket", *carry)]
    base = rows.select(key, time_col, tie, *carry, *extra, "bucket", F.lit(False).alias("_marker"))
    order = F.struct(F.col(time_col), F.col(tie), *[F.col(c) for c in carry])
    last_per_bucket = base.groupBy(key, "bucket").agg(F.max(order).alias("_last"))
    prev = F.lag("_last").over(Window.partitionBy(key).orderBy("bucket"))
    markers = (
        last_per_bucket.select(key, "bucket", prev.alias("_p"))
        .filter(F.col("_p").isNotNull())
        .select(
            key,
            F.col(f"_p.{time_col}").alias(time_col),
            F.col(f"_p.{tie}").alias(tie),
            *[F.col(f"_p.{c}").alias(c) for c in carry],
            *[F.lit(None).alias(c) for c in extra],
            "bucket",
            F.lit(True).alias("_marker"),
        )
    )
    both = base.unionByName(markers, allowMissingColumns=True)
    w = Window.partitionBy(key, "bucket").orderBy(F.col(time_col), F.col(tie), F.col("_marker").desc())
    prev_micros = F.lag(micros).over(w)
    flagged = both.select(
        "*",
        (prev_micros.isNull() | (micros - prev_micros > gap_seconds * 1_000_000)).alias("new_session"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
    )
    running = Window.partitionBy(key, "bucket").orderBy(F.col(time_col), F.col(tie), F.col("_marker").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = flagged.withColumn(
        "local_session", F.sum(F.when(F.col("new_session") & ~F.col("_marker"), 1).otherwise(0)).over(running)
    )
    return counted.filter(~F.col("_marker")).drop("_marker")


def sessions(
    logs: DataFrame,
    key: str = "host",
    time_col: str = "event_time",
    tie: str = "line_id",
    gap_seconds: int = 1800,
    bucket_seconds: int = 600,
) -> DataFrame:
    """One row per session: key, session_start, session_end, requests, bytes, endpoints.

    The marked rows are reduced once to one row per (key, bucket, partial
    session, endpoint); session boundaries and all statistics, including the
    distinct endpoint count, come from that table. A long session of a busy
    key therefore costs one row per distinct endpoint and bucket, not one per
    request.
    """
    slim = materialize(logs.select(key, time_col, tie, "endpoint", "content_size"))
    marked = mark_session_starts(slim, key, time_col, tie, carry=(), gap_seconds=gap_seconds,
                                 bucket_seconds=bucket_seconds)
    part_key = [key, "bucket", "local_session"]
    # Read twice below (session ids, then statistics): written once so the
    # marking windows run once.
    per_endpoint = materialize(
        marked.groupBy(*part_key, "endpoint").agg(
            F.count(F.lit(1)).alias("_n"),
            exact_bytes().alias("_bytes"),
            F.min(time_col).alias("_start"),
            F.max(time_col).alias("_end"),
        )
    )
    partials = per_endpoint.groupBy(*part_key).agg(F.min("_start").alias("_start"))
    opens = F.when(F.col("local_session") > 0, F.col("_start"))
    w = Window.partitionBy(key).orderBy("bucket", "local_session").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ids = partials.select(*part_key, F.last(opens, ignorenulls=True).over(w).alias("session_start"))
    per_session_endpoint = per_endpoint.join(ids, part_key).groupBy(key, "session_start", "endpoint").agg(
        F.sum("_n").alias("_n"), exact_bytes("_bytes").alias("_bytes"), F.max("_end").alias("_end")
    )
    return per_session_endpoint.groupBy(key, "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum("_n").cast("bigint").alias("requests"),
        bytes_total(exact_bytes("_bytes")).alias("bytes"),
        F.count(F.lit(1)).alias("endpoints"),
    )


def entries_and_exits(
    logs: DataFrame,
    key: str = "host",
    time_col: str = "event_time",
    tie: str = "line_id",
    gap_seconds: int = 1800,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Sessions that begin (``entries``) and end (``exits``) at each endpoint, and those of a single row (``bounces``).

    A session ends at the row before the key's next session start, or at the
    key's last row. Only these first and last rows leave their time bucket. A
    session's row is told by ``tie``, which no two rows share.
    """
    slim = materialize(logs.select(key, time_col, tie, "endpoint", F.col(tie).alias("row")))
    marked = mark_session_starts(slim, key, time_col, tie, ("endpoint", "row"), gap_seconds, bucket_seconds)
    starts = materialize(marked.where("new_session").select("endpoint", "row", "prev_endpoint", "prev_row"))
    last = slim.groupBy(key).agg(F.max_by(F.struct("endpoint", "row"), F.struct(time_col, tie)).alias("last")).select("last.*")
    ends = starts.where("prev_row IS NOT NULL").select(F.col("prev_endpoint").alias("endpoint"), F.col("prev_row").alias("row")).unionByName(last)
    one, none = F.lit(1), F.lit(0)
    edges = starts.select("endpoint", "row", one.alias("entry"), none.alias("exit")).unionByName(
        ends.select("endpoint", "row", none.alias("entry"), one.alias("exit"))
    )
    rows = edges.groupBy("row", "endpoint").agg(F.sum("entry").alias("entry"), F.sum("exit").alias("exit"))
    return rows.groupBy("endpoint").agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), F.sum(F.least("entry", "exit")).alias("bounces")
    )


def transitions(
    logs: DataFrame,
    key: str = "host",
    time_col: str = "event_time",
    tie: str = "line_id",
    gap_seconds: int = 1800,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Counts of consecutive (from_endpoint, to_endpoint) pairs within sessions."""
    slim = materialize(logs.select(key, time_col, tie, "endpoint"))
    marked = mark_session_starts(
        slim, key, time_col, tie, carry=("endpoint",),
        gap_seconds=gap_seconds, bucket_seconds=bucket_seconds,
    )
    pairs = marked.filter(~F.col("new_session")).select(
        F.col("prev_endpoint").alias("from_endpoint"), F.col("endpoint").alias("to_endpoint")
    )
    return pairs.groupBy("from_endpoint", "to_endpoint").agg(F.count(F.lit(1)).alias("transitions"))


def late_rows(
    rows: DataFrame,
    late_seconds: int = 3600,
    chunk_lines: int = 65536,
    key: str = "file_name",
    position: str = "line_no",
    time_col: str = "event_time",
    tie: str = "line_id",
) -> DataFrame:
    """Rows whose time is more than ``late_seconds`` before the latest time of an earlier row of the same key.

    ``prior_max`` is a running maximum over the key's earlier rows (by
    ``position``). Keys are cut into chunks of ``chunk_lines`` positions so
    one large file is spread over several tasks; each chunk starts from the
    maximum of the key's earlier chunks, added as a marker row (a union, not a
    join). Returns ``tie``, ``key``, ``position``, ``time_col`` and
    ``lag_seconds``.
    """
    base = rows.select(
        tie, key, position, time_col,
        F.floor(F.col(position) / chunk_lines).alias("chunk"), F.lit(False).alias("_marker"),
    )
    chunk_max = base.groupBy(key, "chunk").agg(F.max(time_col).alias("_m"))
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    markers = (
        chunk_max.select(key, "chunk", F.max("_m").over(earlier).alias(time_col))
        .filter(F.col(time_col).isNotNull())
        .select(
            F.lit(None).cast("bigint").alias(tie), key,
            F.lit(None).cast("bigint").alias(position), time_col, "chunk", F.lit(True).alias("_marker"),
        )
    )
    both = base.unionByName(markers)
    before = (
        Window.partitionBy(key, "chunk")
        .orderBy(F.col("_marker").desc(), F.col(position), F.col(tie))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scored = both.withColumn("prior_max", F.max(time_col).over(before)).filter(~F.col("_marker"))
    lag = F.unix_seconds("prior_max") - F.unix_seconds(time_col)
    return scored.filter(lag > late_seconds).select(tie, key, position, time_col, lag.cast("bigint").alias("lag_seconds"))
