"""Stream jobs over the landing folder, run to the end of the available input.

Each job reads ``access_lines`` (or ``topic_messages``) files from the folder
as a file stream, keeps its progress in a fresh checkpoint under the shared
folder, and returns what its sink holds after the last batch. ``max_files``
bounds the files per micro-batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave import schema as S
from logweave.operators import clean as CL
from logweave.operators import topic as TP
from logweave.operators.quality import quality_metrics
from logweave.plans.cleaning import read_clean_table
from logweave.schema import FIELDS
from logweave.session import fresh_dir
from logweave.sinks.console import write_console
from logweave.sinks.index import FolderIndex
from logweave.sources.files import stream_table
from logweave.sources.tables import access_lines
from logweave.streaming import live as LV
from logweave.streaming.control import run_with_restart
from logweave.streaming.ingest import (
    checkpointed_ingest,
    clean_table_writer,
    folder_index_writer,
    line_documents,
    message_documents_and_rejects,
)

ONCE = {"availableNow": True}
log = logging.getLogger(__name__)


def _lines(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, folder, "access_lines", S.ACCESS_LINES, max_files)


def _messages(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, folder, "topic_messages", S.TOPIC_ENVELOPE, max_files)


def _complete_result(stream: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Run a complete-mode aggregate; each batch's full table replaces the previous one."""
    base = fresh_dir(spark, purpose)
    out = f"{base}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = stream.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", f"{base}/checkpoint"
    ).trigger(**ONCE).start()
    q.awaitTermination()
    return spark.read.parquet(out)


def _append_result(stream: DataFrame, spark: SparkSession, purpose: str, schema, show: bool = False, state: str | None = None) -> DataFrame:
    """Run an append-mode stream; each batch lands in its own folder (rewritten on retry) and is printed if wanted.

    Returns this run's rows. With ``state``, a folder, the next run goes on from there.
    """
    base = state or fresh_dir(spark, purpose)
    out = f"{base}/result"
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch={int(batch_id)}"
        batch.write.mode("overwrite").parquet(path)
        written.append(path)
        if show:
            spark.read.schema(schema).parquet(path).show(truncate=False)

    q = stream.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", f"{base}/checkpoint"
    ).trigger(**ONCE).start()
    q.awaitTermination()
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dict.fromkeys(written)).drop("batch")


def live_traffic_per_hour(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Hourly traffic kept current as lines stream in (complete mode, 2-hour watermark)."""
    clean = CL.clean_logs(_lines(spark, folder, max_files), keep=("line_id",), with_time=True)
    return _complete_result(LV.live_traffic(clean, "1 hour", "2 hours"), spark, "live-traffic")


def live_traffic_append(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Hourly traffic emitted once per window as the 2-hour watermark passes it.

    Lines dated well after their file's day would move the watermark past all
    others; they are left out here and reported by ``future_dated_lines``.
    """
    clean = CL.clean_logs(_lines(spark, folder, max_files), keep=("line_id", "file_name"), with_time=True)
    schema = "window_start timestamp, window_end timestamp, requests bigint, bytes bigint"
    return _append_result(LV.live_traffic(clean.where(~LV.is_ahead()), "1 hour", "2 hours"), spark, "live-traffic-append", schema)


def future_dated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines dated more than two days after their log file's day, which the append-mode jobs leave out."""
    clean = CL.clean_logs(access_lines(spark, folder), keep=("line_id", "file_name"), with_time=True)
    return clean.where(LV.is_ahead()).select("line_id", "file_name", "event_time", "host", "endpoint")


def live_error_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Requests, server errors and surge alerts per five-minute window (complete mode)."""
    clean = CL.clean_logs(_lines(spark, folder, max_files), keep=("line_id",), with_time=True)
    return _complete_result(LV.live_errors(clean), spark, "live-errors")


def live_topic_status_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Requests and bytes per status straight from the topic stream (complete mode)."""
    docs = TP.topic_documents(_messages(spark, folder, max_files))
    return _complete_result(LV.live_status_counts(docs), spark, "live-status")


def live_host_sessions(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Client sessions with a 30-minute gap, emitted as the watermark closes them.

    Sessions are merged within each task before the shuffle by host, so the
    rows of a busy host reach one task as a few partial sessions per task
    instead of one row per request.
    """
    clean = CL.clean_logs(_lines(spark, folder, max_files), keep=("line_id", "file_name"), with_time=True)
    schema = "host string, session_start timestamp, session_end timestamp, requests bigint, bytes bigint"
    merge = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "true")
    try:
        return _append_result(LV.live_sessions(clean.where(~LV.is_ahead())), spark, "live-sessions", schema)
    finally:
        spark.conf.set(merge, before)


QUALITY_COUNTS = ("total_lines", "complete_lines", "clean_rows", "rejected_rows")


def live_quality_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines seen, complete, clean and rejected, counted while the clean stream is written.

    Each micro-batch is parsed once: the counters are observed on the same
    pass that writes the lines (clean and rejected apart, by ``outcome``).
    Every batch's counts are written as one row under ``counts/batch=<id>``
    (a retried batch replaces its row, a restarted job keeps the earlier
    rows) and the result sums them.
    """
    base = fresh_dir(spark, "live-quality")
    schema = ", ".join(f"{c} bigint" for c in QUALITY_COUNTS)
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"quality_{batch_id}")
        classified = CL.classify_lines(batch, keep=("line_id",)).observe(obs, *quality_metrics())
        out = classified.withColumn("outcome", F.when(F.size("reasons") == 0, "clean").otherwise("rejected"))
        out.write.mode("overwrite").partitionBy("outcome").parquet(f"{base}/lines/batch={int(batch_id)}")
        counts = tuple(int(obs.get[k] or 0) for k in QUALITY_COUNTS)
        log.info("quality counts of batch %d: %s", batch_id, dict(zip(QUALITY_COUNTS, counts)))
        spark.createDataFrame([counts], schema).coalesce(1).write.mode("overwrite").parquet(
            f"{base}/counts/batch={int(batch_id)}"
        )
        written.append(batch_id)

    q = checkpointed_ingest(_lines(spark, folder, max_files), write, f"{base}/checkpoint", trigger=ONCE)
    q.awaitTermination()
    if not written:
        return spark.createDataFrame([(0,) * len(QUALITY_COUNTS)], schema)
    per_batch = spark.read.schema(schema).parquet(f"{base}/counts")
    return per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COUNTS])


def stream_logs_to_table(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """File-stream ingest into the date-partitioned clean table, with quarantine; retry-safe."""
    base = fresh_dir(spark, "stream-table")
    writer = clean_table_writer(f"{base}/out")
    q = checkpointed_ingest(_lines(spark, folder, max_files), writer, f"{base}/checkpoint", trigger=ONCE)
    q.awaitTermination()
    return read_clean_table(spark, f"{base}/out/outcome=clean")


def socket_logs_to_index(
    spark: SparkSession, folder: str, max_files: int | None = None, max_restarts: int = 3
) -> DataFrame:
    """The socket job's pipeline on a stream of text lines: one index document per clean line.

    The lines (the ``value`` column only, as a socket delivers them) stream
    from the landing folder; documents are appended to a folder-backed index,
    one folder per micro-batch, under a bounded restart policy.
    """
    base = fresh_dir(spark, "socket-index")
    index = FolderIndex(f"{base}/index")

    def start():
        lines = _lines(spark, folder, max_files).select("value")
        return checkpointed_ingest(lines, folder_index_writer(index, line_documents), f"{base}/checkpoint", trigger=ONCE)

    run_with_restart(start, max_restarts=max_restarts)
    return index.read(spark).select(*FIELDS)


def topic_logs_to_index(spark: SparkSession, folder: str, max_files: int | None = None, max_restarts: int = 3) -> DataFrame:
    """The topic stream decoded, cleaned and upserted by doc_id; bad messages quarantined."""
    base = fresh_dir(spark, "topic-index")
    index = FolderIndex(f"{base}/index", id_col="doc_id")
    writer = message_documents_and_rejects(index, f"{base}/quarantine")

    def start():
        return checkpointed_ingest(_messages(spark, folder, max_files), writer, f"{base}/checkpoint", trigger=ONCE)

    run_with_restart(start, max_restarts=max_restarts)
    return index.read(spark).select("doc_id", "partition", "offset", *FIELDS)


def topic_logs_to_console(spark: SparkSession, folder: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Read the topic as a stream and print each batch's extracted fields; return every row that this run read.

    As on any console, the first 20 rows of a batch are printed. ``state`` is
    the folder that keeps the progress: a rerun with it reads only messages
    that arrived since, one without it the whole topic.
    """
    stream = TP.extracted_fields(_messages(spark, folder, max_files))
    return _append_result(stream, spark, "topic-console", stream.schema, show=True, state=state)


def topic_to_console(spark: SparkSession, folder: str, checkpoint: str, max_files: int | None = None) -> int:
    """Print the seven extracted fields of every new topic message, batch by batch.

    The checkpoint records what was read, so a rerun prints only messages that
    arrived since. Returns the number of messages read by this run.
    """
    stream = TP.extracted_fields(_messages(spark, folder, max_files))
    q = write_console(stream, checkpoint, truncate=False, trigger=ONCE)
    q.awaitTermination()
    return sum(int(p["numInputRows"]) for p in q.recentProgress)
