"""Jobs over the log topic and its ingest checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import messages as M
from logweave.operators import topic as TP
from logweave.operators.clean import classify_lines, clean_logs
from logweave.plans.common import clean_records
from logweave.schema import FIELDS
from logweave.session import fresh_dir
from logweave.sinks import files as FS
from logweave.sources import tables


def decode_topic_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's JSON-string payload decoded back into its log line."""
    return TP.decode_messages(tables.topic_messages(spark, folder))


def decode_chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The chat messages sharing the topic, by their three-field schema."""
    return TP.decode_chat(tables.topic_messages(spark, folder))


def topic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean documents of every log message on the topic, keyed by topic/partition/offset."""
    return TP.topic_documents(tables.topic_messages(spark, folder))


def topic_payload_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per payload kind, and how many log lines among them are clean."""
    msgs = tables.topic_messages(spark, folder)
    kinds = msgs.select(*TP.MESSAGE_KEY, M.payload_kind("value").alias("kind"), M.decode_line("value").alias("line"))
    checked = classify_lines(kinds, col="line", keep=(*TP.MESSAGE_KEY, "kind"))
    clean = (F.col("kind") == "log_line") & (F.size("reasons") == 0)
    return checked.groupBy("kind").agg(F.count(F.lit(1)).alias("messages"), F.count_if(clean).cast("bigint").alias("clean"))


def topic_backlog_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: committed offset, latest offset + 1 and the lag between them."""
    msgs = tables.topic_messages(spark, folder, parallel=False)
    latest = msgs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("latest_offset"))
    committed = TP.committed_offsets(tables.offset_commits(spark, folder))
    joined = latest.join(committed, ["topic", "partition"], "left")
    c = F.coalesce(F.col("committed_offset"), F.lit(0)).cast("bigint")
    return joined.select("partition", c.alias("committed_offset"), "latest_offset",
                         (F.col("latest_offset") - c).alias("backlog"))


def checkpoint_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per checkpoint batch: messages read, documents produced, committed, duration."""
    commits = tables.offset_commits(spark, folder).dropDuplicates(["batch_id", "topic", "partition"])
    per_batch = commits.groupBy("batch_id").agg(
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("messages"),
        F.bool_and(F.col("committed_at").isNotNull()).alias("committed"),
        F.max("committed_at").alias("last_commit"),
        F.min("planned_at").alias("first_plan"),
    )
    msgs = tables.topic_messages(spark, folder)
    tagged = TP.offsets_in_batches(msgs, commits)
    lines = tagged.select("batch_id", M.decode_line("value").alias("line")).filter(F.col("line").isNotNull())
    per_batch_docs = clean_logs(lines, col="line", keep=("batch_id",)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("documents")
    )
    out = per_batch.join(per_batch_docs, "batch_id", "left")
    duration = F.when(
        F.col("committed"), (F.unix_micros("last_commit") - F.unix_micros("first_plan")) / 1e6
    )
    return out.select(
        "batch_id",
        F.col("messages").cast("bigint").alias("messages"),
        F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents"),
        "committed",
        duration.cast("double").alias("duration_seconds"),
    )


def indexing_delay_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """How fresh the search index is: per hour, the time from a request to the commit that indexed it."""
    return TP.indexing_delays(tables.topic_messages(spark, folder), tables.offset_commits(spark, folder))


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads published more than once: copies, partitions, first and last time."""
    msgs = tables.topic_messages(spark, folder).filter(F.col("value").isNotNull())
    agg = msgs.groupBy(F.col("value").alias("payload")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return agg.filter(F.col("copies") >= 2)


def quarantine_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages that give no document, with their reason; return them."""
    path = fresh_dir(spark, "message-quarantine")
    FS.write_quarantine(TP.rejected_messages(tables.topic_messages(spark, folder)), path)
    return spark.read.parquet(path)


def publish_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The topic messages publishing ``access_lines`` would send: unkeyed JSON strings."""
    lines = tables.access_lines(spark, folder).filter(F.col("value").isNotNull())
    return lines.select("line_id", F.lit(None).cast("binary").alias("key"), M.encode_line("value").alias("value"))


def encode_records_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records encoded as UTF-8 JSON object messages."""
    clean = clean_records(spark, folder)
    return clean.select("line_id", M.encode_record(*FIELDS).alias("value"))


def publish_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the time written in its line each clean log message was published.

    Per whole hour of delay (producer timestamp minus event time, rounded
    down; negative when the producer clock is behind): messages, and the
    share of all documents. The tail of this distribution is the lateness a
    stream watermark on event time must allow.
    """
    msgs = tables.topic_messages(spark, folder)
    decoded = msgs.select(
        F.col("timestamp").alias("published_at"), M.decode_line("value").alias("line")
    ).filter(F.col("line").isNotNull())
    docs = clean_logs(decoded, col="line", keep=("published_at",), with_time=True)
    delay = F.floor((F.unix_micros("published_at") - F.unix_micros("event_time")) / 3_600_000_000).cast("bigint")
    per_hour = docs.groupBy(delay.alias("delay_hours")).agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy())
    return per_hour.select("delay_hours", "messages", (F.col("messages") / total).cast("double").alias("share"))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, offset range, offsets missing from it and offsets seen twice.

    Missing offsets inside the range are messages lost before they were read
    (what a stream's data-loss check stops on); repeated offsets are copies of
    the same message.
    """
    msgs = tables.topic_messages(spark, folder, parallel=False).select("topic", "partition", "offset")
    agg = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return agg.select(
        "topic", "partition", "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
        (F.col("messages") - F.col("_distinct")).alias("repeated_offsets"),
    )
