"""Topic messages -> documents, and the ingest checkpoint's offsets.

A message's document id is ``topic/partition/offset``: stable across replays
and never derived from the content, so a producer retry (same payload at
another offset) is a separate document and a replayed offset overwrites its
own document.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import messages as M
from logweave.operators.clean import classify_lines, clean_logs, normalized_columns
from logweave.operators.parse import parse_logs
from logweave.operators.traffic import utc_instant
from logweave.schema import FIELDS

MESSAGE_KEY = ("topic", "partition", "offset")


def decode_messages(envelope: DataFrame) -> DataFrame:
    """topic, partition, offset and the decoded log ``line`` (NULL for bad payloads)."""
    return envelope.select(*MESSAGE_KEY, M.decode_line("value").alias("line"))


def encode_messages(df: DataFrame, cols: list[str] | str) -> DataFrame:
    """Messages ready for a topic: ``key`` NULL and a UTF-8 JSON ``value``.

    A single column name encodes each (non-NULL) line as a JSON string ending
    in ``\\n``; a list of names encodes each row as a JSON object.
    """
    if isinstance(cols, str):
        body = df.filter(F.col(cols).isNotNull()).select(M.encode_line(cols).alias("value"))
    else:
        body = df.select(M.encode_record(*cols).alias("value"))
    return body.select(F.lit(None).cast("binary").alias("key"), "value")


def decode_chat(envelope: DataFrame) -> DataFrame:
    """Chat messages (JSON objects) sharing the topic, by their three-field schema."""
    objects = envelope.filter(M.payload_kind("value") == "chat_message")
    return objects.select(*MESSAGE_KEY, *M.chat_fields("value"))


def extracted_fields(envelope: DataFrame) -> DataFrame:
    """Every message with the seven extracted fields of its decoded line."""
    return parse_logs(decode_messages(envelope), col="line", keep=MESSAGE_KEY)


def doc_id(topic: str = "topic", partition: str = "partition", offset: str = "offset") -> Column:
    """The document id ``topic/partition/offset`` (offset in decimal)."""
    return F.concat_ws("/", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


def topic_documents(envelope: DataFrame) -> DataFrame:
    """One clean document per decodable, complete log message, keyed by ``doc_id``."""
    decoded = decode_messages(envelope).filter(F.col("line").isNotNull())
    clean = clean_logs(decoded, col="line", keep=MESSAGE_KEY)
    return clean.select(doc_id().alias("doc_id"), "partition", "offset", *FIELDS)


def classify_messages(envelope: DataFrame) -> DataFrame:
    """Every message once: key, ``payload``, ``kind``, the decoded line's fields and ``reasons``.

    Split with :func:`documents_of` and :func:`rejects_of`; both read this
    single decode and parse.
    """
    kinds = envelope.select(*MESSAGE_KEY, F.col("value").alias("payload"), M.payload_kind("value").alias("kind"),
                            M.decode_line("value").alias("line"))
    return classify_lines(kinds, col="line", keep=(*MESSAGE_KEY, "payload", "kind"))


def documents_of(classified: DataFrame) -> DataFrame:
    """The documents among classified messages: clean log lines, keyed by ``doc_id``."""
    ok = classified.filter((F.col("kind") == "log_line") & (F.size("reasons") == 0))
    return ok.select(doc_id().alias("doc_id"), "partition", "offset", *normalized_columns())


def rejects_of(classified: DataFrame) -> DataFrame:
    """Messages that give no document, with ``raw`` (the payload) and a ``reason``.

    ``null`` (no payload), ``not_json``, ``not_a_line`` (JSON that is not a
    string, chat messages included) or ``incomplete`` (the line is not clean).
    """
    reason = (
        F.when(F.col("kind") == "null", "null")
        .when(F.col("kind") == "not_json", "not_json")
        .when(F.col("kind") != "log_line", "not_a_line")
        .when(F.size("reasons") > 0, "incomplete")
    )
    return classified.select(*MESSAGE_KEY, F.col("payload").alias("raw"), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def rejected_messages(envelope: DataFrame) -> DataFrame:
    """Messages that give no document, with ``raw`` and a ``reason`` (see :func:`rejects_of`)."""
    return rejects_of(classify_messages(envelope))


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Per topic partition, the end offset of its highest committed batch.

    One row per partition that has a committed batch (a small table: its size
    is the number of topic partitions).
    """
    done = commits.filter(F.col("committed_at").isNotNull())
    return done.groupBy("topic", "partition").agg(F.max_by("end_offset", "batch_id").alias("committed_offset"))


def resume_from_commits(envelope: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages at or after each partition's committed offset (0 without a commit).

    The offsets table has one row per partition, a size bounded by the topic's
    partition count, so it is broadcast.
    """
    c = F.broadcast(committed_offsets(commits))
    joined = envelope.join(c, ["topic", "partition"], "left")
    return joined.filter(F.col("offset") >= F.coalesce(F.col("committed_offset"), F.lit(0))).drop("committed_offset")


def start_offsets_at(envelope: DataFrame, moment: datetime) -> DataFrame:
    """Per partition, the smallest offset whose timestamp is at or after ``moment``."""
    after = envelope.filter(F.col("timestamp") >= utc_instant(moment))
    return after.groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"))


def replay_from_time(envelope: DataFrame, moment: datetime) -> DataFrame:
    """Every message from each partition's first offset at or after ``moment`` on.

    Partitions with no message at or after the moment contribute nothing. The
    start table has one row per partition and is broadcast.
    """
    starts = F.broadcast(start_offsets_at(envelope, moment))
    joined = envelope.join(starts, ["topic", "partition"], "inner")
    return joined.filter(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def indexing_delays(envelope: DataFrame, commits: DataFrame, bucket: int = 4096) -> DataFrame:
    """Per UTC hour of the requests, how long their documents took to be indexed.

    A document is indexed at the first commit of a batch that holds its offset,
    and ``pending`` without one. Delays count from the request, in seconds; a
    wrong clock can make them negative. Equal delays of an hour are counted
    first: request times are whole seconds, so that at most 3,600 for each batch
    are left to find the median among, however busy the hour is.
    """
    lines = decode_messages(envelope).filter(F.col("line").isNotNull())
    docs = clean_logs(lines, col="line", keep=MESSAGE_KEY, with_time=True).select(
        *MESSAGE_KEY, F.unix_micros("event_time").alias("requested"), F.floor(F.col("offset") / bucket).alias("bucket")
    )
    done = commits.where("committed_at IS NOT NULL AND end_offset > start_offset").select(
        "topic", "partition", "start_offset", "end_offset", F.unix_micros("committed_at").alias("committed"),
        F.explode(F.sequence(F.floor(F.col("start_offset") / bucket), F.floor((F.col("end_offset") - 1) / bucket))).alias("bucket"),
    )
    keys = ("topic", "partition", "bucket")
    held = docs.alias("d").join(
        done.alias("c"),
        [F.col(f"d.{key}") == F.col(f"c.{key}") for key in keys] + [F.col("offset") >= F.col("start_offset"), F.col("offset") < F.col("end_offset")],
        "left",
    )
    # Several batches can hold an offset, and copies of a message are one document.
    indexed = held.groupBy("d.topic", "d.partition", "offset").agg(F.min("requested").alias("requested"), F.min("committed").alias("committed"))
    hour = F.floor(F.col("requested") / 3_600_000_000).alias("hour")
    counts = indexed.groupBy(hour, (F.col("committed") - F.col("requested")).alias("delay")).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("hour").orderBy(F.col("delay").asc_nulls_last()))
    known = F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))).over(Window.partitionBy("hour"))
    return counts.select("*", (2 * upto >= known).alias("half")).groupBy("hour").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("delay").isNull(), F.col("n")).otherwise(0)).alias("pending"),
        (F.min(F.when(F.col("half"), F.col("delay"))) / 1e6).alias("median_delay_seconds"), (F.max("delay") / 1e6).alias("max_delay_seconds"),
    ).withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600)).withColumnRenamed("hour", "window_start")


def offsets_in_batches(envelope: DataFrame, commits: DataFrame, bucket: int = 4096) -> DataFrame:
    """Messages tagged with the checkpoint batch whose [start, end) range holds their offset.

    A range join, bucketed: each batch range is expanded into the offset
    buckets of ``bucket`` offsets it touches, and messages join on
    (topic, partition, bucket) then filter on the range. The join key spreads
    over all buckets instead of the few topic partitions.
    """
    ranges = commits.select("batch_id", "topic", "partition", "start_offset", "end_offset").dropDuplicates(
        ["batch_id", "topic", "partition"]
    ).filter(F.col("end_offset") > F.col("start_offset"))
    expanded = ranges.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("start_offset") / bucket), F.floor((F.col("end_offset") - 1) / bucket))),
    )
    msgs = envelope.withColumn("bucket", F.floor(F.col("offset") / bucket))
    joined = msgs.join(expanded, ["topic", "partition", "bucket"], "inner")
    return joined.filter((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))).drop(
        "bucket", "start_offset", "end_offset"
    )
