"""Jobs that take up an ingest where it stopped, and record how far they came.

A run writes its output under the number of the first batch that was never
committed and records its progress last. A run that fails before that is
simply repeated: it has the same number and replaces its own output.
``state`` is the folder that holds output and progress from run to run; without
it, a run starts from the stored checkpoint tables alone, in a new folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import schema as S
from logweave.operators import topic as TP
from logweave.operators.clean import clean_logs
from logweave.operators.stage import materialize
from logweave.schema import FIELDS
from logweave.session import fresh_dir, path_exists
from logweave.sinks.index import FolderIndex
from logweave.sources import tables

REPLAY_FROM = datetime(2024, 3, 15)


def _with_recorded(spark: SparkSession, stored: DataFrame, path: str) -> DataFrame:
    """The rows of a checkpoint table and those that earlier runs recorded under ``path``."""
    if not path_exists(spark, path):
        return stored
    return stored.unionByName(spark.read.schema(stored.schema).parquet(f"{path}/*"))


def _next_batch(finished: DataFrame) -> int:
    last = finished.agg(F.max("batch_id")).first()[0]
    return 0 if last is None else last + 1


def resume_topic_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Index the messages from each partition's committed offset on; return the index.

    Documents are upserted by ``doc_id``. The offsets read are logged under
    ``<state>/offsets`` before the batch and under ``<state>/commits`` after it,
    so the next run reads only messages that arrived since.
    """
    state = state or fresh_dir(spark, "resumed-topic")
    index = FolderIndex(f"{state}/index", id_col="doc_id")
    commits = _with_recorded(spark, tables.offset_commits(spark, folder), f"{state}/commits")
    batch_id = _next_batch(commits.where("committed_at IS NOT NULL"))
    ends = TP.resume_from_commits(tables.topic_messages(spark, folder, parallel=False), commits).groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    planned = ends.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*", F.current_timestamp().alias("planned_at"))
    planned.coalesce(1).write.mode("overwrite").parquet(f"{state}/offsets/{batch_id}")

    planned = spark.read.parquet(f"{state}/offsets/{batch_id}")
    # One row per topic partition.
    ranges = F.broadcast(planned.select("topic", "partition", "start_offset", "end_offset"))
    messages = tables.topic_messages(spark, folder).join(ranges, ["topic", "partition"])
    messages = messages.where("offset >= start_offset AND offset < end_offset").drop("start_offset", "end_offset")
    index.write_batch(TP.topic_documents(messages), batch_id)
    done = planned.withColumn("committed_at", F.current_timestamp())
    done.select(S.OFFSET_COMMITS.fieldNames()).write.mode("overwrite").parquet(f"{state}/commits/{batch_id}")
    return index.read(spark)


def replay_topic_from_time(
    spark: SparkSession, folder: str, moment: datetime = REPLAY_FROM, index_path: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Index again what each partition holds from its first offset at or after ``moment`` on; return the index.

    Documents are upserted by ``doc_id``. To replay into an index that has
    content, give a ``batch_id`` above those it holds.
    """
    index = FolderIndex(index_path or fresh_dir(spark, "replayed-topic"), id_col="doc_id")
    messages = TP.replay_from_time(tables.topic_messages(spark, folder), moment)
    index.write_batch(TP.topic_documents(messages), batch_id)
    return index.read(spark)


def resume_file_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Store the clean records of log files not yet seen; return all that are stored.

    Each new file is recorded with its batch under ``<state>/seen``, so the next
    run skips it.
    """
    state = state or fresh_dir(spark, "resumed-files")
    seen = _with_recorded(spark, tables.file_log(spark, folder), f"{state}/seen")
    batch_id = _next_batch(seen)
    unseen = tables.access_lines(spark, folder).join(seen.select("file_name"), "file_name", "left_anti")
    clean = clean_logs(unseen, keep=("line_id", "file_name", "line_no")).select("line_id", *FIELDS, "file_name", "line_no")
    clean.write.mode("overwrite").parquet(f"{state}/clean/{batch_id}")
    files = unseen.select("file_name").distinct()
    files = files.select("file_name", F.lit(batch_id).cast("bigint").alias("batch_id"), F.current_timestamp().alias("seen_at"))
    # Stored first: the batch may replace an empty one of an earlier run, which ``seen`` reads.
    materialize(files).write.mode("overwrite").parquet(f"{state}/seen/{batch_id}")
    return spark.read.parquet(f"{state}/clean/*")
