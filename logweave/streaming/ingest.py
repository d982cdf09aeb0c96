"""Checkpointed ingest streams.

Every sink here is written from ``foreachBatch`` so that a retried
micro-batch (same batch id after a failure) replaces its own output instead of
adding to it; together with the checkpoint, each input row lands once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweave.operators import clean as CL
from logweave.operators import topic as TP
from logweave.schema import FIELDS
from logweave.sinks import files as FS
from logweave.sinks.index import INDEX_FORMAT, FolderIndex, IndexConnection, write_index_batch
from logweave.sources.kafka import read_kafka
from logweave.sources.socket import read_socket
from logweave.streaming.control import run_with_restart

BatchFn = Callable[[DataFrame, int], None]


def checkpointed_ingest(
    stream: DataFrame,
    on_batch: BatchFn,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with progress kept in ``checkpoint`` and each batch handed to ``on_batch``."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def clean_table_writer(root: str, keep=("line_id",)) -> BatchFn:
    """Batch handler: each micro-batch parsed once and written in one pass.

    Clean rows go to the ``log_date``-partitioned table ``<root>/outcome=clean``
    and rejected lines with their reasons to ``<root>/outcome=rejected``, both
    under ``batch=<id>``; a retried batch replaces only its own folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        FS.write_outcomes(CL.classify_lines(batch, keep=keep), root, keep=keep, batch_id=batch_id)

    return write


def folder_index_writer(index: FolderIndex, to_documents: Callable[[DataFrame], DataFrame]) -> BatchFn:
    """Batch handler: documents of the batch into a :class:`FolderIndex` batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        index.write_batch(to_documents(batch), batch_id)

    return write


def search_index_writer(
    index: str, conn: IndexConnection, to_documents, id_col: str | None = None, fmt: str = INDEX_FORMAT
) -> BatchFn:
    """Batch handler: documents of the batch appended (or upserted by ``id_col``) to a search index."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_index_batch(to_documents(batch), index, conn, id_col, fmt)

    return write


def line_documents(lines: DataFrame) -> DataFrame:
    """Clean documents of a batch of text lines: the seven record fields, no id."""
    return CL.clean_logs(lines, col="value").select(*FIELDS)


def message_documents_and_rejects(index: FolderIndex, quarantine: str) -> BatchFn:
    """Batch handler for the topic: documents upserted by doc_id, bad messages quarantined.

    Decoding never raises (bad payloads become NULL), so a batch with bad
    input still commits.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = TP.classify_messages(batch).persist()
        try:
            index.write_batch(TP.documents_of(classified), batch_id)
            TP.rejects_of(classified).write.mode("overwrite").parquet(f"{quarantine}/batch={int(batch_id)}")
        finally:
            classified.unpersist()

    return write


def socket_ingest(
    spark: SparkSession,
    host: str,
    port: int,
    index: str,
    conn: IndexConnection,
    checkpoint: str,
    max_restarts: int = 3,
    backoff_seconds: float = 1.0,
    fmt: str = INDEX_FORMAT,
    trigger: dict | None = None,
) -> int:
    """The socket job: lines from ``host:port`` cleaned and appended to a search index.

    Restarts from ``checkpoint`` after failures, with bounded retries and
    backoff; a clean stop ends the job.
    """
    def start() -> StreamingQuery:
        stream = read_socket(spark, host, port)
        writer = search_index_writer(index, conn, line_documents, fmt=fmt)
        return checkpointed_ingest(stream, writer, checkpoint, trigger=trigger)

    return run_with_restart(start, max_restarts=max_restarts, backoff_seconds=backoff_seconds)


def topic_ingest(
    spark: SparkSession,
    servers: str,
    topic: str,
    index: str,
    conn: IndexConnection,
    checkpoint: str,
    quarantine: str,
    max_restarts: int = 3,
    fmt: str = INDEX_FORMAT,
    trigger: dict | None = None,
) -> int:
    """The topic job: decode, clean and upsert documents keyed by topic/partition/offset.

    Messages that give no document are written with their reason under
    ``quarantine``; bad payloads never fail a micro-batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = TP.classify_messages(batch).persist()
        try:
            write_index_batch(TP.documents_of(classified), index, conn, id_col="doc_id", fmt=fmt)
            TP.rejects_of(classified).write.mode("overwrite").parquet(f"{quarantine}/batch={int(batch_id)}")
        finally:
            classified.unpersist()

    def start() -> StreamingQuery:
        return checkpointed_ingest(read_kafka(spark, servers, topic), write, checkpoint, trigger=trigger)

    return run_with_restart(start, max_restarts=max_restarts)
