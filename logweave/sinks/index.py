"""Search-index sink.

:func:`index_writer_options` configures Spark's Elasticsearch connector
(``org.elasticsearch.spark.sql``), which must be on the classpath. Documents
are appended one per row; with an id column they are upserted, so a replayed
micro-batch overwrites instead of duplicating.

:class:`FolderIndex` is a file-backed stand-in with the same contract for
environments without a search cluster: each write lands in its own
``batch=<id>`` folder (a retried batch overwrites its own folder) and reading
keeps the latest version of every document id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INDEX_FORMAT = "org.elasticsearch.spark.sql"


@dataclass(frozen=True)
class IndexConnection:
    """Where and how to reach the search cluster; credentials come from the caller."""

    nodes: str
    port: int = 9200
    user: str | None = None
    password: str | None = None
    ssl: bool = True
    allow_self_signed: bool = False
    wan_only: bool = True


def index_writer_options(index: str, conn: IndexConnection, id_col: str | None = None) -> dict[str, str]:
    """Connector options for writing to ``index`` (named once)."""
    opts = {
        "es.resource": index,
        "es.nodes": conn.nodes,
        "es.port": str(conn.port),
        "es.net.ssl": str(conn.ssl).lower(),
        "es.net.ssl.cert.allow.self.signed": str(conn.allow_self_signed).lower(),
        "es.nodes.wan.only": str(conn.wan_only).lower(),
        "es.nodes.discovery": "false",
        "es.nodes.resolve.hostname": "false",
    }
    if conn.user is not None:
        opts["es.net.http.auth.user"] = conn.user
    if conn.password is not None:
        opts["es.net.http.auth.pass"] = conn.password
    if id_col:
        opts["es.mapping.id"] = id_col
        opts["es.write.operation"] = "upsert"
    return opts


def write_index_batch(batch: DataFrame, index: str, conn: IndexConnection, id_col: str | None = None, fmt: str = INDEX_FORMAT) -> None:
    """Append one batch of documents to the search index."""
    batch.write.format(fmt).options(**index_writer_options(index, conn, id_col)).mode("append").save(index)


def write_search_index(
    stream: DataFrame,
    index: str,
    conn: IndexConnection,
    checkpoint: str,
    id_col: str | None = None,
    fmt: str = INDEX_FORMAT,
    trigger: dict | None = None,
):
    """Start a stream appending (or, with ``id_col``, upserting) one document per row.

    Progress is kept in ``checkpoint``; each micro-batch is written through
    ``foreachBatch`` so a replayed batch with ids overwrites its documents.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_index_batch(batch, index, conn, id_col, fmt)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


class FolderIndex:
    """A document index kept as Parquet folders, one per write batch."""

    def __init__(self, path: str, id_col: str | None = None):
        self.path = path.rstrip("/")
        self.id_col = id_col

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch into its own folder; rewriting a batch id replaces it."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All documents; with an id column, the latest batch's version of each id."""
        docs = spark.read.parquet(self.path)
        if not self.id_col:
            return docs.drop("batch")
        latest = Window.partitionBy(self.id_col).orderBy(F.col("batch").desc())
        return docs.withColumn("_v", F.row_number().over(latest)).filter("_v = 1").drop("_v", "batch")
