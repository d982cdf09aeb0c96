"""Publishing to a Kafka topic (needs the ``spark-sql-kafka-0-10`` package)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.messages import encode_line


def publish_messages(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``key`` and ``value`` columns to ``topic`` in one batch job, without pacing."""
    (
        messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_log_lines(lines: DataFrame, servers: str, topic: str, col: str = "value") -> None:
    """Publish each non-NULL line as an unkeyed JSON-string message."""
    msgs = lines.filter(F.col(col).isNotNull()).select(F.lit(None).cast("binary").alias("key"), encode_line(col).alias("value"))
    publish_messages(msgs, servers, topic)
