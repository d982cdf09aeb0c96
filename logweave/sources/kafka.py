"""Messages from a Kafka topic (needs the ``spark-sql-kafka-0-10`` package)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def kafka_source_options(
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    starting_timestamp: datetime | None = None,
    allow_data_loss: bool = False,
) -> dict[str, str]:
    """Options to subscribe to one topic from ``starting`` (or from a point in time).

    By default a gap in the offsets (messages removed by retention before they
    were read) fails the query; ``allow_data_loss`` skips the gap instead.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    if allow_data_loss:
        opts["failOnDataLoss"] = "false"
    if starting_timestamp is not None:
        moment = starting_timestamp if starting_timestamp.tzinfo else starting_timestamp.replace(tzinfo=timezone.utc)
        opts.pop("startingOffsets")
        opts["startingTimestamp"] = str(int(moment.timestamp() * 1000))
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", **kw) -> DataFrame:
    """A stream of messages in Kafka's envelope (key, value, topic, partition, offset, timestamp, ...)."""
    return spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, starting, **kw)).load()
