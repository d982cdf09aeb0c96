"""Console sink for watching a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_console(stream: DataFrame, checkpoint: str, truncate: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch; the checkpoint keeps a rerun from re-reading old input."""
    writer = stream.writeStream.format("console").option("checkpointLocation", checkpoint).option("truncate", str(truncate).lower())
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.outputMode("append").start()
