"""Lines from a TCP socket (Spark's socket source; Spark is the client)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_socket(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """An unbounded stream of ``value`` lines read from ``host:port``.

    The socket source keeps no offsets and cannot replay, so lines in flight
    at a failure are not recovered by the checkpoint.
    """
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
