"""Parquet tables of an ingest landing area, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave import schema as S

_SCHEMAS = {
    "access_lines": S.ACCESS_LINES,
    "topic_messages": S.TOPIC_ENVELOPE,
    "offset_commits": S.OFFSET_COMMITS,
    "file_log": S.FILE_LOG,
}


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster when its files cannot be split.

    A single large Parquet row group or a gzip log file is read by one task;
    when a scan yields fewer partitions than the cluster has cores, the rows are
    redistributed round-robin so that the per-row parsing runs in parallel.
    Large multi-file inputs already have many partitions and pass unchanged.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str, parallel: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if parallel else df


def access_lines(spark: SparkSession, folder: str, parallel: bool = True) -> DataFrame:
    """Raw access-log lines: line_id, file_name, line_no, value."""
    return read_table(spark, folder, "access_lines", parallel)


def topic_messages(spark: SparkSession, folder: str, parallel: bool = True) -> DataFrame:
    """Messages of the log topic in the broker's envelope."""
    return read_table(spark, folder, "topic_messages", parallel)


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The topic-ingest checkpoint's offset log, one row per batch and partition."""
    return read_table(spark, folder, "offset_commits", parallel=False)


def file_log(spark: SparkSession, folder: str) -> DataFrame:
    """The file-ingest checkpoint's seen-files log."""
    return read_table(spark, folder, "file_log", parallel=False)
