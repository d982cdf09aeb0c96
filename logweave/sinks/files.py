"""File outputs: headerless CSV exports, date-partitioned tables, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.convert import wall_clock
from logweave.operators.clean import normalized_columns
from logweave.schema import FIELDS

# CSV options that round-trip any text: every field quoted, quotes doubled,
# blanks kept, line breaks inside quotes allowed when reading back.
CSV_OPTIONS = {
    "header": "false",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
#: Rows of one CSV file. Text with line breaks can't be split, so that a file is read by one task.
CSV_ROWS = 250_000
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless CSV files into ``path`` (fails if it exists).

    Quotes, commas, backslashes, blanks, line breaks and non-ASCII text
    survive a round trip through :func:`read_csv`; an empty string and NULL
    both read back as NULL.
    """
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the same options."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "log_date", mode: str = "overwrite") -> None:
    """Write a Parquet table partitioned by ``partition_col``; a rerun replaces it.

    No shuffle: each task writes its own rows, sorted locally by the partition
    value, so one busy date is still written by many tasks.
    """
    df.write.mode(mode).partitionBy(partition_col).parquet(path)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rejected lines (ids, raw text, reasons) apart from the clean output."""
    rejected.write.mode(mode).parquet(path)


def outcome_rows(classified: DataFrame, keep=("line_id",)) -> DataFrame:
    """Lines from ``classify_lines``, each with what its ``outcome`` needs: converted columns if clean, else ``raw`` and ``reasons``."""
    ok = F.size("reasons") == 0
    names = list(FIELDS) + ["event_time", "log_date"]
    # Read in three columns, the wall clock is worked out once. Repeated in each, it makes code too long for Java to compile.
    converted = [F.when(ok, c).alias(n) for c, n in zip(normalized_columns(with_time=True, clock=F.col("_clock")), names)]
    return classified.withColumn("_clock", wall_clock("timestamp")).select(
        *keep,
        *converted,
        F.when(~ok, F.col("raw")).alias("raw"),
        F.when(~ok, F.col("reasons")).alias("reasons"),
        F.when(ok, F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def write_outcomes(
    classified: DataFrame, path: str, keep=("line_id",), mode: str = "overwrite", batch_id: int | None = None
) -> tuple[str, str]:
    """One pass: clean records under ``<path>/outcome=clean`` partitioned by ``log_date``,
    rejected lines (``raw``, ``reasons``) under ``<path>/outcome=rejected``.

    ``classified`` is the output of ``classify_lines``. Each row carries only
    what its outcome needs (converted columns for clean rows, the raw text and
    reasons for rejected ones), so nothing is written twice. With ``batch_id``
    (a stream's micro-batch) rows also go under ``batch=<id>`` and only the
    folders of that batch are replaced, so a retried batch rewrites its own
    output and nothing else. Returns the two folders.
    """
    out = outcome_rows(classified, keep)
    parts = ["outcome", "log_date"]
    # Small dates become one file each; adaptive execution splits a busy one.
    out = out.hint("rebalance", "outcome", "log_date")
    writer = out.write.mode(mode)
    if batch_id is not None:
        out = out.withColumn("batch", F.lit(int(batch_id)))
        parts.append("batch")
        writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)
    return f"{path}/outcome=clean", f"{path}/outcome=rejected"
