"""Parsing, cleaning, quarantine and audit jobs over ``access_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import extract as X
from logweave.operators import clean as CL
from logweave.operators import parse as P
from logweave.operators.quality import cached_parse, quality_counts
from logweave.plans.common import classified, clean_records, clean_with_time
from logweave.schema import FIELDS
from logweave.session import fresh_dir
from logweave.sinks import files as FS
from logweave.sinks.index import FolderIndex
from logweave.sources import tables
from logweave.sources.files import read_log_files

KEY = ("line_id",)


def parse_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line split into its seven text fields, with its line_id."""
    return P.parse_logs(tables.access_lines(spark, folder), keep=KEY)


def clean_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines with time, status and size converted: the index documents."""
    return clean_records(spark, folder)


def clean_access_logs_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning that also keeps dotless hosts, positive offsets, missing protocols and dash sizes."""
    return clean_records(spark, folder, lenient=True)


def clean_logs_with_time(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records plus the event instant and the date written in the line."""
    return clean_with_time(spark, folder)


def flag_well_formed(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each line matches the whole Common Log Format with dash ident and user."""
    return P.flag_well_formed(tables.access_lines(spark, folder), keep=KEY)


def rows_with_null_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows with any NULL field (the lines that are NULL)."""
    return CL.rows_with_nulls(parse_access_lines(spark, folder))


def rows_without_null_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows with no NULL field; empty strings pass."""
    return CL.rows_without_nulls(parse_access_lines(spark, folder))


def preview_lines(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` lines with the smallest line_id, parsed, with their raw text.

    The ``n`` lines are chosen first (a take-ordered on the id), so only they
    are parsed.
    """
    first = tables.access_lines(spark, folder, parallel=False).select("line_id", "value").orderBy("line_id").limit(n)
    return P.parse_with_raw(first, keep=KEY).orderBy("line_id")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept out of the clean table, with the stored text and failing fields."""
    return CL.rejected_part(classified(spark, folder), keep=KEY)


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected lines with their reasons to a quarantine folder; return them."""
    path = fresh_dir(spark, "quarantine")
    FS.write_quarantine(rejected_lines(spark, folder), path)
    return spark.read.parquet(path)


def audit_columns(parsed: DataFrame) -> DataFrame:
    """The audit row of parsed lines, in one pass."""
    counts = quality_counts(parsed)
    return counts.select(
        "total_lines", F.lit(1).cast("int").alias("raw_columns"), "complete_lines", "lines_with_nulls",
        "lines_without_nulls", "clean_rows", "rejected_rows",
    )


def log_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Line, completeness, NULL, clean and rejected counts in one pass over the lines."""
    return audit_columns(P.parse_logs(tables.access_lines(spark, folder)))


def audit_log_files(spark: SparkSession, paths) -> DataFrame:
    """The same audit over text log files named by paths or globs (gzip read transparently)."""
    return audit_columns(P.parse_logs(read_log_files(spark, paths)))


def rejection_reasons_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per failing field, and their share of all lines.

    One pass: a conditional count per field name plus the total, then the
    counts are unpivoted into rows.
    """
    lines = classified(spark, folder)
    counts = lines.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.array_contains("reasons", f)).alias(f) for f in FIELDS],
    )
    stacked = counts.select(
        "total",
        F.explode(F.array(*[F.struct(F.lit(f).alias("reason"), F.col(f).alias("lines")) for f in FIELDS])).alias("r"),
    )
    return stacked.filter(F.col("r.lines") > 0).select(
        F.col("r.reason").alias("reason"),
        F.col("r.lines").cast("bigint").alias("lines"),
        (F.col("r.lines") / F.col("total")).cast("double").alias("share"),
    )


def rejects_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, rejected lines and rejected share."""
    lines = classified(spark, folder, keep=("line_id", "file_name"))
    agg = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.size("reasons") > 0).alias("rejected")
    )
    return agg.select(
        "file_name", "lines", F.col("rejected").cast("bigint").alias("rejected"),
        (F.col("rejected") / F.col("lines")).cast("double").alias("reject_share"),
    )


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts stored more than once: occurrences, files and first line id.

    Grouping is partial per task, so even a text repeated in a large share of
    all rows is one counter per task before the shuffle.
    """
    lines = tables.access_lines(spark, folder).filter(F.col("value").isNotNull())
    agg = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("file_name").alias("files"),
        F.min("line_id").alias("first_line_id"),
    )
    return agg.filter(F.col("occurrences") >= 2)


def utc_offset_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per written UTC offset (NULL when none), and how many are clean."""
    lines = classified(spark, folder, keep=("line_id",))
    offset = X.extract_utc_offset(X.strip_line_end(F.col("raw")))
    return lines.groupBy(offset.alias("utc_offset")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.size("reasons") == 0).cast("bigint").alias("clean")
    )


PARSED_CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in (*FIELDS, "raw")])


def parsed_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete but unconverted parsed rows with the stored line as ``raw``."""
    parsed = P.parse_with_raw(tables.access_lines(spark, folder))
    return CL.complete_rows(parsed)


def export_parsed_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write complete parsed rows with ``raw`` as headerless CSV; return them read back.

    Fails if ``path`` exists. Without a path, a fresh folder under the shared
    folder is used.
    """
    path = path or fresh_dir(spark, "parsed-csv")
    FS.write_csv(parsed_complete_rows(spark, folder), path)
    return FS.read_csv(spark, path, PARSED_CSV_SCHEMA)


def clean_logs_by_date(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store clean records partitioned by written date, rejects quarantined beside them.

    One parse and one write: the table is ``<path>/outcome=clean`` (partitioned
    by ``log_date``) and the quarantine ``<path>/outcome=rejected``. A rerun
    replaces both. Returns the table read back.
    """
    path = path or fresh_dir(spark, "clean-by-date")
    table, _ = FS.write_outcomes(classified(spark, folder), path, keep=KEY)
    return read_clean_table(spark, table)


CLEAN_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_size", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("log_date", T.DateType()),
    ]
)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the date-partitioned clean table (``log_date`` from the folder names).

    Sub-partitions below the date (the stream ingest's ``batch``) are not
    part of the table's columns.
    """
    return spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(path).select(*CLEAN_TABLE_SCHEMA.fieldNames())


def backfill_index_from_files(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """Load archived lines into an id-keyed index (rerun-safe); quarantine rejects.

    Documents are keyed by the decimal text of their line id and go to a
    :class:`FolderIndex` as batch 0, so running it again replaces the same
    batch; rejected lines go to ``<index>/_quarantine``. The lines are parsed
    once for both. Returns the index content.
    """
    index_path = index_path or fresh_dir(spark, "backfill-index")
    index = FolderIndex(f"{index_path}/docs", id_col="doc_id")
    lines = cached_parse(classified(spark, folder))
    try:
        documents = CL.clean_part(lines, keep=KEY)
        index.write_batch(documents.select(F.col("line_id").cast("string").alias("doc_id"), *FIELDS), 0)
        FS.write_quarantine(CL.rejected_part(lines, keep=KEY), f"{index_path}/_quarantine")
    finally:
        lines.unpersist()
    return index.read(spark)


def pending_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files not yet in the file-ingest checkpoint: lines, clean lines, first id.

    The seen-files log is a small table (one row per file) and is anti-joined
    first, so only unseen files are parsed; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    lines = tables.access_lines(spark, folder)
    seen = tables.file_log(spark, folder).select("file_name")
    unseen = lines.join(seen, "file_name", "left_anti")
    cls = CL.classify_lines(unseen, keep=("line_id", "file_name"))
    return cls.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size("reasons") == 0).cast("bigint").alias("clean"),
        F.min("line_id").alias("first_line_id"),
    )


# Rotated log files are named access.log-<yyyymmdd>.gz.
FILE_DATE_PATTERN = r"access\.log-([0-9]{8})\.gz$"


def file_ingest_latency(spark: SparkSession, folder: str) -> DataFrame:
    """For each file the file ingest has seen: the day it covers and how long after that day it was read.

    ``file_date`` comes from the file name (NULL when the name has no date);
    ``latency_hours`` is ``seen_at`` minus the end of that day in UTC,
    negative when the file was read before its day ended.
    """
    seen = tables.file_log(spark, folder)
    date_text = F.regexp_extract("file_name", FILE_DATE_PATTERN, 1)
    file_date = F.when(date_text != "", F.call_function("try_to_date", date_text, F.lit("yyyyMMdd")))
    with_date = seen.select("file_name", "batch_id", "seen_at", file_date.alias("file_date"))
    day_end = (F.unix_date("file_date").cast("bigint") + 1) * 86400
    return with_date.select(
        "file_name", "batch_id", "file_date", "seen_at",
        ((F.unix_seconds("seen_at") - day_end) / 3600.0).alias("latency_hours"),
    )
