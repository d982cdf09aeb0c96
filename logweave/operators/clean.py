"""Completeness, conversion and rejection of parsed lines.

A line is clean when all seven fields are non-empty and the time, status and
size convert; it is rejected otherwise, with the names of the fields that
failed. Clean and rejected rows come from the same single parse, so every line
lands in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import convert as C
from logweave.operators.parse import parse_logs
from logweave.schema import FIELDS


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def complete_rows(parsed: DataFrame) -> DataFrame:
    """Rows whose seven fields are all non-empty (NULL counts as empty)."""
    cond = None
    for f in FIELDS:
        c = ~_blank(F.col(f))
        cond = c if cond is None else cond & c
    return parsed.filter(cond)


def rows_with_nulls(parsed: DataFrame) -> DataFrame:
    """Rows with at least one NULL field; empty strings do not count."""
    cond = None
    for f in FIELDS:
        c = F.col(f).isNull()
        cond = c if cond is None else cond | c
    return parsed.filter(cond)


def rows_without_nulls(parsed: DataFrame) -> DataFrame:
    """Rows with no NULL field: the complement of :func:`rows_with_nulls`."""
    return parsed.dropna(subset=list(FIELDS))


def field_failures() -> list[tuple[str, Column]]:
    """(field, failed) pairs: the field is NULL, empty or does not convert."""
    ts = F.col("timestamp")
    return [
        ("host", _blank(F.col("host"))),
        ("timestamp", _blank(ts) | ~C.is_valid_time(ts)),
        ("method", _blank(F.col("method"))),
        ("endpoint", _blank(F.col("endpoint"))),
        ("protocol", _blank(F.col("protocol"))),
        ("status", _blank(F.col("status")) | C.status_code("status").isNull()),
        ("content_size", _blank(F.col("content_size")) | C.content_bytes("content_size").isNull()),
    ]


def is_clean() -> Column:
    """True when no field fails: the row belongs in the clean table."""
    cond = None
    for _, failed in field_failures():
        cond = ~failed if cond is None else cond & ~failed
    return cond


def failure_reasons() -> Column:
    """Names of the failing fields, in field order; empty exactly for clean rows.

    Built by concatenating one- or zero-element arrays, which stays inside
    generated code (no lambda function).
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(failed, F.array(F.lit(name))).otherwise(empty) for name, failed in field_failures()]
    return F.concat(*parts)


def with_reasons(parsed: DataFrame) -> DataFrame:
    """Parsed rows plus ``reasons``: an empty array exactly for clean rows."""
    return parsed.withColumn("reasons", failure_reasons())


def normalized_columns(with_time: bool = False, clock: Column | None = None) -> list[Column]:
    """The converted record columns, in output order. ``clock`` is the time's wall clock, for rows that already have it."""
    cols = [
        F.col("host"),
        C.iso_timestamp("timestamp", clock).alias("timestamp"),
        F.col("method"),
        F.col("endpoint"),
        F.col("protocol"),
        C.status_code("status").alias("status"),
        C.content_bytes("content_size").alias("content_size"),
    ]
    if with_time:
        cols += [C.event_time("timestamp", clock).alias("event_time"), C.log_date("timestamp", clock).alias("log_date")]
    return cols


def normalize_logs(complete: DataFrame, keep: Sequence[str] = (), with_time: bool = False) -> DataFrame:
    """Convert time, status and size of complete rows, dropping rows that do not convert.

    ``with_time`` appends the event instant and the date written in the line.
    """
    return complete.filter(is_clean()).select(*keep, *normalized_columns(with_time))


def clean_logs(
    raw: DataFrame,
    col: str = "value",
    keep: Sequence[str] = (),
    lenient: bool = False,
    with_time: bool = False,
) -> DataFrame:
    """The cleaning pipeline: parse -> keep complete rows -> convert.

    Works unchanged on a batch table or a stream of lines; stateless, so a
    stream can run in append mode with no watermark.
    """
    parsed = parse_logs(raw, col=col, keep=keep, lenient=lenient)
    return normalize_logs(parsed, keep=keep, with_time=with_time)


def classify_lines(
    raw: DataFrame,
    col: str = "value",
    keep: Sequence[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Every line once: ``keep`` columns, ``raw``, the seven parsed text fields and ``reasons``.

    Split with :func:`clean_part` (converted records) and
    :func:`rejected_part`; both read the same single parse.
    """
    parsed = parse_logs(raw, col=col, keep=keep, lenient=lenient, raw_alias="raw")
    return with_reasons(parsed).select(*keep, "raw", *FIELDS, "reasons")


def clean_part(classified: DataFrame, keep: Sequence[str] = (), with_time: bool = False) -> DataFrame:
    """The clean, converted records of :func:`classify_lines`."""
    return classified.filter(F.size("reasons") == 0).select(*keep, *normalized_columns(with_time))


def rejected_part(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rejected lines of :func:`classify_lines`: ``keep``, ``raw``, ``reasons``."""
    return classified.filter(F.size("reasons") > 0).select(*keep, "raw", "reasons")


def rejected_rows(raw: DataFrame, col: str = "value", keep: Sequence[str] = (), lenient: bool = False) -> DataFrame:
    """Every line kept out of the clean table, with the raw text and failing fields."""
    return rejected_part(classify_lines(raw, col=col, keep=keep, lenient=lenient), keep=keep)
