"""Base frames shared by the jobs: parsed, classified and clean access lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.clean import classify_lines, clean_logs
from logweave.sources import tables


def clean_records(spark: SparkSession, folder: str, keep: Sequence[str] = ("line_id",), lenient: bool = False) -> DataFrame:
    """Clean, converted records of ``access_lines`` with ``keep`` columns first."""
    return clean_logs(tables.access_lines(spark, folder), keep=keep, lenient=lenient)


def clean_with_time(spark: SparkSession, folder: str, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Clean records plus ``event_time`` (instant) and ``log_date`` (written date)."""
    return clean_logs(tables.access_lines(spark, folder), keep=keep, with_time=True)


def classified(spark: SparkSession, folder: str, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Every access line once, with ``raw``, the parsed text fields and ``reasons``."""
    return classify_lines(tables.access_lines(spark, folder), keep=keep)
