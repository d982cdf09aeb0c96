"""Data-quality summaries, previews and a reusable parse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.clean import is_clean
from logweave.schema import FIELDS


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (counted by Spark) and ``n_columns`` (from the schema)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _all(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def _any(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def quality_counts(parsed: DataFrame) -> DataFrame:
    """One pass over parsed lines: total, complete, with NULLs, without NULLs, clean, rejected.

    ``parsed`` holds the seven text fields. On a stream, use
    ``DataFrame.observe`` with :func:`quality_metrics` instead.
    """
    return parsed.agg(*quality_metrics())


def quality_metrics() -> list[Column]:
    """The aggregate columns of :func:`quality_counts`."""
    complete = _all([F.col(f).isNotNull() & (F.col(f) != "") for f in FIELDS])
    any_null = _any([F.col(f).isNull() for f in FIELDS])
    clean = F.coalesce(is_clean(), F.lit(False))
    return [
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(complete).cast("bigint").alias("complete_lines"),
        F.count_if(any_null).cast("bigint").alias("lines_with_nulls"),
        F.count_if(~any_null).cast("bigint").alias("lines_without_nulls"),
        F.count_if(clean).cast("bigint").alias("clean_rows"),
        F.count_if(~clean).cast("bigint").alias("rejected_rows"),
    ]


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows: in ``order_by`` order (repeatable) or in no set order."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def cached_parse(parsed: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a parsed table for several batch actions; call ``unpersist()`` when done.

    Lost cached partitions are recomputed from the lineage, so a lost executor
    only costs time.
    """
    return parsed.persist(level)
