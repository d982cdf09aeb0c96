"""Ordered reports: value counts, top-k and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.stage import materialize


def with_rank(df: DataFrame, order: Sequence[Column], k: int | None = None, name: str = "rank") -> DataFrame:
    """Rows in ``order`` numbered from 1 (no shared ranks); the first ``k`` if given.

    With ``k`` the cut is a take-ordered (each task keeps its own best ``k``,
    then one merge of ``k`` rows per task), so the numbering only sees ``k``
    rows. Without ``k`` the rows are numbered in a single task, which suits
    small aggregates such as one row per distinct status code; use
    :func:`with_rank_distributed` when the number of rows is not bounded.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_rank_distributed(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rows in ``order`` numbered from 1 without gathering them in one task.

    The rows are range-partitioned and sorted by ``order`` and tagged with
    their partition and position (written once, so the tags are stable); the
    row count of each partition, a table with one row per partition, gives
    each partition's offset and is broadcast back.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    position = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.select(*df.columns, (F.col("_offset") + position + 1).cast("int").alias(name))


def value_counts(logs: DataFrame, field: str, k: int | None = None, distributed: bool = False) -> DataFrame:
    """Requests and bytes per distinct ``field`` value, most requested first.

    Ties are broken by the value ascending (binary order, which is code-point
    order for UTF-8), so the cut at ``k`` is repeatable. Aggregation is partial
    per task before the shuffle, so a value holding a large share of all rows
    costs one counter per task. ``distributed`` numbers an unbounded set of
    values without one task holding them all.
    """
    agg = logs.groupBy(field).agg(
        F.count(F.lit(1)).alias("requests"),
        F.try_sum("content_size").alias("bytes"),
    )
    order = [F.col("requests").desc(), F.col(field).asc()]
    ranked = with_rank_distributed(agg, order) if distributed and k is None else with_rank(agg, order, k)
    return ranked.select(field, "requests", "bytes", "rank")


def heavy_hitters(df: DataFrame, col: str, percent: int, tracked: int = 10_000) -> DataFrame:
    """Values of ``col`` that hold at least ``percent`` percent of the rows, with their estimated count.

    One pass with a sketch of ``tracked`` counters: estimates are exact while
    there are fewer distinct values, and off by a few rows in ``tracked`` beyond.
    """
    top = df.agg(F.count("*").alias("n"), F.expr(f"approx_top_k({col}, {100 // percent}, {tracked})").alias("top"))
    return top.select("n", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") * 100 >= F.col("n") * percent)).select(
        F.col("item").alias(col), F.col("count").alias("count_est")
    )
