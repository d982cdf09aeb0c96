"""Labelled training rows: which rows are held out, and a bounded sample of the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a split that never changes."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, usable: Column, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents as (text, label), chosen by a hash of the id.

    ``usable`` is a condition on ``doc_id`` that keeps held-out rows away. Rows
    whose label is null are not used. The sample's size is bounded by
    ``max_rows``, so its ids can be broadcast to the scan of the documents.
    """
    chosen = (
        labels.where(usable & F.col(target).isNotNull())
        .select("doc_id", F.col(target).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
