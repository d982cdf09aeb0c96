"""Periodic runs of words in documents, found as maximal pairs of an LCP-interval tree.

A run is a stretch of words with a smallest period that no neighbouring word
continues. Shifted by its period, a run agrees with itself: its first word and
the word one period later begin a repeat that neither the words to the left nor
those to the right extend, a maximal pair. The suffixes of the text are sorted,
and the tree of their common prefixes is walked from the leaves up. Each
interval of the tree lists its positions in text order, every one in the class
of the word to its left. Where two intervals meet, neighbours of different
classes are maximal pairs, and those whose distance is small against their
common prefix are the runs; nothing has to be extended afterwards.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Documents are searched together until they have so many words.
BATCH_WORDS = 200_000
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _sorted_repeats(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``least`` words occur elsewhere too, in suffix order, and each one's common prefix with the one before it."""
    n = len(ids)
    starts = np.cumsum(np.bincount(ids)) - np.bincount(ids)
    rank = np.append(starts[ids], n)
    ranks, width, kept = [rank], 1, None
    active = np.arange(n)
    while True:
        if kept is None and 2 * width > least:
            kept = active = active[np.bincount(rank[active], minlength=n)[rank[active]] > 1]
        else:
            active = active[np.bincount(rank[active], minlength=n)[rank[active]] > 1]
        if not len(active):
            break
        key = rank[active] * (n + 1) + rank[np.minimum(active + width, n)]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old = rank[active]
        at = np.arange(len(active))
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        part = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], at, 0))
        rank = rank.copy()
        rank[active] = old + part - group
        ranks.append(rank)
        width *= 2
    if kept is None or not len(kept):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kept = kept[np.argsort(rank[kept])]
    common, before, here = np.zeros(len(kept), np.int64), kept[:-1].copy(), kept[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        step = np.where(ranks[level][before] == ranks[level][here], 1 << level, 0)
        common[1:] += step
        before, here = np.minimum(before + step, n), np.minimum(here + step, n)
    return kept, common


def runs_of(ids: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> list[tuple[int, int, int]]:
    """Every run of a sequence of word numbers as (start, length, period), in order.

    A run has at least ``min_length`` words and ``min_exponent`` (2 or more) periods.
    """
    least = max(min_exponent - 1, -(-min_length * (min_exponent - 1) // min_exponent))
    suffixes, common = _sorted_repeats(ids, least)
    left = np.append(ids, -1)  # The first word has no word to its left: position -1.
    found: dict[tuple[int, int], int] = {}

    def meet(small: list[int], large: list[int], depth: int) -> list[int]:
        """Report the maximal pairs of two intervals with a common prefix of ``depth`` words; join their lists."""
        if len(small) > len(large):
            small, large = large, small
        reach, places = depth // (min_exponent - 1), []
        for position in small:
            at = bisect_left(large, position)
            places.append(at)
            for other in large[max(0, at - 1) : at + 1]:
                start, period = min(position, other), abs(position - other)
                if period <= reach and depth + period >= min_length and left[position - 1] != left[other - 1]:
                    key = (start, depth + period)
                    found[key] = min(period, found.get(key, period))
        if len(small) == 1:
            large.insert(places[0], small[0])
        else:
            large.extend(small)
            large.sort()
        return large

    open_intervals: list[tuple[int, list[int]]] = []
    for suffix, depth in zip(suffixes.tolist(), [*common[1:].tolist(), 0]):
        node, inner = [suffix], None
        while open_intervals and open_intervals[-1][0] > depth:
            inner, waiting = open_intervals.pop()
            node = meet(node, waiting, inner)
        if depth < least:
            open_intervals.clear()
        elif open_intervals and open_intervals[-1][0] == depth:
            open_intervals[-1] = (depth, meet(node, open_intervals[-1][1], depth))
        else:
            open_intervals.append((depth, node))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def _documents_runs(documents: list[list[bytes]], min_length: int, min_exponent: int) -> list[list[tuple[int, int, int]]]:
    """Runs of each document. No two documents share a word number, so that they can be searched as one sequence."""
    numbers, firsts, fresh = [], [0], count()
    for words in documents:
        seen: dict[bytes, int] = {}
        for word in words:
            number = seen.get(word)
            if number is None:
                number = seen[word] = next(fresh)
            numbers.append(number)
        firsts.append(len(numbers))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in documents]
    found = runs_of(np.array(numbers, np.int64), min_length, min_exponent) if numbers else []
    owners = np.searchsorted(firsts, [start for start, _, _ in found], side="right") - 1
    for owner, (start, length, period) in zip(owners.tolist(), found, strict=True):
        runs[owner].append((start - firsts[owner], length, period))
    return runs


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with each run cut down to its first period; words are joined by one space."""
    if not runs:
        return b" ".join(words)
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist())


def periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Documents (doc_id, text) as (doc_id, n_words, runs, collapsed), one row for each.

    ``runs`` lists (start, length, period) in words, by start and period;
    ``collapsed`` is the text without what repeats a run's first period. Words
    are separated by ASCII white space. A null or empty text has no words and
    no runs. Rows stay apart, also where ids are null or repeated.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.binary()),
    ])

    def searched(ids: list[int | None], documents: list[list[bytes]]) -> pa.RecordBatch:
        runs = _documents_runs(documents, min_length, min_exponent)
        columns = (
            ids, [len(words) for words in documents],
            [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs],
            [without_repeats(words, own) for words, own in zip(documents, runs, strict=True)],
        )
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, documents, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                documents.append(WORD.findall(text.as_py() or b""))
                held += len(documents[-1])
                if held >= BATCH_WORDS:
                    yield searched(ids, documents)
                    ids, documents, held = [], [], 0
            if ids:
                yield searched(ids, documents)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    found = texts.mapInArrow(search, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Ties go to the smallest start, then period. ``exponent_milli`` is a
    thousand times length by period, rounded down. Without a run the four
    columns of the longest one are null.
    """
    found = periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("e"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.array_min(ranked)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
