"""Best-fit packing of tokenised documents into fixed-length training sequences.

A document longer than a sequence is cut into full pieces and one shorter
piece; everything else stays whole. Sequences are then planned by length alone:
the longest remaining piece opens a sequence, which is filled greedily, and the
smallest piece in it gives way to two unpacked pieces when these fit the gap
more tightly. There are at most as many lengths as tokens in a sequence, so the
plan is small however many documents there are, and one plan packs the whole
corpus. Spark then numbers the pieces of each length and reads their places off
the plan.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tokens import token_encoder, tokenizer_path
from logweave.operators.stage import materialize

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
#: Pieces of one length are numbered in this many groups, so that no length is one task.
SALTS = 512


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most ``capacity`` token ids.

    ``end_id`` closes every document, also an empty or null one. ``ids`` holds
    little-endian unsigned 32-bit ids. Of a document that is cut, the first
    piece is the shorter one.
    """
    end = np.array([end_id], dtype="<u4")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(vocabulary)
        schema = pa.schema(
            [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        )
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.concatenate([encoder.encode(text.as_py() or ""), end])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                held += len(ids)
                if held > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def best_pair(lengths: list[int], counts: dict[int, int], room: int) -> tuple[int, int] | None:
    """The two available lengths with the largest sum that fits ``room``; ``lengths`` is sorted."""
    best, found = 0, None
    low, high = 0, bisect_right(lengths, room) - 1
    while low <= high:
        small, large = lengths[low], lengths[high]
        if small + large > room:
            high -= 1
            continue
        if small + large > best and (low < high or counts[small] > 1):
            best, found = small + large, (small, large)
            if best == room:
                break
        low += 1
    return found


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-two-fit packing of ``counts`` pieces per length: (copies, pieces per length in one sequence).

    A composition is repeated for as long as its pieces last, which is what
    packing one sequence at a time would do.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    plan = []
    while lengths:
        used: dict[int, int] = {}
        room = capacity

        def take(length: int, n: int = 1, used: dict[int, int] = used) -> None:
            used[length] = used.get(length, 0) + n
            left[length] -= n

        at = len(lengths)
        while (at := bisect_right(lengths, room, hi=at) - 1) >= 0:
            length = lengths[at]
            n = min(left[length], room // length)
            if n:
                take(length, n)
                room -= n * length
        if room:
            smallest = min(used)
            free = [length for length in lengths if left[length]]
            pair = best_pair(free, left, room + smallest)
            if pair and sum(pair) > smallest and len(used) + used[smallest] > 2:
                take(smallest, -1)
                for length in pair:
                    take(length)
                used = {length: n for length, n in used.items() if n}
        copies = 1 + min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * (copies - 1)
        plan.append((copies, used))
        lengths = [length for length in lengths if left[length]]
    return plan


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Sequences hold whole pieces without gaps from offset 0 on. Pieces of equal
    length take their places in ``order`` within salted groups. Other columns
    are carried along.
    """
    salt = F.pmod(F.xxhash64(*order), F.lit(SALTS)).alias("_salt")
    salted = materialize(pieces.select("*", salt))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    per_length = {row.length: row.n for row in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs, first_sequence, given = [], 0, dict.fromkeys(per_length, 0)
    for copies, used in plan_sequences(per_length, capacity):
        offset = 0
        for length, each in sorted(used.items(), reverse=True):
            runs.append((length, given[length], given[length] + copies * each, each, first_sequence, offset))
            given[length] += copies * each
            offset += length * each
        first_sequence += copies
    places = pieces.sparkSession.createDataFrame(
        runs, "length bigint, _from bigint, _to bigint, _each bigint, _sequence bigint, _offset bigint"
    )
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)) - 1
    numbered = salted.withColumn("_within", within).join(starts, ["length", "_salt"]).withColumn("_rank", F.col("_before") + F.col("_within"))
    # The plan has a few runs per length at most, whatever the corpus holds.
    placed = numbered.join(F.broadcast(places), "length").where("_rank >= _from and _rank < _to")
    turn = F.col("_rank") - F.col("_from")
    return placed.select(
        *[F.col(c) for c in pieces.columns],
        (F.col("_sequence") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + turn % F.col("_each") * F.col("length")).alias("offset"),
    )


def packed_documents(
    spark: SparkSession, folder: str, vocabulary: str | None = None, end_id: int = 2, capacity: int = 1024
) -> DataFrame:
    """Every document of the corpus packed into sequences of at most ``capacity`` tokens.

    One row per piece: its place and the CRC-32 of its ids.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, vocabulary or tokenizer_path(), end_id, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
