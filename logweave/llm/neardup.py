"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when their sets of word shingles are similar enough.
Documents whose signatures agree in a whole band are candidates. A candidate
pair's signatures are compared batch by batch, and the pair is dropped as soon
as the posterior probability that it is similar enough falls below a chosen
miss probability; what survives is verified on the full sets.

A group of copies is never expanded into all its pairs: equal sets are one row,
the members of a band's bucket are first compared with one centre, and only
members that are still in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.graph import connected_components
from logweave.operators.stage import materialize

WIDTH = 5
SIMILAR = (75, 100)
BANDS, ROWS, BATCH = 48, 6, 48
#: Buckets of up to FEW members are paired by a join, larger ones compared in blocks of BLOCK.
FEW, BLOCK = 16, 512
_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 2**64)]], dtype=np.uint64)
    steps[:, 0] = 1
    up, down = np.multiply.accumulate(steps, axis=1)
    return up, down


def _mix(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Distinct 64-bit hashes of the ``width``-word shingles of a whole text.

    A-Z are lower-cased and words are separated by ASCII white space. A text of
    fewer words is one shingle; a text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(b" ".join([*words, b""]), dtype=np.uint8)
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[data] * up[: len(data)], dtype=np.uint64)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(width, len(ends))
    starts, ends = starts[: len(ends) - span + 1], ends[span - 1 :]
    return np.unique(_mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Per hash function, 16 bits of the smallest value over a set that is not empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 512):
        np.minimum(least, (_FACTORS[:, None] * hashes[None, start : start + 512]).min(axis=1), out=least)
    return (_mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: size of its shingle set, a 128-bit digest of the set and its signature."""

    @F.pandas_udf("n_shingles bigint, digest binary, signature binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_hashes(text)
            digest = blake2b(hashes.tobytes(), digest_size=16).digest()
            rows.append((len(hashes), digest, signature(hashes).tobytes() if len(hashes) else None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    return docs.select("doc_id", sketch("text").alias("sketch")).select("doc_id", "sketch.*")


def band_keys(signatures: DataFrame) -> DataFrame:
    """One row (key, doc_id) per document and band; equal keys mean equal bands."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
                for row in range(ROWS):
                    key = _mix(key * np.uint64(_BASE) + values[:, :, row])
                yield pd.DataFrame({"key": key.ravel().view(np.int64), "doc_id": np.repeat(batch["doc_id"].to_numpy(), BANDS)})

    return signatures.select("doc_id", "signature").mapInPandas(keys, "key bigint, doc_id bigint")


def least_matches(similar: float, miss: float, total: int = BANDS * ROWS, batch: int = BATCH) -> dict[int, int]:
    """After how many compared values at least how many must agree to go on.

    With fewer agreements, the posterior probability (uniform prior) of a
    similarity of ``similar`` or more is below ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(batch, total + 1, batch):
        for agree in range(n + 1):
            density = agree * np.log(grid) + (n - agree) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= similar].sum() / density.sum() >= miss:
                out[n] = agree
                break
    return out


def agreeing(left: np.ndarray, right: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Which rows of two signature matrices stay probable up to the last batch."""
    alive, agree = np.arange(len(left)), np.zeros(len(left), dtype=int)
    for n, least in needed.items():
        agree[alive] += (left[alive, n - BATCH : n] == right[alive, n - BATCH : n]).sum(axis=1)
        alive = alive[agree[alive] >= least]
    out = np.zeros(len(left), dtype=bool)
    out[alive] = True
    return out


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(len(signatures), -1)


def plausible(miss: float):
    """A column function of two signatures: false once the pair is improbable."""
    needed = least_matches(SIMILAR[0] / SIMILAR[1], miss)

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(agreeing(_matrix(a), _matrix(b), needed))

    return check


def linked_in_blocks(members: DataFrame, miss: float) -> DataFrame:
    """Links (a, b) that join the groups within large buckets.

    ``members`` holds (key, n, doc_id, component, signature, hashes), with ``n``
    the size of the bucket. Its members are dealt into blocks of about
    ``BLOCK``, and each task compares two blocks. Pairs whose groups are already
    joined need no comparison, so a task returns fewer links than it has rows.
    """
    needed = least_matches(SIMILAR[0] / SIMILAR[1], miss)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = members.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
    dealt = dealt.select("key", "doc_id", "component", "signature", "hashes", "own", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        # Two blocks are compared with each other only; each one also meets itself in a task of its own.
        group = group.sort_values("own", ignore_index=True)
        own = group["own"].to_numpy()
        second = own == own[-1]
        values, ids, hashes = _matrix(group["signature"]), group["doc_id"].to_numpy(), group["hashes"].to_numpy()
        groups, found = group["component"].to_numpy(copy=True), []
        for row in np.flatnonzero(own == own[0]):
            rest = np.flatnonzero(second[row + 1 :] & (groups[row + 1 :] != groups[row])) + row + 1
            # The first batch rules out most; the others are looked at only for what is left.
            rest = rest[(values[rest, :BATCH] == values[row, :BATCH]).sum(axis=1) >= needed[BATCH]]
            for other in rest[agreeing(values[rest], np.broadcast_to(values[row], (len(rest), values.shape[1])), needed)]:
                if groups[other] != groups[row]:
                    common = len(np.intersect1d(hashes[row], hashes[other], assume_unique=True))
                    if common * SIMILAR[1] >= (len(hashes[row]) + len(hashes[other]) - common) * SIMILAR[0]:
                        found.append((ids[row], ids[other]))
                        groups[groups == groups[other]] = groups[row]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("key", "i", "j").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, miss: float = 1e-6) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept.

    ``docs`` needs doc_id and text. ``component_id`` is the smallest doc_id
    reachable over links, and ``kept`` marks the document that has it. Documents
    without words or without id are linked with nothing and kept. Rows that
    repeat an id are one document: they stay or go together.
    """
    facts = materialize(sketches(docs))
    linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    filled = facts.where(linkable)
    sets = filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    signatures = filled.join(sets.select("doc_id"), "doc_id", "left_semi").select("doc_id", "signature")

    # A bucket's centre is its first member in a random order that all buckets share.
    def order(name: str) -> Column:
        return F.struct(F.xxhash64(name).alias("order"), F.col(name).alias("doc_id"))

    keys = band_keys(signatures)
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min(order("doc_id")).doc_id.alias("centre")).where("n > 1")
    crowded = materialize(keys.join(shared.drop("n"), "key"))
    centres = crowded.groupBy("doc_id").agg(F.min(order("centre")).doc_id.alias("centre"))
    hashes = F.pandas_udf(lambda texts: pd.Series([shingle_hashes(t).view(np.int64) for t in texts]), "array<bigint>")
    signed = signatures.join(centres, "doc_id")
    full = materialize(docs.select("doc_id", "text").join(signed, "doc_id").select("doc_id", "centre", "signature", hashes("text").alias("hashes")))
    check = plausible(miss)

    def side(name: str, *columns: str) -> DataFrame:
        return full.select(F.col("doc_id").alias(name), *[F.col(column).alias(f"{column}_{name}") for column in columns])

    def similar(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("hashes_a", "hashes_b"))
        union = F.size("hashes_a") + F.size("hashes_b") - common
        return pairs.where(common * SIMILAR[1] >= union * SIMILAR[0]).select("a", "b")

    # Everyone is compared with one centre, which joins most of a large group.
    met = side("a", "centre", "signature", "hashes").withColumnRenamed("centre_a", "b").where("a != b")
    stars = materialize(similar(met.join(side("b", "signature", "hashes"), "b").where(check("signature_a", "signature_b"))))
    further = stars.select(F.col("a").alias("b"), F.col("b").alias("c"))
    labels = stars.join(further, "b", "left").select(F.col("a").alias("doc_id"), F.coalesce("c", "b").alias("component"))

    # Members that share a bucket but not yet a group are compared with each other.
    members = crowded.join(labels, "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    members = materialize(members.join(mixed.where("low < high").select("key", "n"), "key"))
    few, many = members.where(F.col("n") <= FEW), members.where(F.col("n") > FEW)
    other = few.select("key", F.col("doc_id").alias("other"), F.col("component").alias("other_component"))
    pairs = few.join(other, "key").where("component < other_component")
    pairs = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    pairs = pairs.join(side("a", "signature"), "a").join(side("b", "signature"), "b").where(check("signature_a", "signature_b"))
    found = similar(pairs.select("a", "b").join(side("a", "hashes"), "a").join(side("b", "hashes"), "b"))
    found = found.unionByName(linked_in_blocks(many.join(full.drop("centre"), "doc_id"), miss))

    groups = materialize(connected_components(stars.unionByName(found)))
    group_of_set = sets.join(groups, F.col("doc_id") == F.col("id"), "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    grouped = filled.join(group_of_set, "digest").select("doc_id", "n_shingles", "component_id")
    alone = facts.where(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole corpus: five-word shingles, similarity of 0.75 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
