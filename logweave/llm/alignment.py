"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Byte offsets where tokens of both end cut a text into groups; all tokens of one
group are linked. The distinct linked pairs of the corpus get a minimal perfect
hash, a number from 0 on without gaps. Every task counts the documents that
hold a pair in a dense vector under these numbers, and the vectors are summed in
a tree. A second pass aligns the documents again and looks the counts up; the
stored keys tell that a number belongs to the pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tokens import token_encoder, tokenizer_path
from logweave.llm.vectors import PARTS, as_parts, collected, summed
from logweave.operators.stage import materialize, scratch_folder

#: Pairs whose counts are held in memory at a time, 8 bytes each for key and count.
BLOCK_PAIRS = 4_000_000
#: Texts or token ids of so many bytes are aligned together.
TOGETHER = 2_000_000
#: So many parts of texts are encoded as one text.
JOINED = 2_000
#: No token reaches over a blank or line end that stands alone between other characters.
BREAK = re.compile(r"(?<=\S)(?=[ \n]\S)")
STATISTICS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys."""
    h = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 on without gaps.

    At each level a key that no other shares its slot with is settled; the rest
    go on to the next. A key's number is how many slots are settled before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        done, rest = 0, keys.astype(np.uint64)
        while len(rest):
            words = len(rest) // 32 + 1
            slots = mixed(rest, len(self.levels)) % np.uint64(64 * words)
            alone = np.bincount(slots.astype(np.int64), minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, done + np.cumsum(ones) - ones))
            done += int(ones.sum())
            rest = rest[~alone[slots.astype(np.int64)]]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; any number or -1 for keys that were not given."""
        found, asked = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            slots = mixed(keys[asked], level) % np.uint64(64 * len(bits))
            word, bit = (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
            here = (bits[word] >> bit) & np.uint64(1) == 1
            lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[asked[here]] = (before[word] + np.bitwise_count(lower))[here]
            asked = asked[~here]
        return found


@dataclass(slots=True)
class PairTable:
    """Linked pairs, in the order of their numbers, and in how many documents each is."""

    hashed: PerfectHash
    keys: np.ndarray
    counts: np.ndarray | None = None
    best: np.ndarray | None = None

    @classmethod
    def of(cls, keys: np.ndarray) -> PairTable:
        """A table of distinct keys without counts."""
        hashed = PerfectHash(keys)
        ordered = np.empty(len(keys), np.uint64)
        ordered[hashed.numbers(keys)] = keys
        return cls(hashed, ordered)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1 for those that are not in the table."""
        numbers = self.hashed.numbers(keys)
        return np.where(np.append(self.keys, 0)[numbers] == keys, numbers, -1)

    def count(self, counts: np.ndarray) -> None:
        """Take the counts, and mark the pairs that have the highest one of their first token."""
        first = (self.keys >> np.uint64(32)).astype(np.int64)
        highest = np.zeros(int(first.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, first, counts)
        self.counts, self.best = counts, counts == highest[first]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of consecutive ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Spelling:
    """Token ids of texts under two vocabularies, and how many bytes each token spells.

    ``a_path`` names a byte-level vocabulary of the ``tokenizers`` library,
    which gets a blank before each text; ``b_path`` a ``sentencepiece`` model,
    which adds one itself.
    """

    def __init__(self, a_path: str, b_path: str) -> None:
        self.a = token_encoder(a_path)
        vocabulary = self.a.plain.get_vocab(with_added_tokens=True)
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one character for each byte
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        self.breaks = not any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces)

    def tokens(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text, which may start with its blank; ``None`` if they don't spell it."""
        b = self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]
        spelled = text.encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != spelled:
            return None
        a = self.a.encode_plain(text)
        return (a, b) if self.a_sizes[a].sum() == len(spelled) else None

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for null and empty texts and those they don't spell.

        Texts are cut where no token reaches over, and a part that many texts share is encoded once.
        """
        parts = [(BREAK.split(" " + text) if self.breaks else [" " + text]) if text else [] for text in texts]
        numbered = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
        names, order = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
        ids, counts, wrong = ([], []), ([], []), []
        for at in range(0, len(names), JOINED):
            some = names[at : at + JOINED]
            # Parts that end in no white space have the same tokens when joined.
            found = self.tokens("".join(some)) if self.breaks and not any(name[-1].isspace() for name in some) else None
            if found:
                ends = np.cumsum([len(name.encode()) for name in some])
                for own, sizes, all_ids, all_counts in zip(found, (self.a_sizes, self.b_sizes), ids, counts, strict=True):
                    all_ids.append(np.array(own, "<u4"))
                    all_counts.append(np.diff(np.searchsorted(np.cumsum(sizes[own]), ends, side="right"), prepend=0))
                continue
            for place, name in enumerate(some, at):
                found = self.tokens(name)
                if not found:
                    wrong.append(place)
                for own, all_ids, all_counts in zip(found or ([], []), ids, counts, strict=True):
                    all_ids.append(np.array(own, "<u4"))
                    all_counts.append(np.array([len(own)]))
        if not names:
            return [(b"", b"")] * len(texts)
        ends = np.cumsum([0, *map(len, parts)])
        spelled = np.diff(np.append(0, np.cumsum(np.isin(order, wrong)))[ends]) == 0
        encoded = []
        for own_ids, own_counts in zip(ids, counts, strict=True):
            flat, n = np.concatenate(own_ids), np.concatenate(own_counts)
            tokens = flat[spread((np.cumsum(n) - n)[order], n[order])]
            stops = np.append(0, np.cumsum(n[order]))[ends].tolist()
            encoded.append([tokens[i:j].tobytes() if ok else b"" for i, j, ok in zip(stops, stops[1:], spelled, strict=False)])
        return list(zip(*encoded, strict=True))


@lru_cache(maxsize=2)
def spelling(a_path: str, b_path: str) -> Spelling:
    """One encoder per worker process and pair of vocabularies."""
    return Spelling(a_path, b_path)


@dataclass(slots=True)
class Alignment:
    """Groups and links of some texts, one after the other.

    ``ends`` counts the groups up to the end of each text. A group has
    ``a_counts`` and ``b_counts`` tokens, all linked; ``pairs`` lists the links
    in order.
    """

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, words: Spelling) -> Alignment:
        """Align the rows of a batch with token ids ``a`` and ``b``."""
        a, b = (np.frombuffer(b"".join(batch[name].to_pylist()), "<u4").astype(np.int64) for name in ("a", "b"))
        a_ends, b_ends = np.cumsum(words.a_sizes[a]), np.cumsum(words.b_sizes[b])
        size = int(a_ends[-1]) + 1 if len(a) else 1
        a_meets, b_meets = (np.bincount(other, minlength=size)[own] > 0 for own, other in ((a_ends, b_ends), (b_ends, a_ends)))
        a_group, b_group = np.cumsum(a_meets) - a_meets, np.cumsum(b_meets) - b_meets
        a_counts, b_counts = np.bincount(a_group), np.bincount(b_group)
        times = b_counts[a_group]
        right = b[spread((np.cumsum(b_counts) - b_counts)[a_group], times)]
        tokens = np.cumsum(pc.binary_length(batch["a"]).to_numpy(zero_copy_only=False).astype(np.int64) // 4)
        ends = np.searchsorted(np.cumsum(a_counts), tokens, side="right")
        return cls(a, b, ends, a_counts, b_counts, (np.repeat(a, times) << 32 | right).astype(np.uint64))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of values of its groups."""
        return np.diff(np.append(0, np.cumsum(values))[self.ends], prepend=0)

    def per_text_links(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of values of its links."""
        stops = np.append(0, np.cumsum(self.a_counts * self.b_counts))[self.ends]
        return np.diff(np.append(0, np.cumsum(values))[stops], prepend=0)

    def written(self) -> list[str]:
        """Each text's groups, as ``a1,a2|b1;a3|b2,b3``."""
        links = self.a_counts * self.b_counts
        firsts = self.pairs[np.cumsum(links) - links]
        known = distinct(firsts)
        names = np.array([f"{pair >> 32}|{pair & 0xFFFFFFFF}" for pair in known.tolist()], object)
        groups = names[np.searchsorted(known, firsts)].tolist() if len(known) else []
        # Groups of several tokens recur too, so that few have to be written out.
        several, seen = np.flatnonzero(links > 1), {}
        a, b = self.a.tobytes(), self.b.tobytes()
        stops = [8 * np.cumsum(counts)[several] for counts in (self.a_counts, self.b_counts)]
        starts = [stop - 8 * counts[several] for stop, counts in zip(stops, (self.a_counts, self.b_counts), strict=True)]
        for group, i, j, k, m in zip(*(places.tolist() for places in (several, starts[0], stops[0], starts[1], stops[1])), strict=True):
            own = (a[i:j], b[k:m])
            name = seen.get(own)
            if name is None:
                name = seen[own] = "|".join(",".join(map(str, np.frombuffer(ids, np.int64).tolist())) for ids in own)
            groups[group] = name
        ends = [0, *self.ends.tolist()]
        return [";".join(groups[i:j]) for i, j in zip(ends, ends[1:], strict=False)]


def in_pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """The rows in batches that hold about ``size`` bytes in a column."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + size)))
            yield batch.slice(at, stop - at)
            at = stop


def encoded(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Documents (doc_id, text) as (doc_id, a, b) with their token ids under both vocabularies."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            a, b = zip(*spelling(a_path, b_path).encode(batch["text"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["doc_id", "a", "b"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, a binary, b binary")


def distinct_pairs(tokens: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Every pair that some document links, as (pair): the first token's id times 2**32 plus the second's."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in in_pieces(batches, "a"):
            seen = distinct(np.append(seen, distinct(Alignment.of(batch, spelling(a_path, b_path)).pairs)))
            if len(seen) > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64))], names=["pair"])
                seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64))], names=["pair"])

    return tokens.select("a", "b").mapInArrow(pairs, "pair bigint").distinct()


def counted_pairs(tokens: DataFrame, pairs: DataFrame, a_path: str, b_path: str) -> PairTable:
    """The table of some distinct pairs with the number of documents that link each."""
    table = PairTable.of(pairs.toArrow()["pair"].to_numpy().astype(np.uint64))
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = shared.value
        counts = np.zeros(len(numbered.keys) + 1, np.int64)
        for batch in in_pieces(batches, "a"):
            found = Alignment.of(batch, spelling(a_path, b_path))
            texts = np.repeat(np.arange(len(batch)), found.per_text(found.a_counts * found.b_counts))
            once = distinct(texts * len(counts) + numbered.numbers(found.pairs) % len(counts))
            counts += np.bincount(once % len(counts), minlength=len(counts))
        yield from as_parts(counts[:-1])

    table.count(collected(summed(tokens.select("a", "b").mapInArrow(count, PARTS)), len(table.keys)))
    return table


def with_links(tokens: DataFrame, table: PairTable, a_path: str, b_path: str, write: bool) -> DataFrame:
    """Align the documents (doc_id, a, b, n_best, count_sum) again and add to the last two what the table knows.

    With ``write`` their statistics and groups take the place of the token ids.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(table)
    schema = f"doc_id bigint, {STATISTICS if write else 'a binary, b binary, n_best bigint, count_sum bigint'}"
    names = [column.split()[0] for column in schema.split(", ")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts, best = np.append(known.counts, 0), np.append(known.best, False).astype(np.int64)
        for batch in in_pieces(batches, "a"):
            found = Alignment.of(batch, spelling(a_path, b_path))
            numbers = known.numbers(found.pairs)
            columns = {name: batch[name] for name in ("doc_id", "a", "b")}
            columns |= {name: found.per_text_links(values[numbers]) + batch[name].to_numpy() for name, values in (("n_best", best), ("count_sum", counts))}
            if write:
                of_groups = {"n_a": found.a_counts, "n_b": found.b_counts, "n_groups": np.ones_like(found.a_counts), "n_links": found.a_counts * found.b_counts}
                columns |= {name: found.per_text(values) for name, values in of_groups.items()} | {"groups": found.written()}
            yield pa.RecordBatch.from_arrays([pa.array(columns[name]) for name in names], names=names)

    return tokens.select("doc_id", "a", "b", "n_best", "count_sum").mapInArrow(look_up, schema)


def aligned_documents(docs: DataFrame, a_path: str, b_path: str, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Documents (doc_id, text) with the groups and links of their tokens under two vocabularies.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` with token ids. ``count_sum`` adds,
    over all links, in how many documents of the corpus the pair of ids is
    linked; ``n_best`` counts links whose pair has the highest such number for
    its first id. One row per document, also where ids are null or repeated.
    Null and empty texts, and texts that either vocabulary can't spell, have no
    tokens. Pairs beyond ``block_pairs`` are counted in further passes, so that
    no task holds more; all pairs of a first id are in the same one.
    """
    # Read three times below, and smaller than the texts.
    path = f"{scratch_folder(docs.sparkSession)}/tokens"
    encoded(docs, a_path, b_path).write.option("compression", "zstd").parquet(path)
    tokens = docs.sparkSession.read.parquet(path)
    pairs = materialize(distinct_pairs(tokens, a_path, b_path))
    blocks = max(1, -(-pairs.count() // block_pairs))
    none = F.lit(0).cast("bigint")
    found = tokens.select("*", none.alias("n_best"), none.alias("count_sum"))
    for block in range(blocks):
        own = pairs.where(F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(blocks)) == block)
        last = block == blocks - 1
        found = with_links(found, counted_pairs(tokens, own, a_path, b_path), a_path, b_path, write=last)
        found = found if last else materialize(found)
    return found


def document_alignment(spark: SparkSession, folder: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How a byte-level and a word-piece vocabulary line up in every document, with a digest of the groups."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = aligned_documents(docs, a_path or tokenizer_path(), b_path or tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")
