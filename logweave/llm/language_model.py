"""Log-probabilities of documents under a mixing model and a word-frequency baseline.

Both learn from every document outside the held-out part: the baseline counts
words, the model (see :mod:`logweave.llm.mixing`) counts decisions after hashed
contexts. It decides from word to word; words outside its vocabulary are spelled,
and what it knows of spelling it learns from the distinct rare words. All counts
are summed by Spark; only tables of bounded size are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import mixing
from logweave.llm.alignment import in_pieces
from logweave.llm.labels import id_remainder
from logweave.llm.vectors import PARTS, SLICE, as_parts, collected, slices_as_parts, summed, unpacked
from logweave.operators.stage import materialize

#: Bytes of text that are handled together.
TOGETHER = 2_000_000
#: Words whose counts are sent to every task; those of rarer words are joined.
FREQUENT = 1_000_000
#: Words that the model has decisions for; others are spelled.
VOCABULARY = 65_536
#: Table slots of each context of a word, as powers of two: one slot for so many learned words, within bounds.
LEAST_BITS, MOST_BITS, WORDS_A_SLOT = 20, 23, 16
#: Partitions of the input that one task counts, so that it sends one vector for all.
SHARED = 16
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = b"\n"


def lowered(word: str) -> Column:
    """A word with A-Z in lower case. One of ASCII alone has no other letters to lower, which is faster than to translate each character."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, UPPER.lower()))


def token_counts(docs: DataFrame) -> DataFrame:
    """How often each token of the documents (text, held_out) occurs, as (token, n, learned): in all and in those to learn from.

    Tokens are the words of a text, A-Z in lower case, and one end.
    """
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    tokens = docs.select(F.explode(F.concat(words, F.array(F.lit(END.decode())))).alias("word"), (~F.col("held_out")).cast("int").alias("own"))
    return tokens.groupBy(lowered("word").alias("token")).agg(F.count("*").alias("n"), F.sum("own").alias("learned"))


def frequent_tokens(counts: DataFrame, most: int) -> tuple[pa.Array, np.ndarray, int]:
    """At most ``most`` of the most frequent tokens, how often each was learned, and from which count on they are.

    Those learned most often come first.
    """
    least, held = 1, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("tokens")).orderBy(F.desc("n")).toLocalIterator():
        held += row.tokens
        if held > most:
            least = row.n + 1
            break
    chosen = counts.where(F.col("n") >= least).select(F.col("token").cast("binary").alias("token"), "learned").toArrow()
    chosen = chosen.sort_by([("learned", "descending"), ("token", "ascending")])
    return chosen["token"].combine_chunks(), chosen["learned"].to_numpy(), least


def _hashed(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


@dataclass(slots=True)
class TokenNumbers:
    """The places of distinct tokens, found by their sorted hashes, which are made once for all texts."""

    tokens: pa.Array
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array) -> TokenNumbers:
        """The places of the tokens of an array."""
        hashes = _hashed(tokens)
        places = np.argsort(hashes).astype(np.int32)
        return cls(tokens, hashes[places], places)

    def find(self, words: pa.Array) -> np.ndarray:
        """The place of each word, -1 where it is no token."""
        if not len(self.tokens):
            return np.full(len(words), -1, np.int32)
        hashes = _hashed(words)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        numbers = np.where(self.hashes[at] == hashes, self.places[at], np.int32(-1))
        # Different words can have the same hash.
        hits = np.flatnonzero(numbers >= 0)
        equal = pc.equal(self.tokens.take(pa.array(numbers[hits])), words.take(pa.array(hits)))
        doubtful = hits[~equal.to_numpy(zero_copy_only=False)]
        if len(doubtful):
            numbers[doubtful] = pc.fill_null(pc.index_in(words.take(pa.array(doubtful)), value_set=self.tokens), -1).to_numpy()
        return numbers


@dataclass(slots=True)
class Words:
    """The words and ends of some texts: ``names`` are the distinct ones, ``order`` tells which stands where."""

    sizes: np.ndarray
    names: pa.Array
    order: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tokens: pa.Array | TokenNumbers) -> Words:
        """The words of texts. ``numbers`` are the places of the distinct ones in ``tokens``, -1 for others."""
        words, sizes = [], []
        for text in texts:
            own = (text.as_py() or b"").lower().split()
            words += own
            words.append(END)
            sizes.append(len(own) + 1)
        numbered = pa.array(words, pa.binary()).dictionary_encode()
        numbers = (tokens if isinstance(tokens, TokenNumbers) else TokenNumbers.of(tokens)).find(numbered.dictionary)
        return cls(np.array(sizes, np.int64), numbered.dictionary, numbered.indices.to_numpy(), numbers)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of a value for each distinct word."""
        return np.add.reduceat(values[self.order], np.cumsum(self.sizes) - self.sizes)


@dataclass(slots=True)
class TextModel:
    """The model of word after word, for the first ``known`` tokens, and the one that spells the others."""

    known: int
    words: mixing.MixingModel
    letters: mixing.MixingModel

    def costs(self, words: Words) -> np.ndarray:
        """Bits that each text takes."""
        symbols, hashes = followed(words, self.known, self.words.tables.shape[1].bit_length() - 1)
        rare = np.flatnonzero((words.numbers < 0) | (words.numbers >= self.known))
        spelled = np.zeros(len(words.names))
        spelled[rare] = self.letters.costs([name.strip(END) + END for name in words.names.take(pa.array(rare)).to_pylist()])
        return self.words.costs_after(hashes, symbols, words.sizes, mixing.WORD_BLOCK) + words.sums(spelled)


def followed(words: Words, known: int, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of texts, ``known`` for every word to be spelled, and their hashed contexts."""
    numbers = words.numbers[words.order].astype(np.int64)
    symbols = np.where((numbers < 0) | (numbers >= known), known, numbers)
    return symbols, mixing.hashed_words(numbers, np.cumsum(words.sizes) - words.sizes, slot_bits)


def _fitted(code: mixing.ByteCode, parts: DataFrame, slot_bits: int) -> mixing.MixingModel:
    """The model whose counts are the sum of all tasks' ``parts``."""

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [mixing.logits(unpacked(counts)).tobytes() for counts in batch["counts"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["slot"], pa.array(logits, pa.binary())], names=["slot", "logits"])

    table = np.zeros(mixing.CONTEXTS << slot_bits, np.int8)
    for row in summed(parts).mapInArrow(tables, "slot int, logits binary").toLocalIterator():
        own_size = len(row.logits)
        start = row.slot * (SLICE // 2)
        table[start : start + own_size] = np.frombuffer(row.logits, np.int8)
    return mixing.MixingModel(code, table.reshape(mixing.CONTEXTS, -1))


def fit(docs: DataFrame, counts: DataFrame, tokens: Broadcast, times: np.ndarray, least: int, learned: int) -> TextModel:
    """The model of all documents (text, held_out) that are not held out.

    ``tokens`` and ``times`` are the frequent tokens and how often each was
    learned, from the count ``least`` on; ``learned`` is the number of all.
    """
    context = docs.sparkSession.sparkContext
    # A word seen once is spelled, so that new words are expected and spelled like it.
    floor = max(2, least, int(times[VOCABULARY]) + 1 if len(times) > VOCABULARY else 0)
    known = int((times >= floor).sum())
    slot_bits = min(max((learned // WORDS_A_SLOT).bit_length(), LEAST_BITS), MOST_BITS)
    word_code = mixing.ByteCode.of(np.append(times[:known], max(learned - int(times[:known].sum()), 0)) if known else np.zeros(2, np.int64))

    def bytes_of_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(END.join([*batch["token"].to_pylist(), b""]), np.uint8), minlength=256)
        yield from as_parts(total)

    rare = counts.where((F.col("learned") > 0) & (F.col("learned") < floor) & (F.col("token") != END.decode())).select(F.col("token").cast("binary").alias("token"))
    letter_code = mixing.ByteCode.of(collected(summed(rare.mapInArrow(bytes_of_tokens, PARTS)), 256))
    codes = context.broadcast((word_code, letter_code))

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = mixing.Totals.none()
        for batch in batches:
            mixing.count(np.frombuffer(END.join([*batch["token"].to_pylist(), b""]), np.uint8), codes.value[1], total)
        yield from slices_as_parts(total.slices(SLICE))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = mixing.Totals.none(slot_bits)
        for batch in in_pieces(batches, "text", TOGETHER):
            symbols, hashes = followed(Words.of(batch["text"], tokens.value), known, slot_bits)
            mixing.count_after(hashes, symbols, codes.value[0], total)
        yield from slices_as_parts(total.slices(SLICE))

    def shared(rows: DataFrame) -> DataFrame:
        return rows.coalesce(max(context.defaultParallelism, rows.rdd.getNumPartitions() // SHARED))

    own = docs.where("NOT held_out").select(F.col("text").cast("binary").alias("text"))
    return TextModel(
        known, _fitted(word_code, shared(own).mapInArrow(words, PARTS), slot_bits),
        _fitted(letter_code, shared(rare).mapInArrow(letters, PARTS), mixing.SLOT_BITS),
    )


def scored_documents(docs: DataFrame, held_out: Column, frequent: int = FREQUENT) -> DataFrame:
    """Documents (doc_id, text) with log10 probabilities under the model and the baseline.

    ``held_out`` marks those not to learn from; where it is null they are
    learned from. Both models see a text as its words, A-Z in lower case, one
    blank apart, and its end; a null text has only its end. The baseline gives a
    token (c + 1) / (N + V + 1), with its count c among the N learned tokens,
    V of them distinct. ``bits_per_byte`` is the model's, over the text as seen.
    One row per document, also where ids are null or repeated.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = materialize(token_counts(docs))
    learned, distinct = counts.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    tokens, times, least = frequent_tokens(counts, frequent)
    names = spark.sparkContext.broadcast(TokenNumbers.of(tokens))
    shared = spark.sparkContext.broadcast((times, fit(docs, counts, names, times, least, learned)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, model = shared.value
        gains, known = np.append(np.log10(times + 1), 0), np.append(times > 0, False).astype(np.int64)
        for batch in in_pieces(batches, "text", TOGETHER):
            words = Words.of(batch["text"], names.value)
            lengths = words.sums(pc.binary_length(words.names).to_numpy().astype(np.int64)) + np.maximum(words.sizes - 2, 0)
            rare = words.numbers[words.order] < 0
            ends = np.append(0, np.cumsum(words.sums((words.numbers < 0).astype(np.int64))))
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.names.take(pa.array(words.order[rare])))
            columns = [batch["doc_id"], batch["held_out"], words.sizes, words.sums(known[words.numbers]), words.sums(gains[words.numbers]), model.costs(words), lengths, rare]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["doc_id", "held_out", "n_tokens", "n_known", "gain", "bits", "n_bytes", "rare"])

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, gain double, bits double, n_bytes bigint, rare array<binary>"
    scored = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text")).mapInArrow(score, schema)
    if least > 1:
        # A rare token has few occurrences, so no key of this join is large.
        scored = materialize(scored).withColumn("row", F.monotonically_increasing_id())
        asked = scored.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
        found = asked.join(counts.where((F.col("n") < least) & (F.col("learned") > 0)).select(F.col("token").cast("binary").alias("token"), "learned"), "token")
        sums = found.groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("learned") + 1)).alias("more_gain"))
        scored = scored.join(sums, "row", "left").withColumns({
            "n_known": F.col("n_known") + F.coalesce("more_known", F.lit(0)), "gain": F.col("gain") + F.coalesce("more_gain", F.lit(0.0)),
        })
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(learned).cast("bigint").alias("train_tokens"),
        (F.col("gain") - F.col("n_tokens") * float(np.log10(learned + distinct + 1))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"), (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; one in seven, by a checksum of the id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scored_documents(docs, id_remainder("doc_id", 7) == 2)
