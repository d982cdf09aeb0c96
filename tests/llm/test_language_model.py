"""The baseline against direct counting; the model against what a model must do."""

import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.llm import language_model, mixing
from logweave.llm.language_model import TextModel, TokenNumbers, Words, document_scores, followed, scored_documents
from logweave.llm.vectors import packed, unpacked


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_baseline_equals_direct_counts(spark, frequent):
    texts = [None, "", "A b\tb", "the the cat", "the dog\n", "new words here", "b", "the É é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "true AS held_out", "1 AS n")
    got = scored_documents(docs, F.col("doc_id") % 4 == 1, frequent).orderBy("doc_id").collect()
    words = [(text or "").encode().lower().split() + [b"\n"] for text in texts]
    counts = Counter(word for i, own in enumerate(words) if i % 4 != 1 for word in own)
    total = counts.total() + len(counts) + 1
    for i, (row, own) in enumerate(zip(got, words, strict=True)):
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 4 == 1, len(own), sum(w in counts for w in own), counts.total())
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / total) for w in own))
        assert row.score < 0


def test_missing_ids_are_learned_from_and_rows_stay_apart(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b")], "doc_id long, text string")
    got = scored_documents(docs, F.col("doc_id") == 3).collect()
    assert sorted((row.held_out, row.train_tokens) for row in got) == [(False, 4), (False, 4), (True, 4)]
    assert scored_documents(docs.limit(0), F.col("doc_id") == 3).count() == 0


def test_probabilities_of_all_next_bytes_sum_to_one():
    learned = np.frombuffer(b"the cat and the dog\n" * 50, np.uint8)
    code, counts = mixing.ByteCode.of(np.bincount(learned, minlength=256)), mixing.no_counts()
    mixing.count(learned, code, counts)
    model = mixing.MixingModel(code, np.stack([mixing.logits(own) for own in counts]))
    before = model.costs([b"the d"])[0]
    after = np.array([model.costs([b"the d" + bytes([byte])])[0] for byte in range(256)])
    assert sum(2 ** (before - after)) == pytest.approx(1, abs=0.03)
    assert after.argmin() == ord("o")


def test_weights_follow_a_text():
    """A text that is read a second time in itself costs the same under fixed weights, but not if they are refined."""
    learned = np.frombuffer(b"one two three four\n" * 200, np.uint8)
    code, counts = mixing.ByteCode.of(np.bincount(learned, minlength=256)), mixing.no_counts()
    mixing.count(learned, code, counts)
    model = mixing.MixingModel(code, np.stack([mixing.logits(own) for own in counts]))
    text = b"one two three four " * 600 + b"\n"
    assert model.costs([text])[0] < model.costs([text], rate=0.0)[0]


def test_model_beats_the_baseline_on_held_out_documents(spark, data_dir):
    held_out = document_scores(spark, f"{data_dir}/sf0.1").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_repeated_bytes_count_like_single_ones():
    data = np.frombuffer("the cat, the hat é\n\nthe cat\n".encode() * 3, np.uint8)
    code, counts = mixing.ByteCode.of(np.bincount(data, minlength=256)), mixing.no_counts()
    mixing.count(data, code, counts)
    direct = mixing.no_counts()
    for own, hashes in zip(direct, mixing.hashed_contexts(data).tolist(), strict=True):
        for context, byte in zip(hashes, data.tolist(), strict=True):
            for step in range(code.starts[byte], code.starts[byte] + code.sizes[byte]):
                own[2 * ((context + int(code.nodes[step])) % 2**mixing.SLOT_BITS) + int(code.bits[step])] += 1
    assert (counts == direct).all()


def test_known_words_take_few_decisions_and_others_are_spelled():
    """A text costs what its words and the spelling of those outside the vocabulary cost, however long the known words are."""
    tokens, times = pa.array([b"\n", b"internationalization", b"the"], pa.binary()), np.array([50, 40, 30, 5])
    code, counts = mixing.ByteCode.of(times), mixing.no_counts()
    words = Words.of(pa.array([b"The internationalization", b"the xyz", None], pa.binary()), tokens)
    symbols, hashes = followed(words, 3, mixing.SLOT_BITS)
    assert symbols.tolist() == [2, 1, 0, 2, 3, 0, 0] and code.sizes.max() == 3
    mixing.count_after(hashes, symbols, code, counts)
    assert counts.sum() == mixing.CONTEXTS * code.sizes[symbols].sum()
    blank = [mixing.MixingModel(own, np.zeros((mixing.CONTEXTS, 2**mixing.SLOT_BITS), np.int8)) for own in (code, mixing.ByteCode.of(np.zeros(256)))]
    spelled = 8 * len(b"xyz\n")
    assert TextModel(3, *blank).costs(words) == pytest.approx([code.sizes[symbols[:3]].sum(), code.sizes[symbols[3:6]].sum() + spelled, code.sizes[0]], abs=0.01)


@pytest.mark.parametrize(("most", "width"), [(255, 1), (256, 2), (65_536, 4), (2**32, 8)])
def test_summed_counts_take_no_more_bytes_than_they_need(most, width):
    part = np.array([0, 1, most])
    assert len(packed(part)) == 1 + 3 * width and (unpacked(packed(part)) == part).all()


def test_counting_holds_few_decisions_at_once():
    rng = np.random.default_rng(1)
    code = mixing.ByteCode.of(np.ones(60_000, np.int64))
    symbols, total = rng.integers(0, 60_000, 400_000), mixing.no_counts(20)
    hashes = rng.integers(0, 2**20, (mixing.CONTEXTS, len(symbols))).astype(np.uint32)
    tracemalloc.start()
    mixing.count_after(hashes, symbols, code, total)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All decisions of the symbols together take 4 bytes each at least.
    assert total.sum() == mixing.CONTEXTS * code.sizes[symbols].sum() and most < 2 * 4 * code.sizes[symbols].sum()


def test_compact_totals_equal_plain_counts():
    """Counts in 16 bits stay right beyond what 16 bits hold, for contexts and symbols that are very frequent."""
    rng = np.random.default_rng(2)
    code = mixing.ByteCode.of(np.ones(50, np.int64))
    symbols = np.append(np.zeros(200_000, np.int64), rng.integers(0, 50, 100_000))
    hashes = np.minimum(rng.integers(0, 2**10, (mixing.CONTEXTS, len(symbols))), 500).astype(np.uint32)
    hashes[0] = 0
    plain, totals = mixing.no_counts(10), mixing.Totals.none(10)
    for _ in range(2):
        mixing.count_after(hashes, symbols, code, plain)
        mixing.count_after(hashes, symbols, code, totals)
    assert plain.max() > 2**16 and 2 * totals.counts.nbytes == plain.nbytes
    assert (np.concatenate(list(totals.slices(1000))) == plain.reshape(-1)).all()


def test_words_are_numbered_also_when_hashes_are_equal(monkeypatch):
    monkeypatch.setattr(language_model, "_hashed", lambda words: np.array([len(word.as_py()) for word in words], np.uint64))
    numbers = TokenNumbers.of(pa.array([b"cat", b"dog", b"\n", b"mouse"], pa.binary()))
    assert numbers.find(pa.array([b"dog", b"cat", b"owl", b"mouse", b"\n", b"ab"], pa.binary())).tolist() == [1, 0, -1, 3, 2, -1]


def test_only_a_to_z_are_lowered_without_a_function_call_per_word(spark, capsys):
    docs = spark.createDataFrame([("Ab AB É\tÉa İ  K", False), ("ab é", True), (None, False), ("", False)], "text string, held_out boolean")
    counts = language_model.token_counts(docs)
    assert {tuple(r) for r in counts.collect()} == {("ab", 3, 2), ("É", 1, 1), ("Éa", 1, 1), ("İ", 1, 1), ("k", 1, 1), ("é", 1, 0), ("\n", 4, 3)}
    counts.explain(True)
    assert "lambda" not in capsys.readouterr().out
