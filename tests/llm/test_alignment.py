"""Alignment of two vocabularies against one that walks through every text by itself."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from logweave.llm.alignment import PerfectHash, aligned_documents
from logweave.llm.tokens import byte_alphabet, tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def walked(texts):
    """Statistics of every text, from whole-text encodings."""
    a, b = tokenizers.Tokenizer.from_file(tokenizer_path(A)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(B))
    a.encode_special_tokens = True
    byte_of, found, documents = byte_alphabet(), [], Counter()
    for text in texts:
        if not text:
            found.append(None)
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelled = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]], [
            bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]
        ]
        if {b"".join(tokens) for tokens in spelled} != {(" " + text).encode()}:
            found.append(None)
            continue
        ends = [list(accumulate(map(len, tokens))) for tokens in spelled]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [defaultdict(list), defaultdict(list)]
        for own, tokens, stops in zip(groups, ids, ends, strict=True):
            for token, stop in zip(tokens, stops, strict=True):
                own[bisect_left(common, stop)].append(token)
        links = Counter((i, j) for g in groups[0] for i in groups[0][g] for j in groups[1][g])
        documents.update(links.keys())
        found.append((*map(len, ids), len(common), links, ";".join("|".join(",".join(map(str, own[g])) for own in groups) for g in range(len(common)))))
    best = Counter()
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [
        (*one[:3], sum(one[3].values()), sum(n for pair, n in one[3].items() if documents[pair] == best[pair[0]]), sum(n * documents[pair] for pair, n in one[3].items()), one[4])
        if one else (0, 0, 0, 0, 0, 0, "") for one in found
    ]


@pytest.mark.parametrize("block_pairs", [4_000_000, 300])
def test_alignment_equals_that_of_single_texts(spark, block_pairs):
    pick = random.Random(5)
    parts = [*"ab c  d\n\t'’s1é漢😀▁　 \x85\x1c.,", "<|endoftext|>", "<s>", "  ", "\r\n", " the", "don't", "▁▁", "\x00", "<0x0A>", " word\nword"]
    texts = [None, "", " ", "\n", *("".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(800))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = aligned_documents(docs, tokenizer_path(A), tokenizer_path(B), block_pairs).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in got] == walked(texts)


def test_missing_and_repeated_ids_stay_apart(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None), (1, "a")], "doc_id long, text string").selectExpr("*", "0 AS n_best")
    got = aligned_documents(docs, tokenizer_path(A), tokenizer_path(B)).collect()
    assert sorted((row.doc_id or 0, row.n_a, row.count_sum) for row in got) == [(0, 2, 5), (0, 2, 5), (1, 0, 0), (1, 1, 3)]
    assert aligned_documents(docs.limit(0), tokenizer_path(A), tokenizer_path(B)).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).choice(2**40, 50_000, replace=False).astype(np.uint64)
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(len(keys)))
