"""Word-piece token counts by a linear longest-match automaton.

The vocabulary is a trie whose nodes have failure links: where no longer match
is possible, the link leads to the node for what remains after the longest
tokens are taken off, and the node knows how many those are. A word's token
count therefore takes one pass over its characters, and no piece is built.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks the start of a word in the vocabulary.
START = "▁"


class LongestMatch(dict):
    """Token counts of words; as a dictionary it remembers up to ``most`` words.

    A word that the vocabulary can't spell counts as one unknown token.
    """

    def __init__(self, vocabulary: Iterable[str], most: int = 500_000) -> None:
        super().__init__()
        self.most = most
        self.children: list[dict[str, int]] = [{}]
        ends = {0}
        for token in vocabulary:
            node = 0
            for letter in token:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            ends.add(node)
        self.link: list[int] = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        waiting = [0]
        for node in waiting:  # parents come before their children
            for letter, child in self.children[node].items():
                waiting.append(child)
                if child in ends:
                    self.link[child], self.popped[child] = 0, 1
                    continue
                count, at = self.popped[node], self.link[node]
                while at >= 0 and letter not in self.children[at]:
                    count, at = count + self.popped[at], self.link[at]
                if at >= 0:
                    self.link[child], self.popped[child] = self.children[at][letter], count

    def count(self, word: str) -> int:
        """Tokens that greedy longest-match-first takes for a word."""
        children, link, popped = self.children, self.link, self.popped
        node = total = 0
        for letter in START + word:
            while letter not in children[node]:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = children[node][letter]
        while node > 0:
            total += popped[node]
            node = link[node]
        return total if node == 0 else 1

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        total = self[word] = self.count(word)
        return total


@lru_cache(maxsize=2)
def longest_match(path: str) -> LongestMatch:
    """One automaton per worker process and vocabulary, without control and byte tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return LongestMatch(model.id_to_piece(plain))


def token_count(text: str | Column, vocabulary: str) -> Column:
    """Column with the word-piece tokens of a whole text; 0 for a null text or one without words."""

    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = longest_match(vocabulary)
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, (t or "").split())) for t in texts], dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Word-piece tokens of every document, under the 32,000-piece vocabulary by default."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", token_count("text", vocabulary).alias("n_tokens"))
