"""Toxicity scores by weak supervision.

Many noisy voters (insult lexicons, lexicons mined from labelled rows, and
patterns) vote on documents. A generative label model estimates from the votes
alone how accurate each voter is and which voters repeat each other, and gives
every document a posterior label. A linear classifier over terms learns from
those posteriors and scores the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.labels import id_remainder, labelled_sample
from logweave.operators.stage import materialize

#: Common insults by theme; each theme is one voter.
INSULTS = {
    "wits": "idiot idiots moron morons stupid dumb dumbass imbecile fool retard brainless dimwit halfwit",
    "worth": "loser losers worthless pathetic scum trash garbage vermin filth useless lowlife",
    "ridicule": "clown disgusting ugly creep freak pig disgrace coward crybaby jerk",
    "vulgar": "asshole bastard bitch bullshit crap cunt dick fuck fucking shit whore slut wanker",
    "german": "arschloch dummkopf depp trottel vollidiot schlampe hurensohn wichser abschaum versager",
    "french": "connard connasse salaud salope imbécile abruti crétin débile ordure merde",
    "spanish": "estúpido estúpida imbécil idiota pendejo cabrón puta mierda basura inútil",
}
#: Patterns that also vote: an insult addressed to the reader, masked vulgar words, threats.
PATTERNS = {
    "address": r"\b(?:you|u)(?: are|'re| r)? (?:a |an |such a |so )?(?:idiot|moron|loser|clown|stupid|dumb|pathetic|worthless)\b",
    "masked": r"\b(?:f[*@#u]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[i1]d[i1][o0]t|m[o0]r[o0]n)\b",
    "threat": r"\b(?:kill yourself|go die|hope you die|shut up)\b",
}
_WORD = re.compile(r"\w+")
_LEXICONS = [frozenset(words.split()) for words in INSULTS.values()]
_PATTERNS = [re.compile(pattern) for pattern in PATTERNS.values()]
PREFIX_LENGTHS = (4, 5, 6, 7)


def word_terms(word: str) -> list[str]:
    """A word and its prefixes, written ``abcd*``, which catch inflected and compound insults."""
    return [word, *(word[:n] + "*" for n in PREFIX_LENGTHS if len(word) >= n)]


def terms_of(text: str | None) -> set[str]:
    """Terms of the distinct lower-case words of a text; ``abcd**`` if two of them begin alike."""
    counted = Counter(chain.from_iterable(map(word_terms, set(_WORD.findall((text or "").lower())))))
    return counted.keys() | {term + "*" for term, n in counted.items() if n > 1}


class TermLookup(dict):
    """Remembers which terms of a vocabulary each word has; starts anew when it holds ``most`` words."""

    def __init__(self, vocabulary: Iterable[str], most: int = 500_000) -> None:
        super().__init__()
        self.known = {term[:-1] if term.endswith("**") else term for term in vocabulary}
        self.most = most

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = tuple(term for term in word_terms(word) if term in self.known)
        return found


def mine_terms(docs: DataFrame, label: str, limit: int, least_gain: float = 24.0) -> list[str]:
    """Terms of ``docs.terms`` found mostly in documents of high ``label``, strongest first.

    A term's strength is the log-likelihood ratio of its documents' labels
    against the share of all documents, which also asks for enough documents.
    At most ``limit`` terms are returned, so the list is small.
    """
    share = docs.agg(F.avg(label)).first()[0]
    if not share or share >= 1:
        return []
    counted = docs.select(F.explode("terms").alias("term"), label).groupBy("term").agg(F.sum(label).alias("hits"), F.count(label).alias("n"))
    rate = F.col("hits") / F.col("n")
    gain = 2 * (
        F.col("hits") * F.log(rate / share)
        + F.when(rate < 1, (F.col("n") - F.col("hits")) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    )
    strong = counted.where("hits >= 2").where(rate > 0.6).where(gain >= least_gain)
    return [row.term for row in strong.orderBy(gain.desc(), "term").limit(limit).collect()]


def votes_of(text: str | None, terms: set[str], mined: list[frozenset[str]]) -> list[int]:
    """One vote (1: looks toxic) per lexicon, mined lexicon and pattern."""
    lower = (text or "").lower()
    return [
        *(int(not lexicon.isdisjoint(terms)) for lexicon in (*_LEXICONS, *mined)),
        *(int(bool(pattern.search(lower))) for pattern in _PATTERNS),
    ]


@dataclass(frozen=True)
class LabelModel:
    """Per voter: how often it fires on toxic and on clean documents, and its weight among voters that repeat it."""

    prior: float
    fires: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each row of votes belongs to a toxic document."""
        toxic, clean = self.fires
        evidence = np.where(votes == 1, np.log(toxic / clean), np.log((1 - toxic) / (1 - clean)))
        return 1 / (1 + np.exp(-np.clip(np.log(self.prior / (1 - self.prior)) + evidence @ self.weight, -30, 30)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> LabelModel:
    """Estimate voters' accuracies and correlations from distinct vote patterns and their counts.

    Expectation maximisation needs no labels. What two voters share beyond the
    hidden label (their correlation within both classes) lowers their weights,
    so that five copies of one lexicon count as one.
    """
    total = counts.sum()
    share = votes.any(axis=1) @ counts / total
    fires = np.clip((votes.T @ counts) / total, 1e-4, 0.5)
    model = LabelModel(float(np.clip(share, 0.01, 0.5)), np.stack([np.clip(fires * 5 + 0.2, 0, 0.9), fires * 0.1]), np.ones(votes.shape[1]))
    for _ in range(rounds):
        toxic = model.posterior(votes) * counts
        clean = counts - toxic
        rates = np.stack([(votes.T @ side + s) / (side.sum() + 1) for side, s in ((toxic, 0.3), (clean, 0.001))])
        rates = np.clip(rates, 1e-5, 1 - 1e-5)
        rates[0] = np.maximum(rates[0], rates[1])  # a voter never speaks for clean documents
        shared = np.zeros((votes.shape[1],) * 2)
        for side, rate in ((toxic, rates[0]), (clean, rates[1])):
            gaps = votes - rate
            spread = np.sqrt(rate * (1 - rate))
            shared += (gaps.T * side) @ gaps / np.outer(spread, spread) / total
        np.fill_diagonal(shared, 0)
        model = LabelModel(float(np.clip(toxic.sum() / total, 0.005, 0.6)), rates, 1 / (1 + np.clip(shared, 0, 1).sum(axis=1)))
    return model


@dataclass(frozen=True)
class ToxicityModel:
    """The linear classifier: a weight per term and a constant."""

    weights: dict[str, float]
    constant: float

    def scores(self, texts: Iterable[str | None], lookup: TermLookup) -> list[float]:
        """Probability that each text is toxic; ``lookup`` is one over the terms with weights."""
        out = []
        for text in texts:
            words = set(_WORD.findall((text or "").lower()))
            hits = Counter(chain.from_iterable(map(lookup.__getitem__, words)))
            total = self.constant
            for term, n in hits.items():
                total += self.weights.get(term, 0.0) + (self.weights.get(term + "*", 0.0) if n > 1 else 0.0)
            out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
        return out


#: Used when there is nothing to learn from: any listed insult makes a text toxic.
LEXICON_ONLY = ToxicityModel({word: 5.0 for lexicon in _LEXICONS for word in lexicon}, -3.0)


def fit_linear(features: np.ndarray, targets: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (targets - p) - ridge * weights)
        weights += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_toxicity(sample: DataFrame, max_terms: int = 400) -> ToxicityModel:
    """Learn from (text, label) rows: mine lexicons, fit the label model on votes, fit the classifier on posteriors.

    ``sample`` must be bounded. Half of its rows give the mined lexicons, one
    per kind of term; at most ``max_terms`` terms become features.
    """
    terms = F.pandas_udf(lambda texts: pd.Series([sorted(terms_of(t)) for t in texts]), "array<string>")
    rows = materialize(sample.select("text", "label", terms("text").alias("terms")))
    found = mine_terms(rows.where(F.pmod(F.xxhash64("text"), F.lit(2)) == 0), "label", max_terms)
    if not found:
        found = mine_terms(rows, "label", max_terms)
    kinds = [t.count("*") * (1 + len(t)) for t in found]
    mined = [frozenset(t for t, own in zip(found, kinds, strict=True) if own == kind) for kind in sorted(set(kinds))]

    @F.pandas_udf("array<int>")
    def votes(texts: pd.Series, terms: pd.Series, labels: pd.Series) -> pd.Series:
        # The annotator who gave the label is one more voter, who may err.
        return pd.Series([[*votes_of(text, set(own), mined), int(label)] for text, own, label in zip(texts, terms, labels, strict=True)])

    voted = materialize(rows.select("terms", votes("text", "terms", "label").alias("votes")))
    patterns = voted.groupBy("votes").count().collect()  # a few hundred of a bounded sample
    if not patterns:
        return LEXICON_ONLY
    seen = np.array([p.votes for p in patterns], dtype=float)
    model = fit_label_model(seen, np.array([p["count"] for p in patterns], dtype=float))
    posterior = {tuple(p.votes): float(v) for p, v in zip(patterns, model.posterior(seen), strict=True)}
    believed = voted.select("terms", F.udf(lambda v: posterior[tuple(v)], "double")("votes").alias("belief"))
    chosen = mine_terms(believed, "belief", max_terms)
    if not chosen:
        return LEXICON_ONLY
    listed = F.array_intersect("terms", F.array(*map(F.lit, chosen)))
    hits = believed.groupBy(listed.alias("terms")).agg(F.sum("belief").alias("belief"), F.count("*").alias("n")).collect()
    place = {term: i for i, term in enumerate(chosen)}
    features, targets = [], []
    for row in hits:
        vector = np.zeros(len(chosen), dtype=np.float32)
        vector[[place[t] for t in row.terms]] = 1
        features += [vector] * row.n
        targets += [row.belief / row.n] * row.n
    weights = fit_linear(np.array(features), np.array(targets))
    return ToxicityModel(dict(zip(chosen, map(float, weights), strict=False)), float(weights[-1]))


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Column with the probability that a text is toxic; a null or empty text has no terms."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lookup = TermLookup(model.weights)
        for texts in batches:
            yield pd.Series(model.scores(texts, lookup), dtype="float64")

    return scored(text)


def corpus_toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None, max_rows: int = 20_000) -> ToxicityModel:
    """The classifier for the corpus in ``folder``, fitted on at most ``max_rows`` labelled documents.

    Documents whose id's CRC-32 leaves 1 when divided by 3 are held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit_toxicity(labelled_sample(docs, labels, "toxic", id_remainder("doc_id", 3) != 1, max_rows))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score; ``predicted`` is 1 from a score of 0.7 on."""
    model = corpus_toxicity_model(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
