"""Quality scores from document statistics.

A kernel ridge classifier at corpus scale: each document becomes a short vector
of statistics (character classes, word lengths, repetition), random Fourier
features approximate a Gaussian kernel over them, every partition adds its part
of the normal equations, and isotonic regression turns the ridge scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.labels import id_remainder, labelled_sample
from logweave.operators.stage import materialize

#: Byte classes whose shares describe a text: lower case, upper case, digits,
#: blanks, line ends, sentence marks, other ASCII signs, bytes of non-ASCII letters.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r\x0b\x0c",
    b".,;:'\"()-?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_CLASS_OF_BYTE = np.full(256, len(BYTE_CLASSES), dtype=np.intp)
for _number, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_members)] = _number
N_STATISTICS = len(BYTE_CLASSES) + 1 + 9


def document_statistics(text: str | None) -> np.ndarray:
    """The statistics of one text; a null or empty text gives zeros.

    Shares of the byte classes, then log lengths in bytes, words and lines,
    mean word length, share of distinct words, share of repeated lines, share
    of words that end in a sign, share of the most frequent word, and share of
    one-letter words. The whole text is read.
    """
    out = np.zeros(N_STATISTICS)
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    shares = np.bincount(_CLASS_OF_BYTE, weights=counts, minlength=len(BYTE_CLASSES) + 1)
    out[: len(shares)] = shares / len(data)
    lines = [line for line in data.split(b"\n") if line]
    distinct = len(set(words))
    ends = np.bincount(np.frombuffer(b"".join([w[-1:] for w in words]), dtype=np.uint8), minlength=256)
    signs = sum(int(ends[b]) for b in BYTE_CLASSES[6])
    singles = sum(1 for w in words if len(w) == 1)
    longest = max(len(w) for w in words)
    out[len(shares) :] = (
        np.log1p(len(data)),
        np.log1p(len(words)),
        np.log1p(len(lines)),
        (len(data) - len(words)) / len(words),
        distinct / len(words) ** 0.8,
        1 - len(set(lines)) / max(1, len(lines)),
        signs / len(words),
        np.log1p(longest),
        singles / len(words),
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Everything a task needs to score texts; a few hundred kilobytes at most."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant column."""
        waves = np.cos(np.clip((statistics - self.mean) / self.scale, -8, 8) @ self.frequencies + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(waves), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1, between 0 and 1."""
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.levels)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of labels on scores by pooling adjacent violators.

    Returns the pools' mean scores and levels, to interpolate between. All levels
    are drawn towards the mean label by the same small share, so that they never
    fall and no score is exactly 0 or 1.
    """
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []
    for score, label in zip(scores[order], labels[order], strict=True):
        pools.append([label, 1.0, score])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, count, position = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2] + position]
    prior = float(labels.mean())
    return (
        np.array([position / count for _, count, position in pools]),
        np.array([(total / count * len(labels) + prior) / (len(labels) + 1) for total, count, _ in pools]),
    )


def fit_quality(sample: DataFrame, features: int = 256, ridge: float = 1e-3, width: float = 0.12, seed: int = 7) -> QualityModel | None:
    """Fit the classifier on (text, label) rows; ``None`` when there are none.

    ``features`` random frequencies, drawn with ``seed`` for a Gaussian kernel
    of inverse ``width``. Three quarters of the rows give the normal equations,
    summed per partition; the rest calibrate.
    """
    statistics = F.pandas_udf(lambda texts: pd.Series([document_statistics(t).tolist() for t in texts]), "array<double>")
    rows = materialize(
        sample.select(statistics("text").alias("x"), "label", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates"))
    )
    moments = rows.select([F.col("x")[i].alias(f"x{i}") for i in range(N_STATISTICS)]).agg(
        *[f(f"x{i}") for i in range(N_STATISTICS) for f in (F.avg, F.stddev_pop)]
    ).first()
    if moments[0] is None:
        return None
    rng = np.random.default_rng(seed)
    draft = QualityModel(
        np.array(moments[0::2]),
        np.maximum(np.array(moments[1::2]), 1e-6),
        rng.normal(scale=np.sqrt(2 * width), size=(N_STATISTICS, features)),
        rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1),
        np.zeros(1),
        np.zeros(1),
    )

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, moment = np.zeros((features + 1, features + 1)), np.zeros(features + 1)
        for batch in batches:
            if len(batch):
                z = draft.features(np.stack(batch["x"].to_numpy()))
                gram += z.T @ z
                moment += z.T @ batch["label"].to_numpy()
        yield pd.DataFrame({"gram": [gram.tobytes()], "moment": [moment.tobytes()]})

    # The sample is bounded, so a few partitions hold it and the driver adds a few matrices.
    sums = rows.where("not calibrates").coalesce(8).mapInPandas(partial_sums, "gram binary, moment binary").collect()
    gram = sum(np.frombuffer(s.gram).reshape(features + 1, features + 1) for s in sums)
    moment = sum(np.frombuffer(s.moment) for s in sums)
    weights = np.linalg.solve(gram + ridge * max(1.0, gram[-1, -1]) * np.eye(features + 1) / features, moment)
    fitted = QualityModel(draft.mean, draft.scale, draft.frequencies, draft.phases, weights, draft.steps, draft.levels)
    held = rows.where("calibrates").select("x", "label").toPandas()
    if held.empty:
        held = rows.select("x", "label").toPandas()
    raw = fitted.features(np.stack(held["x"].to_numpy())) @ weights
    steps, levels = isotonic(raw, held["label"].to_numpy())
    return QualityModel(draft.mean, draft.scale, draft.frequencies, draft.phases, weights, steps, levels)


def quality_score(text: str | Column, model: QualityModel | None) -> Column:
    """Column with the probability that a text is good, between 0 and 1.

    Null and empty texts are scored as texts without words. Without a model (no
    labelled rows) every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [document_statistics(t) for t in texts]
            yield pd.Series(model.score(np.stack(rows)) if rows else [], dtype="float64")

    return scored(text)


def corpus_quality_model(spark: SparkSession, folder: str, docs: DataFrame | None = None, max_rows: int = 20_000) -> QualityModel | None:
    """The classifier for the corpus in ``folder``, fitted on at most ``max_rows`` labelled documents.

    Documents whose id's CRC-32 is divisible by 5 are held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit_quality(labelled_sample(docs, labels, "quality", id_remainder("doc_id", 5) != 0, max_rows))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score; ``predicted`` is 1 from a score of 0.3 on."""
    model = corpus_quality_model(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
