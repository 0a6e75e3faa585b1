"""Toxicity scores learned from confirmed examples and unlabelled text.

Only some toxic texts are ever confirmed, and no text is known to be clean.
Non-negative positive-unlabelled learning fits a linear classifier all the
same: the share of toxic texts (the class prior) tells how much of the
unlabelled loss comes from toxic ones, and that part is taken off; the
corrected loss of the clean texts may not fall below zero.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.per_text import Remembered, per_text

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)  # word beginnings that count as features besides the word


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its beginnings."""
    return (zlib.crc32(word.encode()),
            *(zlib.crc32(b"^" + word[:n].encode()) for n in BEGINNINGS if len(word) >= n))


def text_features(text: str) -> set[int]:
    return set().union(*map(word_features, set(WORD.findall(text.lower()))))


@dataclass
class ToxicityModel:
    weights: dict[int, float]
    bias: float

    def scorer(self) -> Callable[[str], float]:
        """A function that gives the probability that a text is toxic."""
        weights = self.weights
        evidence = Remembered(lambda token: [f for f in text_features(token) if f in weights],
                              most=400_000)

        def score(text: str) -> float:
            found = set().union(*map(evidence.__getitem__, set(text.lower().split())))
            margin = self.bias + sum(weights[f] for f in sorted(found))
            return 1 / (1 + math.exp(-min(max(margin, -30), 30)))
        return score


def informative(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                most: int) -> np.ndarray:
    """Features that occur mainly in toxic texts.

    A feature of toxic texts alone is 1 / prior times as frequent in the
    confirmed ones as in the unlabelled ones; half of that is asked for.
    """
    def frequency(rows):
        values, counts = np.unique(np.concatenate(rows), return_counts=True)
        return values, counts
    values, in_positive = frequency(positive)
    other, in_other = frequency(unlabelled)
    at = np.minimum(np.searchsorted(other, values), len(other) - 1)
    in_unlabelled = np.where(other[at] == values, in_other[at], 0)
    p, u = in_positive / len(positive), in_unlabelled / len(unlabelled)
    spread = np.sqrt(np.maximum(u, 1 / len(unlabelled)) / len(positive))
    gain = np.where((in_positive >= 3) & (p > max(2, 0.5 / prior) * u), (p - u) / spread, 0)
    best = np.argsort(-gain, kind="stable")[:most]
    return values[best[gain[best] > 4]]


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        most: int = 400, steps: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk of a linear classifier with the logistic loss.

    Rows are arrays of distinct feature hashes. Where the corrected loss of
    the clean texts turns negative, the step goes the other way on that part.
    """
    if not positive or not unlabelled:
        return ToxicityModel({}, -3.0)
    features = np.sort(informative(positive, unlabelled, prior, most))
    def matrix(rows):
        m = np.zeros((len(rows), len(features)))
        at = {f: i for i, f in enumerate(features.tolist())}
        for i, row in enumerate(rows):
            m[i, [at[f] for f in row.tolist() if f in at]] = 1
        return m
    p, u = matrix(positive), matrix(unlabelled)
    w = np.zeros(len(features) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    gradient = lambda x, slope: np.append(x.T @ slope, slope.sum()) / len(x)
    for step in range(1, steps + 1):
        zp, zu = p @ w[:-1] + w[-1], u @ w[:-1] + w[-1]
        clean_loss = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        g_clean = gradient(u, sigmoid(zu)) - prior * gradient(p, sigmoid(zp))
        g = -g_clean if clean_loss < 0 else prior * gradient(p, sigmoid(zp) - 1) + g_clean
        g[:-1] += penalty * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(features.tolist(), w[:-1].tolist())), float(w[-1]))


def learn(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> ToxicityModel:
    """Fit on about ``rows`` confirmed toxic documents and twice as many unlabelled ones.

    ``docs`` (doc_id, text) are the documents to learn from and ``labels``
    (doc_id, toxic) name some toxic ones; the class prior is the toxic share
    of the labels. The sample is drawn by a hash of the id, and its size
    bounds what reaches the process that trains.
    """
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    counts = known.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    total = docs.count()
    if not counts.n or not counts.toxic or not total:
        return ToxicityModel({}, -3.0)
    draw = lambda n, of: F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < min(1.0, n / of) * 1_000_003
    confirmed = known.filter((F.col("toxic") == 1) & draw(rows, counts.toxic)).select("doc_id").distinct()

    def start():
        return lambda text: (sorted(text_features((text or b"").decode("utf-8", "replace"))),)

    def features(some: DataFrame) -> list[np.ndarray]:
        column = per_text(some, "features array<bigint>", start, keep=()).toArrow()["features"]
        return [row.values.to_numpy() for row in column]

    # The confirmed ids are bounded by ``rows``.
    return fit(features(docs.join(F.broadcast(confirmed), "doc_id", "left_semi")),
               features(docs.filter(draw(2 * rows, total))), counts.toxic / counts.n)


@lru_cache(maxsize=1)
def scorer_of(shared) -> Callable[[str], float]:
    """The scorer of a broadcast model; a Python worker keeps it between tasks."""
    return shared.value.scorer()


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the toxicity ``score`` of every whole text.

    Null and empty texts get the score of a text without any evidence;
    repeated rows score alike; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = scorer_of(shared)
        return lambda text: (own((text or b"").decode("utf-8", "replace")),)

    return per_text(docs, "score double", start, keep=keep)
