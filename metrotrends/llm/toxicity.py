"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram that a text contains counts once, scaled by its naive Bayes
log-count ratio: how much more often toxic texts contain it than others. A
logistic regression over the scaled features turns them into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import annotate, labelled_texts, sigmoid

SIZES = (3, 4, 5)
FEATURES = 1024
SIEVE_BITS = 20
SCHEMA = "score double"


def ngrams(text: str) -> np.ndarray:
    """A 32-bit hash of every n-gram of the lower-case text, repeats included."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    found, h = [], chars
    for n in range(2, max(SIZES) + 1):
        if len(h) < 2:
            break
        h = h[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n in SIZES:
            found.append((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass
class NgramModel:
    """Sorted hashes of the chosen n-grams with their weights."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[self.grams >> np.uint32(32 - SIEVE_BITS)] = True

    def present(self, text: str) -> np.ndarray:
        """Which of the model's n-grams the text contains, as positions in ``grams``."""
        h = ngrams(text)
        h = h[self.sieve[h >> np.uint32(32 - SIEVE_BITS)]]
        at = np.searchsorted(self.grams, h)
        return np.unique(at[self.grams[np.minimum(at, len(self.grams) - 1)] == h]) if len(self.grams) else at[:0]

    def score(self, text: str) -> float:
        return float(sigmoid(self.bias + self.weights[self.present(text)].sum()))


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, l2: float = 0.3) -> NgramModel:
    """Choose the n-grams that tell the classes apart best and fit their weights.

    Without examples of both classes the model gives every text the share of
    label 1 (0 without any example).
    """
    toxic = labels == 1
    n1, n0 = toxic.sum(), (~toxic).sum()
    if not n1 or not n0:
        return NgramModel(np.empty(0, np.uint32), np.empty(0), 40.0 if n1 else -40.0)
    sets = [np.unique(ngrams(t)) for t in texts]
    all1, count1 = np.unique(np.concatenate([s for s, t in zip(sets, toxic) if t]), return_counts=True)
    grams, count = np.unique(np.concatenate(sets), return_counts=True)
    p = np.zeros(len(grams))
    p[np.searchsorted(grams, all1)] = count1
    ratio = np.log((p + 1) / (n1 + 2)) - np.log((count - p + 1) / (n0 + 2))
    share = count / len(texts)
    z = np.abs(p / n1 - (count - p) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-9)
    best = np.sort(np.argsort(-np.where(count >= 3, z, 0), kind="stable")[:FEATURES])
    model = NgramModel(grams[best], np.zeros(len(best)), 0.0)
    x = np.ones((len(texts), len(best) + 1), np.float32)
    for i, t in enumerate(texts):
        row = np.zeros(len(best), bool)
        row[model.present(t)] = True
        x[i, :-1] = row * ratio[best]
    w, penalty = np.zeros(x.shape[1]), np.r_[np.full(len(best), l2), 1e-3]
    for _ in range(12):
        prob = sigmoid(x @ w)
        slope = x.T @ (weights * (prob - labels)) + penalty * w
        curve = (x * (weights * prob * (1 - prob) + 1e-6)[:, None].astype(np.float32)).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return NgramModel(grams[best], w[:-1] * ratio[best], float(w[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, per_class: int = 1500,
                   threshold: float = 0.3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``toxicity`` (score from 0 to 1, predicted 0 or 1).

    The model is fitted on at most ``per_class`` labelled documents of each
    class; every text is scored whole. Null and empty texts get the score of a
    text without any known n-gram. An empty table gives no rows.
    """
    model = fit(*labelled_texts(docs, labels, "toxic", learn, per_class))
    scored = annotate(docs, "toxicity", SCHEMA, lambda texts: {"score": [model.score(t) for t in texts]}, keep)
    name = scored.columns[-1]
    score = F.col(f"{name}.score")
    return scored.withColumn(name, F.struct(score.alias("score"), (score >= threshold).cast("int").alias("predicted")))
