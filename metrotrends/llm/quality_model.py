"""Quality scores from random-indexing word vectors and a small neural network.

Every word type has a sparse random index vector; a word's own vector sums the
index vectors of the words around it. A document is the mean of its words'
vectors, which a two-layer network turns into a probability. Its temperature
is fitted on examples that the network has not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import annotate, labelled_texts, sigmoid

WORDS = 4096  # most frequent words that have a vector of their own
WIDTH = 128
NONZERO = 4
REACH = 2
HIDDEN = 32
UNKNOWN, REPEATED = 0, 1
# Small letters (and all beyond ASCII), capitals and digits each become one sign.
SIGNS = bytes(ord("a") if 97 <= c <= 122 or c > 127 else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else c
              for c in range(256))
RUNS = re.compile(rb"(.)\1+", re.DOTALL)


def shape(word: bytes) -> bytes:
    """How a word is spelled, each run of equal signs cut to one."""
    return b"\0" + RUNS.sub(rb"\1", word.translate(SIGNS))


class WordTypes(dict):
    """From a word to its type and a hash of the word; rare words share the type of their shape."""

    LIMIT = 300_000

    def __init__(self, types: dict[bytes, int]):
        self.types = types

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        kind = self.types.get(word)
        if kind is None:
            kind = self.types.get(shape(word[:64]), UNKNOWN)
        value = self[word] = (hash(word) & 0x3FFFFFFFFFFF) << 16 | kind
        return value

    def of(self, text: str) -> np.ndarray:
        """The types of a text's words; one that repeats the word before has a type of its own."""
        words = text.encode("utf-8", "replace").split()
        code = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        kinds = code & 0xFFFF
        kinds[1:][code[1:] == code[:-1]] = REPEATED
        return kinds


@dataclass
class QualityModel:
    types: dict[bytes, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pool(self, text: str, words: WordTypes) -> np.ndarray:
        kinds = words.of(text)
        counts = np.bincount(kinds, minlength=len(self.vectors))
        used = np.flatnonzero(counts)
        return counts[used] @ self.vectors[used] / max(1, len(kinds))

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(forward(self.layers, pooled)[1] / self.temperature)


def forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def word_vectors(texts: list[str], rng: np.random.Generator) -> tuple[dict[bytes, int], np.ndarray]:
    """Word types by frequency, every shape that occurs, and the sums of their neighbours' index vectors."""
    counts: dict[bytes, int] = {}
    for text in texts:
        for word in set(text.encode("utf-8", "replace").split()):
            counts[word] = counts.get(word, 0) + 1
    frequent = [w for w, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:WORDS] if n >= 5]
    shapes = sorted({shape(w[:64]) for w in counts})[:WORDS]
    types = {w: i + 2 for i, w in enumerate([*frequent, *shapes])}
    n = len(types) + 2
    place, sign = rng.integers(0, WIDTH, (n, NONZERO)), rng.choice([-1.0, 1.0], (n, NONZERO))
    vectors, words = np.zeros(n * WIDTH), WordTypes(types)
    for text in texts:
        kinds = words.of(text)
        for step in range(1, REACH + 1):
            left, right = kinds[:-step], kinds[step:]
            for a, b in ((left, right), (right, left)):
                np.add.at(vectors, (a[:, None] * WIDTH + place[b]).ravel(), sign[b].ravel())
    vectors = vectors.reshape(n, WIDTH)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    own = np.zeros((n, WIDTH))
    np.add.at(own, (np.arange(n)[:, None], place), sign / NONZERO ** 0.5)
    return types, (vectors + own).astype(np.float32)


def train(x: np.ndarray, y: np.ndarray, weights: np.ndarray, rng: np.random.Generator, rounds: int = 600) -> list[np.ndarray]:
    """Fit both layers by Adam on the weighted log loss."""
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for t in range(1, rounds + 1):
        hidden, out = forward(layers, x)
        error = weights * (sigmoid(out) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], np.array([error.sum()])]
        for p, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return layers


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, seed: int = 5) -> QualityModel:
    """Word vectors and network from labelled texts; every fifth text sets the temperature only.

    Without examples of both classes every text gets the one label there is (1 without any example).
    """
    rng = np.random.default_rng(seed)
    if len(set(labels)) < 2:
        only = 40.0 if not len(labels) or labels[0] == 1 else -40.0
        return QualityModel({}, np.zeros((2, 1), np.float32), [np.zeros((1, 1)), np.zeros(1), np.zeros(1), np.array([only])])
    types, vectors = word_vectors(texts, rng)
    model = QualityModel(types, vectors, [])
    words = WordTypes(types)
    x = np.array([model.pool(t, words) for t in texts])
    tune = np.arange(len(texts)) % 5 == 4
    model.layers = train(x[~tune], labels[~tune], weights[~tune], rng)
    out = forward(model.layers, x[tune])[1]
    grid = np.geomspace(0.5, 8, 40)
    loss = [np.sum(weights[tune] * np.logaddexp(0, np.where(labels[tune] == 1, -out, out) / t)) for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, per_class: int = 1500,
                  threshold: float = 0.3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``quality`` (score from 0 to 1, predicted 0 or 1).

    Word vectors and network are fitted on at most ``per_class`` labelled
    documents of each class; every text is scored whole. Null and empty texts
    pool to a zero vector and get its score. An empty table gives no rows.
    """
    model = fit(*labelled_texts(docs, labels, "quality", learn, per_class))
    words = WordTypes(model.types)

    def score(texts: list[str]) -> dict[str, np.ndarray]:
        return {"score": model.scores(np.array([model.pool(t, words) for t in texts]))}

    scored = annotate(docs, "quality", "score double", score, keep)
    name = scored.columns[-1]
    value = F.col(f"{name}.score")
    return scored.withColumn(name, F.struct(value.alias("score"), (value >= threshold).cast("int").alias("predicted")))
