"""A text classifier over hashed subword vectors, trained with numpy.

Every word counts as itself and as its character triples; a word that
repeats the one before it counts once more, in a feature of its own.  Each
feature is hashed to a learned vector, a document is the average of its
features' vectors, and a softmax layer turns that into class shares.  For
scoring, vectors and output layer are multiplied out to one number for each
bucket, so a document's score is an average of numbers kept by word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of hashed features; 0 is for words that repeat the one before.
BUCKETS, DIMENSIONS = 1 << 16, 8
#: Labelled documents that training reads at most.  More change little, and these fit on one machine.
TRAINING_ROWS = 4_000
#: Words whose numbers a worker keeps, and the longest word worth keeping.
KEPT_WORDS, KEPT_LENGTH = 500_000, 64


@lru_cache(maxsize=100_000)
def word_features(word: str) -> list[int]:
    """Buckets of the word and of its character triples."""
    closed = f"<{word}>"
    parts = [closed, *(closed[i : i + 3] for i in range(len(closed) - 2))]
    return [zlib.crc32(part.encode()) % (BUCKETS - 1) + 1 for part in parts]


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text and each one's share of all features."""
    words, counts = (text or "").split(), Counter()
    for word, n in Counter(words).items():
        for bucket in word_features(word):
            counts[bucket] += n
    if repeated := sum(map(eq, words, words[1:])):
        counts[0] = repeated
    shares = np.fromiter(counts.values(), np.float64, len(counts))
    return np.fromiter(counts, np.int64, len(counts)), shares / max(1.0, shares.sum())


def train(texts: list[str | None], labels: list[int], epochs: int = 8, rate: float = 40.0, batch: int = 32) -> tuple[np.ndarray, float]:
    """Fits the vectors and the softmax layer; gives each bucket's part in the score, and the score's constant.

    With fewer than two classes, the constant alone says how likely label 1 is."""
    positive = (sum(labels) + 0.5) / (len(labels) + 1.0)
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS), float(np.log(positive / (1 - positive)))
    random = np.random.default_rng(7)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, constant = np.zeros((DIMENSIONS, 2)), np.log([1 - positive, positive])
    features, wanted = [text_features(text) for text in texts], np.eye(2)[labels]
    steps, step = epochs * -(-len(texts) // batch), 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for chosen in np.split(order, range(batch, len(order), batch)):
            now = rate * (1 - step / steps)
            step += 1
            buckets = np.concatenate([features[i][0] for i in chosen])
            shares = np.concatenate([features[i][1] for i in chosen])
            rows = np.repeat(np.arange(len(chosen)), [len(features[i][0]) for i in chosen])
            weighted = vectors[buckets] * shares[:, None]
            documents = np.stack([np.bincount(rows, weighted[:, d], len(chosen)) for d in range(DIMENSIONS)], axis=1)
            scores = documents @ output + constant
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (scores / scores.sum(axis=1, keepdims=True) - wanted[chosen]) / len(chosen)
            back = error @ output.T
            output -= now * documents.T @ error
            constant -= 0.1 * now / rate * error.sum(axis=0)
            used, place = np.unique(buckets, return_inverse=True)
            for d in range(DIMENSIONS):
                vectors[used, d] -= now * np.bincount(place, shares * back[rows, d])
    return vectors @ (output[:, 1] - output[:, 0]), float(constant[1] - constant[0])


class _WordParts(dict):
    """For each word, the sum of its features' parts in the score, and their number."""

    def __init__(self, parts: np.ndarray):
        self.parts = parts.tolist()

    def __missing__(self, word: str) -> complex:
        buckets = word_features(word)
        both = complex(sum(map(self.parts.__getitem__, buckets)), len(buckets))
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = both
        return both


_kept: dict[int, _WordParts] = {}


def score_text(text: str | None, words: _WordParts, constant: float) -> float:
    """The likelihood of label 1.  An empty text has no features, so the constant decides."""
    found = (text or "").split()
    both = sum(map(words.__getitem__, found), 0j)
    repeated = sum(map(eq, found, found[1:]))
    mean = (both.real + repeated * words.parts[0]) / max(1.0, both.imag + repeated)
    return float(1 / (1 + np.exp(-(mean + constant))))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Trains on labelled documents that are not held out, ``rows`` at most, chosen by a hash of doc_id.

    Rows without a text, a doc_id or a label of 0 or 1 teach nothing and are left out."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "_label").limit(rows)
    some = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull())
    taught = some.orderBy(F.xxhash64("doc_id"), "text").limit(rows).select("text", "_label").collect()
    return train([row["text"] for row in taught], [row["_label"] for row in taught])


def held_out(doc_id: Column) -> Column:
    """Whether the row is kept from training, to measure accuracy: a fourth of all documents, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The likelihood, from 0 to 1, that a whole text has label 1."""
    parts, constant = model[0].astype(np.float32), model[1]
    key = zlib.crc32(parts.tobytes())

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _kept:
            _kept.clear()
            _kept[key] = _WordParts(parts)
        for texts in batches:
            yield pa.array([score_text(text.as_py(), _kept[key], constant) for text in texts], pa.float64())

    return score(text)


def scored_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``; predicted is 1 from ``threshold`` on.

    Only texts are looked at.  Null and empty texts get the score of a text
    without features; without labels all scores are one half."""
    model = fit(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
