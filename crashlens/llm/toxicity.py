"""Toxicity of texts by a weighted lexicon, found with an Aho-Corasick automaton.

Texts are folded first: letters of other scripts that look alike, full-width
forms and digits that stand for letters become plain small letters.  Accents of
the Latin script stay, as they tell words of many languages apart.
The lexicon holds the words that stand in toxic documents far more often than
in others, each weighted by how much more often.  One automaton finds all of
them in a single pass, together with the exceptions: phrases around a word of
the lexicon that harmless documents use.  A word within an exception doesn't
count.  The weight found is set against the text's length, as a long text has
more words that match by chance.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.quality_model import held_out

#: Labelled documents that the lexicon is learnt from at most.
TRAINING_ROWS = 10_000
#: Twice the log-likelihood ratio from which a word's preference for toxic documents is no chance among very many words.
LEAST_EVIDENCE = 12.0
#: Harmless documents that must use a phrase to make it an exception.
LEAST_EXCEPTIONS = 3

#: Letters of other scripts, and signs, that are read as a Latin letter.
LOOKALIKES = dict(zip("аекморстухіјѕԁԛԝαεικνορτυχω", "aekmopctyxijsdqwaeikvoptuxw", strict=True))
#: Digits and signs written for a letter.  I, l, 1, ! and | can't be told apart, so all are read as i.
SUBSTITUTES = dict(zip("013456789@$!|l", "oieasgtbgasiii", strict=True))
#: Signs at the end of a word stand for themselves, and so do bars and exclamation marks before one.
_SIGNS = re.compile(r"[@$!|]+(?!\w)|(?<!\w)[!|]+")


class _Folding(dict):
    """For str.translate: each character as a small letter, or a space if it is none."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        plain = "" if unicodedata.combining(character) else unicodedata.normalize("NFKC", character)[0].lower()[:1]
        plain = LOOKALIKES.get(plain, plain)
        plain = SUBSTITUTES.get(plain, plain)
        self[code] = plain if not plain or plain.isalpha() else " "
        return self[code]


_folding = _Folding()


def folded(text: str | None) -> str:
    """The words of ``text`` as they are compared, with one space around each."""
    return f" {' '.join(_SIGNS.sub(' ', text or '').translate(_folding).split())} "


class Lexicon(NamedTuple):
    #: Each folded word's weight.
    words: dict[str, float]
    #: Folded phrases in which a word of the lexicon is harmless.
    exceptions: list[str]
    #: Parts of the found weight's logarithm, of the length's, and a constant in the score's log-odds.
    scale: tuple[float, float, float]


def automaton(words: dict[str, float], exceptions: Iterable[str]) -> ahocorasick.Automaton:
    """Finds words and exceptions; each value has the length found, the weight, and where an exception's words begin."""
    found = ahocorasick.Automaton()
    for word, weight in words.items():
        found.add_word(f" {word} ", (len(word) + 2, weight, ()))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0, tuple(i for i, x in enumerate(f" {phrase}") if x == " ")))
    found.make_automaton()
    return found


def found_weight(text: str, finder: ahocorasick.Automaton) -> float:
    """The weights of all words of the lexicon in a folded text, but for those within exceptions."""
    if not len(finder):
        return 0.0
    words, excepted = {}, set()
    for end, (length, weight, starts) in finder.iter(text):
        start = end - length + 1
        if starts:
            excepted.update(start + i for i in starts)
        else:
            words[start] = weight
    return math.fsum(weight for start, weight in words.items() if start not in excepted)


def _features(text: str, finder: ahocorasick.Automaton) -> tuple[float, float, float]:
    return math.log1p(found_weight(text, finder)), math.log(text.count(" ") + 1), 1.0


def _weights(texts: list[str], labels: list[int]) -> dict[str, float]:
    """Words that prefer toxic texts, with the logarithm of how many times likelier they are there."""
    toxic, harmless = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        (toxic if label else harmless).update(set(text.split()))
    n_toxic, n_harmless = sum(labels), len(labels) - sum(labels)
    weights = {}
    for word, n in toxic.items():
        others = harmless[word]
        expected = (n + others) * n_toxic / len(labels)
        evidence = n * math.log(n / expected) + (others * math.log(others / (n + others - expected)) if others else 0.0)
        if n > expected and 2 * evidence >= LEAST_EVIDENCE:
            weights[word] = math.log((n + 0.5) / (n_toxic + 1) / ((others + 0.5) / (n_harmless + 1)))
    return weights


def _exceptions(texts: list[str], labels: list[int], weights: dict[str, float]) -> list[str]:
    """Pairs of neighbouring words, one of them in the lexicon, that several harmless texts have and no toxic one."""
    toxic, harmless = set(), Counter()
    for text, label in zip(texts, labels, strict=True):
        words = text.split()
        pairs = {f"{a} {b}" for a, b in zip(words, words[1:], strict=False) if a in weights or b in weights}
        (toxic if label else harmless).update(pairs)
    return sorted(pair for pair, n in harmless.items() if n >= LEAST_EXCEPTIONS and pair not in toxic)


def _logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps it finite."""
    fitted = np.zeros(features.shape[1])
    penalty = np.diag([0.1] * (features.shape[1] - 1) + [1e-6])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ fitted, -30, 30)))
        slope = features.T @ (labels - chance) - penalty @ fitted
        step = np.linalg.solve((features * (chance * (1 - chance))[:, None]).T @ features + penalty, slope)
        fitted += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return fitted


def learn(texts: list[str | None], labels: list[int]) -> Lexicon:
    """The lexicon, exceptions and scale from texts whose label is 1 if toxic.

    The scale is fitted on one half of the texts with the lexicon of the other, and
    the other way round: a word's weight is too good on the texts that it was learnt from.
    With texts of one label only, there is no lexicon, and all scores say how common the label is."""
    plain = [folded(text) for text in texts]
    if len(set(labels)) < 2:
        return Lexicon({}, [], (0.0, 0.0, math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))))
    features = np.empty((len(plain), 3))
    for half in (0, 1):
        known = [i for i in range(len(plain)) if i % 2 == half]
        words = _weights([plain[i] for i in known], [labels[i] for i in known])
        finder = automaton(words, _exceptions([plain[i] for i in known], [labels[i] for i in known], words))
        for i in range(1 - half, len(plain), 2):
            features[i] = _features(plain[i], finder)
    words = _weights(plain, labels)
    return Lexicon(words, _exceptions(plain, labels, words), tuple(_logistic(features, np.array(labels, float)).tolist()))


def score_text(text: str | None, finder: ahocorasick.Automaton, scale: tuple[float, float, float]) -> float:
    """How likely a whole text is toxic, from 0 to 1."""
    odds = sum(a * b for a, b in zip(scale, _features(folded(text), finder), strict=True))
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> Lexicon:
    """Learns from labelled documents that are not held out, ``rows`` at most, chosen by a hash of doc_id.

    Rows without a text, a doc_id or a label of 0 or 1 teach nothing and are left out."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "_label").limit(rows)
    some = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull())
    taught = some.orderBy(F.xxhash64("doc_id"), "text", "_label").limit(rows).select("text", "_label").collect()
    return learn([row["text"] for row in taught], [row["_label"] for row in taught])


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """The likelihood, from 0 to 1, that a whole text is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = automaton(lexicon.words, lexicon.exceptions)
        for texts in batches:
            yield pa.array([score_text(text.as_py(), finder, lexicon.scale) for text in texts], pa.float64())

    return score(text)


def toxic_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``; predicted is 1 from ``threshold`` on.

    Only texts are looked at, so rows that repeat get the same score.  Null and
    empty texts get the score of a text without any word of the lexicon.  An
    empty table gives an empty result, and other columns are ignored."""
    lexicon = fit(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
