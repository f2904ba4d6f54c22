"""Spelling variants: the words of a vocabulary that differ by one letter, by composing automata.

The vocabulary is an automaton that accepts its words.  Composed with a
transducer that makes one edit, and with the vocabulary again, it accepts the
pairs of words that are one edit apart.

Two such words share their first half or their last.  So the composition falls
into parts, one for each state that a first half leads to from the initial
state, and the same for words read backwards.  Each part has only the words that
go on from there, is minimised and composed by itself, and Spark deals the parts
to tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.stored import stored_table

#: Words are runs of Latin letters, here in Latin-1 bytes.
_WORD = re.compile(rb"[a-z\xc0-\xff]+")
#: Distinct words that a task counts before it hands them on.
KEPT_WORDS = 500_000


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word stands in all texts; only A-Z are made small letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                # Characters beyond Latin-1 become question marks, which no word holds.
                counts.update(_WORD.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) >= KEPT_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Automaton:
    """The smallest automaton that accepts some words of equal length.

    A state is a dictionary from letters to the numbers of the next states."""

    def __init__(self, words: Iterable[str]):
        self.states: list[dict[str, int]] = []
        known: dict[tuple, int] = {}
        before, path = "", [{}]
        for word in [*sorted(words), ""]:
            path += [{} for _ in range(len(word) + 1 - len(path))]
            # States beyond the place where the words part are complete; equal ones become one.
            for depth in range(len(before), len(commonprefix([before, word])), -1):
                complete = tuple(path[depth].items())
                if complete not in known:
                    known[complete] = len(self.states)
                    self.states.append(path[depth])
                path[depth - 1][before[depth - 1]] = known[complete]
                path[depth] = {}
            before = word
        self.start = path[0]


def edited_pairs(first: Automaton, second: Automaton) -> Iterator[tuple[str, str]]:
    """Words of ``first`` and ``second`` with one letter replaced, or deleted where the second's words are one letter shorter.

    Walks the composition of both with a transducer, whose states are: None,
    nothing edited yet; a letter, just deleted, which must not follow, so that of equal
    letters in a row only the last is deleted; or an empty string.  If both automata are the same,
    each pair is found once."""
    waiting = [(first.start, second.start, None, None)]
    while waiting:
        a, b, edit, path = waiting.pop()
        if edit is not None and not a and not b:
            letters = []
            while path:
                path, *both = path
                letters.append(both)
            yield tuple("".join(x[i] for x in reversed(letters)) for i in (0, 1))
        for letter, to in a.items():
            after = first.states[to]
            if letter in b and letter != edit:
                waiting.append((after, second.states[b[letter]], None if edit is None else "", (path, letter, letter)))
            if edit is None and first is second:
                waiting.extend((after, second.states[b[other]], "", (path, letter, other)) for other in b if letter < other)
            elif edit is None:
                waiting.append((after, b, letter, (path, letter, "")))


def _pairs_of_part(longest: int, words: dict[str, int]) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart, one of them ``longest`` letters long, among words with the same first half."""
    half = longest // 2
    shared = next(iter(words))[:half]
    long = [word[half:] for word in words if len(word) == longest]
    short = [word[half:] for word in words if len(word) < longest]
    if long:
        automaton = Automaton(long)
        for other in [automaton] * (len(long) > 1) + [Automaton(short)] * bool(short):
            for a, b in edited_pairs(automaton, other):
                yield shared + a, shared + b


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of distinct words in ``vocabulary`` (word, n) that are one edit apart, both ways round."""

    def part(longest: str, backwards: bool) -> Column:
        word = F.reverse("word") if backwards else F.col("word")
        return F.struct(F.expr(longest).alias("longest"), F.lit(backwards).alias("backwards"), F.left(word, F.floor(F.expr(longest) / 2).cast("int")).alias("shared"), word.alias("read"))

    lengths = ("length(word)", "length(word) + 1")
    parts = vocabulary.select(F.explode(F.array(*[part(n, way) for n in lengths for way in (False, True)])).alias("_part"), "n").select("_part.*", "n")
    key = ["longest", "backwards", "shared"]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found: list[tuple[str, str, int]] = []

        def batch_of_found() -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])

        for (longest, backwards, _), members in groupby(rows, itemgetter(0, 1, 2)):
            words = {word: n for *_, word, n in members}
            for a, b in _pairs_of_part(longest, words) if len(words) > 1 else ():
                n_a, n_b = words[a], words[b]
                if backwards:
                    a, b = a[::-1], b[::-1]
                    if a[: longest // 2] == b[: longest // 2]:  # also found forwards
                        continue
                found += (a, b, n_b), (b, a, n_a)
                if len(found) >= 10_000:
                    yield batch_of_found()
                    found.clear()
        yield batch_of_found()

    return parts.repartition(*key).sortWithinPartitions(*key).mapInArrow(compose, "word string, near string, near_n long")


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): for each word with a form, the last of the chain of forms.

    Each round doubles the steps taken.  Every form is several times as frequent as its word, so chains are short."""
    links = stored_table(spark, forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        further = links.join(links.select(F.col("word").alias("root"), F.col("root").alias("_next")), "root", "left")
        links = stored_table(spark, further.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if not links.where("_moved").head(1):
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(spark: SparkSession, documents: DataFrame, least_length: int = 6, least_n: int = 5, factor: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``least_length`` letters that the texts have ``least_n`` times.

    A word's form is the most frequent word one edit away (ties: the first in
    order), if that is ``factor`` times as frequent; a likely misspelling has one.
    The root is where the chain of forms ends.  Null and empty texts have no words, an empty table gives
    an empty result, repeated rows count each, and other columns are ignored."""
    vocabulary = stored_table(spark, word_counts(documents).where((F.length("word") >= least_length) & (F.col("n") >= least_n)))
    nearest = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("_best"))
    is_form = -F.col("_best.n") >= factor * F.col("n")
    forms = stored_table(
        spark,
        vocabulary.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("_best.near")).alias("form"), F.when(is_form, -F.col("_best.n")).alias("form_n")
        ),
    )
    return forms.join(_roots(spark, forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
