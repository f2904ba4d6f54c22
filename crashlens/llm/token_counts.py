"""Token counts of whole texts, by merging byte pairs from a heap.

A word starts as a linked list of symbols.  The pair that the vocabulary
merges first is popped from a heap and joined until none is left; the count
is the number of symbols less the merges, so no token is ever looked up.
Counts of short pieces are kept in a bounded table in each Python worker.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.word_vocabulary import WordVocabulary, load_vocabulary

#: Pieces whose counts a worker keeps, and the longest piece worth keeping.
KEPT_PIECES, KEPT_LENGTH = 400_000, 64


def tokens_in_word(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Tokens of one word, whose last character closes its last symbol."""
    symbols = [*word[:-2], word[-2:]]
    count = len(symbols)
    after = list(range(1, count + 1))
    before = list(range(-1, count - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= count or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = ""
        merges += 1
        k = after[i] = after[j]
        after[j] = count
        if k < count:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i))
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h))
    return count - merges


class _PieceCounts(dict):
    """Token counts by piece; unknown pieces are counted as they are asked for."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> int:
        count = sum(tokens_in_word(word, self.vocabulary.ranks) for word in self.vocabulary.words(piece))
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = count
        return count


_counts: dict[str, _PieceCounts] = {}


def _piece_counts(path: str) -> _PieceCounts:
    if path not in _counts:
        _counts[path] = _PieceCounts(load_vocabulary(path))
    return _counts[path]


def count_text(text: str | None, path: str) -> int:
    """Tokens of a whole text; none for a null or empty one."""
    counts = _piece_counts(path)
    vocabulary, total = counts.vocabulary, 0
    for part in vocabulary.split_special(text or ""):
        total += 1 if part in vocabulary.special else sum(map(counts.__getitem__, vocabulary.pieces(part)))
    return total


def token_count(text: Column, vocabulary_path: str) -> Column:
    """The number of tokens of ``text`` under the vocabulary file, as a long."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([count_text(text.as_py(), vocabulary_path) for text in texts], pa.int64())

    return count(text)


def token_counts(documents: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``documents``.

    A null text counts as empty: no bytes, no tokens.  Repeated rows and rows
    without a doc_id are counted like any other; other columns are ignored.
    """
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
