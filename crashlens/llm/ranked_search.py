"""Ranked lexical search without random access, over posting lists sorted by impact.

Every document's terms are counted once.  A task then holds a part of the
documents, with one list for each term asked for: the documents that have it,
those to whose score it adds most first.  For each item the lists of its terms
are read from the top, side by side.  What was read gives each document a lower
bound of its score; what the unread rest of the lists can still add, an upper
one.  Reading goes on until no other document can be among the best, and the
bounds of those that can have met, so ties are decided by exact scores.

A document's score needs no other document but for a few totals, so the best of
each part, merged, are the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.stored import stored_table

#: Terms of items, repeats included, that every task gets at once.  More items are searched in several blocks, each by a pass of its own.
BLOCK_TERMS = 1_000_000
#: Counts of terms in documents that a task ranks at once.
PART_COUNTS = 4_000_000
#: Entries of each list that are read before bounds are compared first; each further read is four times as long.
FIRST_READ = 2048
#: A term is a run of letters, digits and anything beyond ASCII; in bytes, all else becomes a space, and A-Z small.
_TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, repeats included."""
    return (text or "").encode().translate(_TERMS).split()


def _term_counts(text: Column, numbers: dict[bytes, int]) -> Column:
    """A struct of a text's number of terms, and the numbers and counts of those that ``numbers`` has."""
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    @F.arrow_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found, counts = terms(text.as_py()), {}
            for number in map(numbers.get, found):
                if number is not None:
                    counts[number] = counts.get(number, 0) + 1
            rows.append({"n": len(found), "terms": list(counts), "counts": list(counts.values())})
        return pa.array(rows, kind)

    return count(text)


def _item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item_id, terms): the distinct terms of each item.  Rows that share an id are one item."""

    @F.arrow_udf("array<binary>")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(terms(text.as_py()))) for text in texts], pa.list_(pa.binary()))

    found = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("long").alias("item_id"), distinct(F.col(text)).alias("terms"))
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, ties included, and their exact scores.

    Each list has distinct documents, numbered below ``n_documents``, and what
    they get from it, falling.  Documents with less than ``least`` don't matter."""
    lower, unread = np.zeros(n_documents, np.int64), np.ones((len(lists), n_documents), bool)
    start, end = 0, FIRST_READ
    while True:
        rest = np.zeros(len(lists), np.int64)  # what each list can still add
        for i, (documents, impacts) in enumerate(lists):
            read = documents[start:end]
            lower[read] += impacts[start:end]
            unread[i, read] = False
            if end < len(impacts):
                rest[i] = impacts[end]
        if n_documents > k:
            least = max(least, int(np.partition(lower, -k)[-k]))
        if rest.sum() < least:
            open_ones = np.flatnonzero(lower + rest.sum() >= least)
            missing = rest @ unread[:, open_ones]
            contenders = lower[open_ones] + missing >= least
            if not missing[contenders].any():
                return open_ones[contenders], lower[open_ones[contenders]]
        start, end = end, 4 * end


def term_weights(n_documents: int, with_term: np.ndarray) -> np.ndarray:
    """Rare terms weigh more: a thousand times the logarithm of how rare, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in with_term.tolist()], np.int64)


def _ranked_parts(counted: DataFrame, items: dict[int, list[int]], n_documents: int, n_terms: int, weights: np.ndarray, k: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each task's part."""

    def ranked(part: pa.Table, best: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Merges the best of ``part`` into ``best``, which says how good they must be."""
        ids, lengths, sizes = part["doc_id"].to_numpy(), part["n"].to_numpy(), np.diff(part["terms"].combine_chunks().offsets.to_numpy())
        term, count = (part[x].combine_chunks().flatten().to_numpy().astype(np.int64) for x in ("terms", "counts"))
        document = np.repeat(np.arange(len(ids)), sizes)
        norm = 50 + 50 * lengths * n_documents // n_terms
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[document]))
        order = np.lexsort((-impact, term))
        document, impact, bounds = document[order], impact[order], np.searchsorted(term[order], np.arange(len(weights) + 1))
        for item, asked in items.items():
            lists = [(document[a:b], impact[a:b]) for a, b in ((bounds[i], bounds[i + 1]) for i in asked) if a < b]
            if not lists:
                continue
            before = best.get(item)
            found, scores = best_documents(lists, len(ids), k, int(before[1][-1]) if before and len(before[1]) == k else 1)
            found = ids[found]
            if before:
                found, scores = np.concatenate([before[0], found]), np.concatenate([before[1], scores])
            order = np.lexsort((found, -scores))[:k]
            if len(order):
                best[item] = found[order], scores[order]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch) + len(batch["terms"].flatten())
            if size >= PART_COUNTS:
                ranked(pa.Table.from_batches(waiting), best)
                waiting, size = [], 0
        if size:
            ranked(pa.Table.from_batches(waiting), best)
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(rank, "item_id long, doc_id long, score long")


def ranked_documents(spark: SparkSession, documents: DataFrame, items: DataFrame, k: int = 50, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` best documents, ties to smaller doc_ids.

    Only documents that share a term with the item have a score.  A null text
    has no terms.  Rows that share an item id are one item with the terms of all;
    repeated documents are ranked each.  Rows without an id are left out.  Empty tables give
    an empty result, and other columns are ignored."""
    asked = stored_table(spark, _item_terms(items, item_id, text))
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    known = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        chosen = {row["item_id"]: row["terms"] for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()}
        numbers = {term: i for i, term in enumerate(sorted({bytes(term) for found_terms in chosen.values() for term in found_terms}))}
        counted = stored_table(spark, known.select("doc_id", _term_counts(F.col("text"), numbers).alias("_found")).select("doc_id", "_found.*").where("n > 0"))
        n_documents, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
        with_term = np.zeros(len(numbers), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            with_term[row["term"]] = row["count"]
        numbered = {item: [numbers[bytes(term)] for term in item_terms] for item, item_terms in chosen.items()}
        found = found.union(_ranked_parts(counted, numbered, n_documents, n_terms or 1, term_weights(n_documents, with_term), k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
