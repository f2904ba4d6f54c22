"""Ranked search against scores of all documents, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from crashlens.llm import ranked_search
from crashlens.llm.ranked_search import best_documents, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS, ITEMS = "doc_id long, text string, n string, score string", "item_id long, text string, rank string"


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def plain_ranking(documents, items, k):
    counts = [(number, Counter(plain_terms(text))) for number, text in documents if plain_terms(text)]
    n_documents, n_terms = len(counts), sum(c.total() for _, c in counts)
    with_term = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    rows = []
    for item, asked in wanted.items():
        scores = []
        for number, c in counts:
            norm = 50 + 50 * c.total() * n_documents // n_terms
            weights = {term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * with_term[term] + 1))) for term in asked if term in c}
            scores.append((-sum(w * (10**9 * c[term] // (1000 * c[term] + 20 * norm)) for term, w in weights.items()), number))
        rows += [(item, rank, number, -score) for rank, (score, number) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("part", [4_000_000, 50])
def test_all_scores(spark, monkeypatch, part):
    monkeypatch.setattr(ranked_search, "PART_COUNTS", part)
    pick = random.Random(6)
    words = ["the", "The", "Ünder", "ünder", "日本", "x1", "it's", "a_b", *(f"w{i}" for i in range(40))]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 30))) for _ in range(120)]
    texts += texts[:30] + [None, "", "\x00 !?", "w1 " * 50_000]  # ties, texts without a term, a very long one
    documents = [*enumerate(texts), (5, texts[5])]
    items = [(i, " ".join(pick.choices(words, k=8))) for i in range(15)] + [(20, None), (21, "nowhere"), (3, "w39 w38")]
    found = ranked_documents(
        spark, spark.createDataFrame([(*x, "n", "s") for x in [*documents, (None, "the")]], DOCUMENTS), spark.createDataFrame([(*x, "r") for x in [*items, (None, "the")]], ITEMS), 10
    )
    assert sorted(map(tuple, found.collect())) == plain_ranking(documents, items, 10)


def test_reading_stops_only_when_all_is_resolved(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    random = np.random.default_rng(7)
    for _ in range(300):
        n, k = int(random.integers(1, 60)), int(random.integers(1, 8))
        lists, scores = [], np.zeros(n, np.int64)
        for _ in range(int(random.integers(1, 6))):
            documents = random.permutation(n)[: random.integers(1, n + 1)]
            impacts = np.sort(random.integers(1, 12, len(documents)))[::-1]
            scores[documents] += impacts
            lists.append((documents, impacts))
        found, exact = best_documents(lists, n, k)
        assert (scores[found] == exact).all()
        best = sorted((-score, i) for i, score in enumerate(scores.tolist()) if score > 0)[:k]
        assert sorted((-score, i) for i, score in zip(found.tolist(), exact.tolist(), strict=True))[:k] == best


def test_several_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 2)
    documents, items = [(1, "a b"), (2, "b c c"), (3, "d")], [(1, "a c"), (2, "b"), (3, "d e f")]
    found = ranked_documents(spark, spark.createDataFrame([(*x, None, None) for x in documents], DOCUMENTS), spark.createDataFrame([(*x, None) for x in items], ITEMS))
    assert sorted(map(tuple, found.collect())) == plain_ranking(documents, items, 50)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a", None, None)], DOCUMENTS), spark.createDataFrame([(1, "a", None)], ITEMS)
    assert ranked_documents(spark, documents.limit(0), items).count() == 0
    assert ranked_documents(spark, documents, items.limit(0)).count() == 0
