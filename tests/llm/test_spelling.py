"""Spelling variants against a comparison of all pairs of words, on texts made up for these tests."""

import random
from collections import Counter

from crashlens.llm.spelling import Automaton, spelling_variants, word_counts

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, least_length=6, least_n=5):
    words = {word: n for word, n in counts.items() if len(word) >= least_length and n >= least_n}
    near = {a: [b for b in words if a != b and one_edit_apart(a, b)] for a in words}
    forms = {a: min(others, key=lambda b: (-words[b], b), default=None) for a, others in near.items()}
    forms = {a: b if b and words[b] >= 5 * words[a] else None for a, b in forms.items()}
    rows = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), words.get(forms[word])))
    return sorted(rows)


def test_all_pairs(spark):
    pick, counts = random.Random(5), Counter()
    for _ in range(60):
        word = "".join(pick.choices("abé", k=pick.randint(5, 9)))
        counts[word] = 3000
        for n in (400, 40, 6, 4):  # chains of ever rarer variants
            i = pick.randrange(len(word))
            word = word[:i] + pick.choice(["", "a", "b", word[i] * 2, "ç" + word[i]]) + word[i + 1 :]
            counts[word] += n
    long = "ab" * 20_000
    counts |= {long: 5, long + "a": 30}
    texts = [" ".join([word.replace("a", "A")] * n) for word, n in counts.items()] + [None, "", "12 ?", "日本 ıııııı"]
    documents = spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], SCHEMA)
    assert sorted(map(tuple, spelling_variants(spark, documents).collect())) == expected(counts)


def test_equal_states_are_one():
    automaton = Automaton(["tabs", "taps", "tops"])
    assert len(automaton.states) == 5  # after t, ta and to; after the third letter, and the end
    assert list(automaton.start) == ["t"]


def test_only_ascii_capitals_become_small(spark):
    documents = spark.createDataFrame([(1, "École ÉCOLE école x", None, None)] * 2, SCHEMA)
    assert dict(map(tuple, word_counts(documents).collect())) == {"École": 4, "école": 2, "x": 2}


def test_no_words(spark):
    assert spelling_variants(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling_variants(spark, spark.createDataFrame([(1, None, None, None), (2, "short words", None, None)], SCHEMA)).count() == 0
