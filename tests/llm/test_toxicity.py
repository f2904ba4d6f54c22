"""The toxicity lexicon on texts made up for these tests; its "insults" are invented words."""

import random

import pytest

from crashlens.llm.toxicity import automaton, folded, found_weight, toxic_documents

DOCUMENTS, LABELS = "doc_id long, text string, score string, _label string", "doc_id long, toxic int"
INSULTS = ["glorbik", "snarfole", "vexolid"]


def prose(seed, words=60):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 5))) for _ in range(words)]


@pytest.mark.parametrize("written", ["glorbik", "GLORBIK!!", "gl0rb1k", "g1orbik.", "ｇｌｏｒｂｉｋ", "glоrbіk", "(glorbik)", "|glorbik|"])
def test_disguised_words(written):
    assert folded(f"a {written} b") == folded("A glorbik, b")


def test_accents_and_numbers_stay_apart():
    assert folded("été ete") == " été ete "
    assert folded(None) == folded("?!") == "  "


def test_weight_of_found_words():
    finder = automaton({"ab": 2.0, "cd": 1.0}, ["ab ef", "cd cd"])
    for text, weight in [("ab cd", 3), ("ab ef", 0), ("ab ab ef", 2), ("cd cd cd", 0), ("abcd ab", 2), ("", 0), ("ef ab", 2)]:
        assert found_weight(folded(text), finder) == weight
    assert found_weight(folded("ab ef " * 100_000), finder) == 0


def test_held_out_documents(spark):
    rows, labels = [], []
    for i in range(1200):
        words, toxic = prose(i), i % 5 == 0
        if toxic:
            for _ in range(2):
                words[random.Random(i).randrange(60)] = random.Random(-i).choice(INSULTS)
        elif i % 5 == 1:
            words[10:12] = ["glorbik", "engine"]  # harmless next to this word
        rows.append((i, " ".join(words), "x", "y"))
        labels.append((i, int(toxic)))
    odd = [(2000, None), (2001, ""), (2002, " ".join(prose(1, 200_000))), (2003, "gl0rbik " + " ".join(prose(2))), (2003, "gl0rbik " + " ".join(prose(2)))]
    documents = spark.createDataFrame([*rows, *((*x, None, None) for x in odd)], DOCUMENTS)
    scored = toxic_documents(documents, spark.createDataFrame([*labels, (2000, 1), (None, 1), (1, None)], LABELS)).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= row["score"] <= 1 for row in scored)
    held_out = [row for row in scored if row["held_out"] and row["doc_id"] < 1200]
    assert len(held_out) > 200
    assert sum(row["predicted"] == (row["doc_id"] % 5 == 0) for row in held_out) >= 0.98 * len(held_out)
    others = {row["doc_id"]: row["predicted"] for row in scored if row["doc_id"] >= 2000}
    assert others == {2000: 0, 2001: 0, 2002: 0, 2003: 1}


def test_labels_of_one_kind_and_empty_tables(spark):
    documents = spark.createDataFrame([(i, "some words", None, None) for i in range(20)], DOCUMENTS)
    labels = spark.createDataFrame([(i, 0) for i in range(20)], LABELS)
    assert all(row["predicted"] == 0 for row in toxic_documents(documents, labels).collect())
    assert toxic_documents(documents, labels.limit(0)).count() == 20
    assert toxic_documents(documents.limit(0), labels).count() == 0
