"""Document operators against plain versions of their rules, on texts made up for these tests."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.llm.conversations import rendered_conversations
from crashlens.llm.line_quality import boilerplate_lines, clean_documents, judged_documents
from crashlens.llm.pseudonyms import pseudonymised, pseudonymised_texts
from crashlens.llm.quality_model import scored_documents
from crashlens.llm.similar_texts import distinct_documents, similar_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(words))


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_line_quality(spark):
    notice = "Subscribe to our letter and never miss a word"
    texts = [None, "", "\n\n", "a b c a b c a b c", "x y z\nx y z\n\n x", "é # $ | <b>"] + [f"{notice}\n{prose(i)}\n{prose(i + 1000, 5)}" for i in range(40)]
    texts += [prose(7, 200)] * 30  # copies, which are no boilerplate
    rows = [(i, text, "host" if i % 7 else None, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[10], (None, texts[9], "host", "x")], SCHEMA)
    judged = judged_documents(documents).collect()
    assert len(judged) == len(rows) + 2
    for row in judged:
        if row["doc_id"] is not None:
            counts = plain_counts(texts[row["doc_id"]])
            assert tuple(row[1:6]) == counts
            assert row["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
            assert row["kept"] == (row["doc_id"] >= 6)
    cleaned = clean_documents(documents)
    assert cleaned.columns == documents.columns
    texts_left = {row["doc_id"]: row["text"] for row in cleaned.where("source = 'host'").collect()}
    assert texts_left[8] == texts[8].removeprefix(notice + "\n")
    assert texts_left[50] == texts[50]


@pytest.mark.parametrize(("n", "n_shared", "n_own"), [(12, 4, 3), (40, 10, 3), (400, 30, 1)])
def test_several_shared_lines(spark, n, n_shared, n_own):
    shared = [prose(f"shared {i}", 8) for i in range(n_shared)]
    rows = [(i, "\n".join([*shared, *(prose(f"own {i} {k}", 8) for k in range(n_own))]), "host", None) for i in range(n)]
    judged = judged_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [row["n_boilerplate_lines"] for row in judged] == [n_shared] * n
    assert n_own > 1 or not any(row["kept"] for row in judged)


def test_pages_of_shared_text_do_not_hide_a_menu(spark):
    menu, pick = prose("menu", 8), random.Random(1)
    paragraphs = [prose(f"paragraph {i}", 40) for i in range(20)]
    articles = [f"{menu}\n{prose(f'article {i}', 80)}" for i in range(40)]
    pages = ["\n".join([menu, *pick.sample(paragraphs, 5)]) for _ in range(100)]
    for texts in (articles, articles + pages):
        rows = [(i, text, "host", None) for i, text in enumerate(texts)]
        found = {row["_id"]: row["removed"] for row in boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert all(0 in found[i] for i in range(len(texts)))
        assert all(found[i] == [0] for i in range(40))


def test_columns_with_any_names(spark):
    names = ["removed", "_found", "_own", "_id", "_chars", "line", "version", "class_id", "_document"]
    documents = spark.createDataFrame([(1, prose(1), "host", *names)], "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in names))
    for stage in (clean_documents, lambda d: pseudonymised(d, "test key"), lambda d: distinct_documents(spark, d)):
        assert [tuple(row) for row in stage(documents).collect()] == [(1, prose(1), "host", *names)]
        assert stage(documents).columns == documents.columns


def test_long_lines_in_a_large_host(spark):
    long, short = prose("long", 50), prose("short", 5)
    rows = [(i, f"{prose(i, 12)}\n{short}\n{long}" if i < 12 else prose(i, 12), "host", None) for i in range(1500)]
    found = boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row["_id"], row["removed"]) for row in found) == [(i, [2]) for i in range(12)]


@pytest.mark.parametrize(("n", "n_lines"), [(30, 20), (300, 2)])
def test_edited_copies_are_no_boilerplate(spark, n, n_lines):
    notice, pick, rows = prose("notice", 8), random.Random(3), []
    for i in range(n):
        lines = [prose(f"article {k}", 80).split() for k in range(n_lines)]
        for _ in range(2):
            pick.choice(lines)[pick.randrange(80)] = f"edit{pick.random()}"
        rows.append((i, "\n".join([notice, *map(" ".join, lines)]), "host", None))
    rows += [(n + i, f"{notice}\n{prose(i)}", "host", None) for i in range(n)]
    texts = {row["doc_id"]: row["text"] for row in clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {row[0]: row[1].removeprefix(notice + "\n") for row in rows}


def test_near_duplicates_match_all_pairs(spark):
    pick, texts = random.Random(4), [None, "", "  ", "one two", "one two", "one two three"]
    for i in range(12):
        words = prose(i, 120).split()
        for _ in range(6):
            changed = [*words]
            for _ in range(pick.randint(0, 4)):
                changed[pick.randrange(len(words))] = "changed" + str(pick.random())
            texts.append(" ".join(changed))
    documents = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)] + [(None, "no id", None, None)], SCHEMA)
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (text or "").split()) else set() for text in texts]
    links = {i: [j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))}
    classes = dict.fromkeys(links)
    for i in links:
        waiting = [i] if classes[i] is None else []
        while waiting:
            j = waiting.pop()
            if classes[j] is None:
                classes[j] = i
                waiting.extend(links[j])
    found = {row["doc_id"]: (row["class_id"], row["n_links"]) for row in similar_texts(spark, documents).collect()}
    assert found == {i: (classes[i], len(links[i])) for i in links}
    kept = distinct_documents(spark, documents.union(documents.limit(3)))
    assert sorted(row["doc_id"] for row in kept.where("doc_id is not null").collect()) == sorted(set(classes.values()))


def test_pseudonyms_keep_format_and_links(spark):
    values = ["+1 (258) 555-9170", "4862137301214945", "58.31.209.216", "1987-02-13", "31/12/1999", "123-45-6789", "ann.b@mail.example.com", "password=3b00631e9d495bbf24"]
    stay = "version 2.0, 4862137301214946, 2001-02-30, 999.1.2.3 and 254"
    texts = [*values, f"a {' and '.join(values)} z", stay, None, ""]
    documents = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row["text"] for row in pseudonymised_texts(documents, "test key").collect()}
    shape = lambda text: re.sub(r"\d", "9", text)
    for i, value in enumerate(values):
        assert found[i] != value and value not in found[8]
        if i not in (2, 6, 7):
            assert shape(found[i]) == shape(value)
    assert found[8] == f"a {' and '.join(found[i] for i in range(8))} z"
    assert (found[9], found[10], found[11]) == (stay, None, "")


def test_cards_beside_other_numbers(spark):
    card, grouped = "4862137301214945", "4862 1373 0121 4945"  # made up for this test
    texts = [card, f"{card} 123", f"{card} 12/26", f"12 {card}", grouped, f"{grouped} 123", f"12 26 {grouped}", f"{card} {card}", "48 62137301-214945", f"{card} 1987-02-13", f"{card} 123-45-6789"]
    documents = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row["text"] for row in pseudonymised_texts(documents, "test key").collect()}
    assert found[0] != card and found[4].replace(" ", "") == found[0]
    for i, text in enumerate(texts[:8]):
        assert found[i] == text.replace(card, found[0]).replace(grouped, found[4])
    assert re.sub("[ -]", "", found[8]) == found[0]
    for i in (9, 10):
        assert found[i].startswith(found[0] + " ") and found[i][17:] != texts[i][17:]


def test_dates_with_slashes_stay_apart(spark):
    days = spark.range(36_525).select(F.date_add(F.lit("1950-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    texts = days.select(F.explode(F.array(F.date_format("day", "dd/MM/yyyy"), F.date_format("day", "MM/dd/yyyy"))).alias("text")).distinct()
    found = pseudonymised_texts(texts.select(F.lit(1).alias("doc_id"), "text"), "test key")
    assert found.count() == texts.count() == found.select("text").distinct().count()


def test_telephone_numbers_in_several_notations(spark):
    same = [["+12585559170", "+1 258 555 9170", "+1 (258) 555-9170", "+1-258-555-9170"], ["+4930123456", "+49 30 123456", "+49 3012 3456"], ["+35312345678", "+353 1234 5678"]]  # made up
    documents = spark.createDataFrame([(i, text, None, None) for i, texts in enumerate(same) for text in texts], SCHEMA)
    found = {}
    for row in pseudonymised_texts(documents, "test key").collect():
        found.setdefault(row["doc_id"], set()).add(re.sub("[^0-9+]", "", row["text"]))
    assert all(len(numbers) == 1 and numbers != {same[i][0]} for i, numbers in found.items())


def test_numbers_that_are_no_social_security_numbers(spark):
    texts = ["000-12-3456", "666-12-3456", "912-12-3456", "123-00-3456", "123-45-0000"]
    documents = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    assert not any(row["changed"] for row in pseudonymised_texts(documents, "test key").collect())


def test_very_long_addresses(spark):
    texts = ["a@b" + ".c" * 500_000, "a." * 500_000 + "@b.c", "a@" * 500_000, "+1" * 500_000, "1.2" * 300_000, "-" * 1_000_000]
    documents = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row["text"] for row in pseudonymised_texts(documents, "test key").collect()}
    assert re.fullmatch("user-[0-9a-f]{16}@mail.invalid", found[0])
    assert [found[i] for i in (2, 5)] == [texts[i] for i in (2, 5)]


def test_very_long_runs_of_numbers(spark):
    card, grouped = "4862137301214945", "4862 1373 0121 4945"  # made up for this test
    texts = [card, "12 " * 80_000, "1" * 250_000, "1-" * 120_000, f"{card} " * 15_000, *[f"{'7 ' * n}{grouped} {'7 ' * 300}" for n in range(225, 260)]]
    documents = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA).repartition(8)
    started = time.monotonic()
    found = {row["doc_id"]: row["text"] for row in pseudonymised_texts(documents, "test key").collect()}
    assert time.monotonic() - started < 60
    assert all(len(found[i]) == len(text) for i, text in enumerate(texts))
    assert found[4] == f"{found[0]} " * 15_000
    assert not any(grouped in found[i] for i in range(5, len(texts)))


def test_permutation_has_no_collisions(spark):
    numbers = spark.range(2000).select(F.col("id").alias("doc_id"), F.format_string("+1 (258) 555-%04d", "id").alias("text"))
    assert pseudonymised_texts(numbers, "test key").select("text").distinct().count() == 2000


def test_classifier_on_held_out_documents(spark):
    rows = [(i, prose(i) if i % 3 else prose(i).upper(), None, None) for i in range(600)] + [(1000, None, None, None), (1001, "", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(600)] + [(1000, None, None)], "doc_id long, quality int, toxic int")
    scored = scored_documents(documents, labels).collect()
    held_out = [row for row in scored if row["held_out"] and row["doc_id"] < 600]
    assert len(scored) == len(rows) and len(held_out) > 100
    assert sum(row["predicted"] == int(row["doc_id"] % 3 > 0) for row in held_out) >= 0.95 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_conversations(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes?")]
    turns += [(2, *turn[1:]) for turn in turns] + [(2, 2, "user", "a <|end|> b")]  # goes on
    turns += [(3, *turn[1:]) for turn in turns if turn[0] == 2]  # a copy
    turns += [(4, 0, "user", "hi"), (4, 1, "assistant", "no"), (4, 1, "assistant", "no"), (5, None, None, None), (None, 0, "user", "lost")]
    turns += [(6, i, "user", str(i)) for i in range(600)] + [(7, i, "user", str(i)) for i in range(300)]
    found = {(row["conv_id"], row["part"]): row for row in rendered_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(found) == [(2, 0), (4, 0), (5, -1), (6, 0), (6, 1), (6, 2)]
    assert found[2, 0]["text"] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nyes?\n<|end|>\n<|user|>\na < |end|> b\n<|end|>\n"
    assert found[4, 0]["n_turns"] == 2


@pytest.mark.parametrize("job", [judged_documents, clean_documents, lambda d: pseudonymised_texts(d, "k")])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_documents_and_no_turns(spark):
    assert similar_texts(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert rendered_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
