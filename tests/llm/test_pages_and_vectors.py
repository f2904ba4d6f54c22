"""Page texts and nearest vectors, on pages and numbers made up for these tests."""

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.main_text import content_side, main_text, page_texts, read_blocks
from crashlens.llm.nearest_vectors import nearest_vectors

LONG = "This paragraph goes on for quite a while, with many plain words and a few commas, as articles do."


def test_article_without_its_surroundings(spark):
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h2>Site</h2></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">{LONG}</div><article><h1>Head &amp; tail</h1><p>{LONG}<p>Short<br>line.</p><script>var t = "</p>"</script>
    <div class="ad">{LONG}</div><p>An <b>end</b></p><section id="comments"><article>{LONG}</article></section></article><form>{LONG}</form><footer>© me</footer>"""
    assert main_text(page) == f"Head & tail\n{LONG}\nShort line.\nAn end"
    assert [main_text(x) for x in (None, "", "<", "<nav>a</nav>")][::3] == ["", ""]
    rows = page_texts(spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")).collect()
    assert [(row["page_id"], row["n_chars"]) for row in sorted(rows)] == [(1, len(main_text(page))), (2, 0)]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ('<form id="aspnetForm">', "</form>"),
        ('<div class="content has-sidebar"><article>', "</article></div>"),
        ('<article class="post with-comments">', "</article>"),
        ('<form><div class="sidebar-right"><main>', "</main></div></form>"),
        ('<div id="social-page">', ""),
    ],
)
def test_wrappers_with_names_of_boilerplate(before, after):
    page = f"""<body>{before}<nav><a href=/>Home</a></nav><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>
    <div class="comments"><p>{LONG}</p></div><form><p>Search</p></form>{after}<footer>© me</footer></body>"""
    assert main_text(page) == "\n".join(["Head", LONG, LONG, LONG])


def test_minimum_cut_against_all_cuts():
    pick = random.Random(2)
    for _ in range(150):
        n = pick.randint(1, 7)
        evidence = [pick.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, pick.randint(0, 6)) for a, b in itertools.combinations(range(n), 2) if pick.random() < 0.5]
        cost = lambda side, evidence=evidence, edges=edges: sum(abs(e) for e, s in zip(evidence, side, strict=True) if e and s != (e > 0)) + sum(c for a, b, c in edges if side[a] != side[b])
        assert cost(content_side(evidence, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_nearest_vectors_match_brute_force(spark):
    values = np.random.default_rng(1).standard_normal((300, 8)).astype(np.float32)
    values[7] = values[9] = values[40]  # ties
    rows = [(i, vector.tolist()) for i, vector in enumerate(values)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [float("inf")] * 8), (320, [1.0]), rows[5]]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("id") % 20 == 0, k=5).collect()
    products = values.astype(float) @ values.T.astype(float)
    for query in range(0, 300, 20):
        order = [int(i) for i in np.lexsort((np.arange(300), -products[query].round(12))) if i != query][:5]
        assert [row["vec_id"] for row in sorted(found, key=lambda row: row["rank"]) if row["query_id"] == query] == order
    assert {row["query_id"] for row in found} == set(range(0, 300, 20))


def test_short_article_without_an_article_element():
    assert main_text("<div><h1>Title</h1><p>Rain today.</p></div>") == "Title\nRain today."
    assert main_text('<nav><a href="/">Home</a></nav><div><p>Rain today.</p></div><footer>Imprint</footer>') == "Rain today."


def test_the_cut_improves_on_scores_alone():
    long = "word " * 30
    page = f"<div><p>{long}</p><p>Yes.</p><p>{long}</p></div><ul class='menu'><li>{long}</li></ul>"
    blocks = read_blocks(page)
    assert [block.evidence > 0 for block in blocks] == [True, False, True, False]
    assert main_text(page).split("\n") == [long.strip(), "Yes.", long.strip()]


@pytest.mark.parametrize("part", ['<div class="sidebar">', "<a ", '<a "', "<form>", "<p>word", "<!--", "<script></script>", "</div><div>", "&lt;"])
def test_long_pages_take_time_in_proportion(part):
    def seconds(n):
        page, start = part * (n // len(part)), time.process_time()
        main_text(page)
        return time.process_time() - start

    assert seconds(800_000) < 16 * max(seconds(100_000), 0.05)


def test_no_pages(spark):
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
