"""Properties: answers do not depend on row order or partitioning; reduced joins equal
plain joins; the rank slice equals top five minus top two."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators.joins import count_pairs
from crashlens.operators.ranking import rank_slice, top_k
from crashlens.plans import reports as R
from crashlens.sources.tables import CrashTables, load_folder


def _summary(tables):
    return Counter(tuple(r) for r in R.answer_summary(R.analysis_results(tables)).collect())


def test_answers_ignore_order_and_partitioning(spark, small_folder):
    base = load_folder(spark, small_folder)
    want = _summary(base)
    for parts in (1, 7):
        shuffled = CrashTables({name: df.orderBy(F.rand(parts)).repartition(parts) for name, df in base.by_name().items()})
        assert _summary(shuffled) == want


keys = st.integers(min_value=1, max_value=4)
labels = st.sampled_from(["A", "B", "C", None])


@settings(max_examples=15, deadline=None)
@given(
    left=st.lists(st.tuples(keys, labels), max_size=25),
    right=st.lists(st.tuples(keys, labels), max_size=25),
)
def test_count_pairs_equals_plain_join(spark, left, right):
    a = spark.createDataFrame(left, "CRASH_ID long, make string")
    b = spark.createDataFrame(right, "CRASH_ID long, zip string")
    got = Counter({(r.make, r.zip): r["count"] for r in count_pairs([(a, "make"), (b, "zip")]).collect()})
    want = Counter((m, z) for (c1, m) in left for (c2, z) in right if c1 == c2)
    assert got == want


def test_rank_slice_is_top_five_minus_top_two(spark):
    # Made-up totals with ties and a NULL measure.
    rows = [("A", 5), ("B", 9), ("C", 5), ("D", None), ("E", 7), ("F", 5), ("G", 1)]
    df = spark.createDataFrame(rows, "k string, m long")
    sliced = [tuple(r) for r in rank_slice(df, "m", "k", 3, 5).collect()]
    five = [tuple(r) for r in top_k(df, "m", "k", 5).collect()]
    two = [tuple(r) for r in top_k(df, "m", "k", 2).collect()]
    assert sliced == [r for r in five if r not in two] == [("A", 5), ("C", 5), ("F", 5)]
