"""Sketched estimates stay within their stated error bounds of the exact answers."""

import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.functions.columns import normal_form
from crashlens.plans import estimates as E
from tests.compare import assert_same
from tests.conftest import duck


def _within(got, exact):
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_distinct_crashes_by_licence_state(spark, folder):
    got = {r[0]: r[1] for r in jobs.approx_distinct_crashes_by_licence_state(spark, folder).collect()}
    exact = dict(duck(folder).sql(E.EXACT_DISTINCT_CRASHES_BY_LICENCE_STATE_SQL).fetchall())
    _within(got, exact)


def test_distinct_vehicles_by_make(spark, folder):
    got = {r[0]: r[1] for r in jobs.approx_distinct_vehicles_by_make(spark, folder).collect()}
    exact = dict(duck(folder).sql(E.EXACT_DISTINCT_VEHICLES_BY_MAKE_SQL).fetchall())
    _within(got, exact)


def test_sketch_path_used_for_large_groups(spark):
    # Made-up rows: one group with many distinct values, one with few.
    rows = [("big", i) for i in range(5000)] + [("small", i % 7) for i in range(300)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.n for r in E.estimated_distinct(df, "g", "v", "n").collect()}
    assert got["small"] == 7 and got[None] == 2
    assert abs(got["big"] - 5000) <= 250


def test_frequent_makes_among_millions_of_others(spark):
    # Made-up makes: some with a known share of the rows, and a new one in every other row.
    n = 4_000_000
    shares = {"LARGE": 0.2, "JUST ENOUGH": 0.01, "BETWEEN": 0.0095, "TOO RARE": 0.0089}
    make, start = F.concat(F.lit("MAKE "), "id"), 0
    for name, share in shares.items():
        make, start = F.when(F.col("_place").between(start, start + share * n - 1), name).otherwise(make), start + round(share * n)
    make = F.when(F.col("_place") >= n - 1000, None).otherwise(make)
    units = spark.range(n, numPartitions=40).withColumn("_place", (F.col("id") * 1_000_003) % n).select(make.alias("VEH_MAKE_ID"))
    found = dict(map(tuple, E.approx_frequent_makes(units).collect()))
    assert {"LARGE", "JUST ENOUGH"} <= set(found) <= {"LARGE", "JUST ENOUGH", "BETWEEN"}
    assert all(0 <= estimate - shares[make] * n <= 0.0003 * n for make, estimate in found.items())


def test_frequent_makes_of_small_tables_are_exact(spark, folder):
    assert_same(jobs.approx_frequent_makes(spark, folder), duck(folder), E.APPROX_FREQUENT_MAKES_SQL)


def test_frequent_makes_without_rows(spark):
    assert E.approx_frequent_makes(spark.createDataFrame([], "VEH_MAKE_ID string")).count() == 0


def test_age_quartiles(spark, folder):
    t = pq.read_table(os.path.join(folder, "crash_persons.parquet"), columns=["PRSN_INJRY_SEV_ID", "PRSN_AGE"]).to_pylist()
    ages = {}
    for r in t:
        a = r["PRSN_AGE"]
        if a is not None and a.isascii() and a.isdigit():
            ages.setdefault(r["PRSN_INJRY_SEV_ID"], []).append(int(a))
    got = {r.PRSN_INJRY_SEV_ID: r for r in jobs.approx_age_quartiles_by_severity(spark, folder).collect()}
    assert set(got) == set(ages)
    for sev, values in ages.items():
        values.sort()
        n = len(values)
        assert got[sev].n == n
        for p, est in ((0.25, got[sev].q1), (0.5, got[sev].median), (0.75, got[sev].q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (sev, p, est)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (sev, p)


def test_normal_form():
    # Made-up charge texts with odd spacing and full-width letters.
    assert normal_form("  speeding\t- 10% ABOVE ") == "SPEEDING - 10% ABOVE"
    assert normal_form("ＳＰＥＥＤING") == "SPEEDING"
