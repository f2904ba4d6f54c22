"""Crash times, repeat crashes, published persons, conflicting VINs and factor rules against other ways to get them."""

from itertools import combinations

import pytest

from crashlens import jobs
from crashlens.plans import factors, privacy, times, vehicles
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (jobs.crash_time_profile, times.CRASH_TIME_PROFILE_SQL),
    (jobs.crash_surge_days, times.CRASH_SURGE_DAYS_SQL),
    (jobs.repeat_vehicle_crashes, times.REPEAT_VEHICLE_CRASHES_SQL),
    (jobs.deidentified_persons, privacy.DEIDENTIFIED_PERSONS_SQL),
    (jobs.vin_attribute_conflicts, vehicles.VIN_ATTRIBUTE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_factor_rules_match_counting_all_sets(spark, folder):
    rows = duck(folder).sql("SELECT CRASH_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID FROM crash_units").fetchall()
    crashes: dict = {}
    for crash, *labels in rows:
        crashes.setdefault(crash, set()).update(x for x in labels if x not in (None, *factors.NO_FACTOR))
    sets = [s for s in crashes.values() if s]
    counts: dict = {}
    for found in sets:
        for size in range(1, min(len(found), 5) + 1):
            for some in combinations(sorted(found), size):
                counts[some] = counts.get(some, 0) + 1
    want = {}
    for some, n in counts.items():
        if len(some) > 1 and n * 100 >= len(sets):
            for factor in some:
                given = tuple(x for x in some if x != factor)
                want[given, factor] = n, n / counts[given], n / counts[given] / (counts[factor,] / len(sets))
    got = {(tuple(r.given), r.factor): (r.crashes, r.confidence, r.lift) for r in jobs.contributing_factor_rules(spark, folder).collect()}
    assert got.keys() == want.keys() and max(len(g) for g, _ in got) < 4
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_vin_typos_name_one_vehicle(spark):
    # Made-up VINs: case, outer spaces, and letters typed for digits.
    texts = ["1FTFW1ET5DFC10312", " 1ftfw1et5dfc10312 ", "IFTFWIET5DFCIO3I2", "1FTFWIET5DFC1Q312", "0" * 17, "OOOOOOOOOOOOOOOO0", "1FTFW1ET5DFC1031", "1FTFW1ET5DFC10312\n", None]
    got = spark.createDataFrame([(t,) for t in texts], "VIN string").select(vehicles.clean_vin("VIN")).collect()
    assert [r[0] for r in got] == [texts[0]] * 4 + [None] * 5


def test_resolution_quality(spark):
    # Made-up units: the first two share a VIN, the third has another, the last two have none, and the last lacks two attributes, too many to match it.
    vins = {1: "1FTFW1ET5DFC10312", 2: "1ftfw1et5dfc10312", 3: "2T1BURHE0JC034461", 4: None, 5: None}
    units = spark.createDataFrame(
        [(crash, 1, vin, "FORD", "F150", "2015" if crash != 3 else "2018", *(("BLK", "75001") if crash != 5 else (None, None))) for crash, vin in vins.items()],
        "CRASH_ID long, UNIT_NBR int, VIN string, VEH_MAKE_ID string, VEH_MOD_ID string, VEH_MOD_YEAR string, VEH_COLOR_ID string, OWNR_ZIP string",
    )
    pairs = [(1, 2, True), (2, 1, None), (1, 3, False), (2, 3, True), (1, 4, True), (4, 5, True), (3, 4, True), (4, 3, False), (1, 1, True), (1, 9, True)]
    reviews = spark.createDataFrame([(a, 1, b, 1, same) for a, b, same in pairs], "CRASH_ID_1 long, UNIT_NBR_1 int, CRASH_ID_2 long, UNIT_NBR_2 int, SAME_VEHICLE boolean")
    got = {r[0]: tuple(r)[1:] for r in vehicles.vehicle_resolution_quality(spark, units, reviews).collect()}
    assert got == {2: (3, 2, 1, 1, 1.0, 0.5), 1: (1, 1, 1, 1, 1.0, 1.0), 0: (1, 1, 0, 0, None, 0.0)}
