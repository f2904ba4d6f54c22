"""Hand-derived answers on the five-crash data set, coded and as asked."""

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import reports as R
from crashlens.plans import variants as V
from tests.micro import micro_tables


@pytest.fixture(scope="module")
def t(spark):
    return micro_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatality_crashes(t):
    # Crash 2 has exactly two male deaths plus a female death, so it fails "> 2".
    assert rows(A.male_fatality_crashes(t.persons)) == [(1, 3)]


def test_two_wheelers_take_police_motorcycles(t):
    styles = sorted(r.VEH_BODY_STYL_ID for r in A.two_wheelers(t.units).collect())
    assert styles == ["MOTORCYCLE", "POLICE MOTORCYCLE"]


def test_fatal_no_airbag_makes(t):
    assert rows(A.fatal_no_airbag_makes(t.units, t.persons)) == [("FORD", 2), ("HONDA", 2), ("DODGE", 1), ("NISSAN", 1)]
    assert rows(V.fatal_no_airbag_makes_as_asked(t.units, t.persons)) == [("FORD", 1), ("HONDA", 1)]


def test_licensed_hit_and_run(t):
    assert A.licensed_hit_and_run(t.units, t.persons).count() == 3
    assert rows(V.licensed_hit_and_run_as_asked(t.units, t.persons)) == [(1, 1)]


def test_non_female_states(t):
    assert rows(A.non_female_states(t.persons)) == [("Texas", 3), ("Maine", 1), ("Oklahoma", 1)]
    assert rows(V.non_female_states_as_asked(t.persons)) == [("Texas", 2), ("Maine", 1), ("Oklahoma", 1)]


def test_casualty_makes_lose_null_sums(t):
    assert rows(A.casualty_makes(t.units)) == [("DODGE", 5), ("NISSAN", 5), ("TOYOTA", 2)]


def test_body_style_ethnicity(t):
    coded = sorted(rows(A.body_style_ethnicity(t.units, t.persons)))
    assert coded == [("MOTORCYCLE", "WHITE"), ("PICKUP", "WHITE"), ("POLICE MOTORCYCLE", "HISPANIC"), ("VAN", "HISPANIC")]
    asked = sorted(rows(V.body_style_ethnicity_as_asked(t.units, t.persons)))
    assert asked == [("MOTORCYCLE", "HISPANIC"), ("PICKUP", "WHITE"), ("POLICE MOTORCYCLE", "WHITE"), ("VAN", "HISPANIC")]


def test_alcohol_zip_codes(t):
    assert rows(A.alcohol_zip_codes(t.units, t.persons)) == [("78521", 2), ("04101", 1), ("75067", 1), ("76010", 1)]
    assert rows(V.alcohol_zip_codes_as_asked(t.units, t.persons)) == [("76010", 1), ("78521", 1)]


def test_insured_heavy_damage(t):
    assert A.insured_heavy_damage(t.damages, t.units).count() == 3
    assert sorted(rows(V.insured_heavy_damage_as_asked(t.units, t.damages))) == [(1,), (3,)]


def test_speeding_makes(t):
    assert rows(A.speeding_makes(t.charges, t.persons, t.units)) == [("FORD", 6), ("HONDA", 6), ("NA", 1)]
    assert rows(V.speeding_makes_as_asked(t.charges, t.persons, t.units)) == [("FORD", 1), ("HONDA", 1)]


def test_answer_summary(t):
    summary = {(r.analysis, r.position): r.answer for r in R.answer_summary(R.analysis_results(t)).collect()}
    assert summary[(1, 1)] == "1"
    assert summary[(2, 1)] == "2"
    assert summary[(3, 1)] == "FORD" and summary[(3, 4)] == "NISSAN"
    assert summary[(5, 1)] == "Texas"
    assert [summary[(6, i)] for i in (1, 2, 3)] == ["DODGE", "NISSAN", "TOYOTA"]
    assert summary[(7, 1)] == "MOTORCYCLE\tWHITE"
    assert summary[(9, 1)] == "3"
    assert summary[(10, 3)] == "NA"


def test_variant_summary_has_both_versions(t):
    out = R.variant_answer_summary(t).collect()
    got = {(r.analysis, r.position, r.version): r.answer for r in out}
    assert got[(4, 1, "coded")] == "3" and got[(4, 1, "asked")] == "1"
    assert got[(9, 1, "coded")] == "3" and got[(9, 1, "asked")] == "2"
    assert got[(7, 4, "asked")] == "VAN\tHISPANIC"
