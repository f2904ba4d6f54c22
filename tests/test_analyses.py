"""The ten analyses and their as-asked variants against plain SQL on DuckDB."""

import pytest

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.plans import variants as V
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (jobs.male_fatality_crashes, A.MALE_FATALITY_CRASHES_SQL, False),
    (jobs.two_wheelers, A.TWO_WHEELERS_SQL, False),
    (jobs.fatal_no_airbag_makes, A.FATAL_NO_AIRBAG_MAKES_SQL, True),
    (jobs.licensed_hit_and_run, A.LICENSED_HIT_AND_RUN_SQL, False),
    (jobs.non_female_states, A.NON_FEMALE_STATES_SQL, True),
    (jobs.casualty_makes, A.CASUALTY_MAKES_SQL, True),
    (jobs.body_style_ethnicity, A.BODY_STYLE_ETHNICITY_SQL, False),
    (jobs.alcohol_zip_codes, A.ALCOHOL_ZIP_CODES_SQL, True),
    (jobs.insured_heavy_damage, A.INSURED_HEAVY_DAMAGE_SQL, False),
    (jobs.speeding_makes, A.SPEEDING_MAKES_SQL, True),
    (jobs.fatal_no_airbag_makes_as_asked, V.FATAL_NO_AIRBAG_MAKES_AS_ASKED_SQL, True),
    (jobs.licensed_hit_and_run_as_asked, V.LICENSED_HIT_AND_RUN_AS_ASKED_SQL, False),
    (jobs.non_female_states_as_asked, V.NON_FEMALE_STATES_AS_ASKED_SQL, True),
    (jobs.body_style_ethnicity_as_asked, V.BODY_STYLE_ETHNICITY_AS_ASKED_SQL, False),
    (jobs.alcohol_zip_codes_as_asked, V.ALCOHOL_ZIP_CODES_AS_ASKED_SQL, True),
    (jobs.insured_heavy_damage_as_asked, V.INSURED_HEAVY_DAMAGE_AS_ASKED_SQL, False),
    (jobs.speeding_makes_as_asked, V.SPEEDING_MAKES_AS_ASKED_SQL, True),
    (jobs.state_offence_ranking, V.STATE_OFFENCE_RANKING_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, ordered):
    assert_same(job(spark, folder), duck(folder), sql, ordered)
