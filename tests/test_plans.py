"""Plan shapes: no Python in the analyses, no cartesian products, filters at the scan,
and building a plan starts no job."""

import pytest

from crashlens.plans import reports as R
from crashlens.sources.tables import load_folder


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def results(spark, small_folder):
    tables = load_folder(spark, small_folder)
    return {**R.analysis_results(tables), **{f"asked{n}": df for n, df in R.asked_results(tables).items()}}


def test_no_python_and_no_cartesian(results):
    for name, df in results.items():
        plan = plan_text(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_filters_reach_the_scan(results):
    plan = plan_text(results[1])
    assert "PushedFilters: [IsNotNull(PRSN_GNDR_ID), EqualTo(PRSN_GNDR_ID,MALE)]" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_GNDR_ID:string,DEATH_CNT:int>" in plan


def test_building_starts_no_job(spark, small_folder):
    tracker = spark.sparkContext.statusTracker()
    tables = load_folder(spark, small_folder)
    tables.by_name()
    before = len(tracker.getJobIdsForGroup())
    R.analysis_results(tables)
    R.asked_results(tables)
    assert len(tracker.getJobIdsForGroup()) == before
