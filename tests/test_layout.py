"""The bucketed layout gives the same answers with fewer shuffles."""

import tempfile
import uuid
from collections import Counter

from crashlens.plans import analyses as A
from crashlens.plans import reports as R
from crashlens.sources.layout import load_bucketed, save_bucketed
from crashlens.sources.tables import load_folder


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_bucketed_layout(spark, folder):
    files = load_folder(spark, folder)
    prefix = f"t{uuid.uuid4().hex[:8]}"
    save_bucketed(files, tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix, buckets=8)
    bucketed = load_bucketed(spark, prefix)
    for name, df in files.by_name().items():
        assert bucketed.table(name).dtypes == df.dtypes
    got = Counter(tuple(r) for r in R.answer_summary(R.analysis_results(bucketed)).collect())
    want = Counter(tuple(r) for r in R.answer_summary(R.analysis_results(files)).collect())
    assert got == want
    assert shuffles(A.male_fatality_crashes(bucketed.persons)) == 0
    assert shuffles(A.licensed_hit_and_run(bucketed.units, bucketed.persons)) == 0
    assert shuffles(A.speeding_makes(bucketed.charges, bucketed.persons, bucketed.units)) < shuffles(
        A.speeding_makes(files.charges, files.persons, files.units)
    )
