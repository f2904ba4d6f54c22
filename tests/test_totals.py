"""Answers from totals equal those of the ten analyses, also when the rows come in parts."""

from collections import Counter

import pytest

from crashlens.plans import reports as R
from crashlens.plans import totals as T
from crashlens.sources.tables import load_folder
from tests.micro import micro_tables


def rows(df):
    return Counter(tuple(row) for row in df.collect())


def test_answers_equal_those_of_the_analyses(spark, folder):
    tables = load_folder(spark, folder)
    assert rows(T.answer_summary(spark, tables)) == rows(R.answer_summary(R.analysis_results(tables)))


@pytest.mark.parametrize("data", ["micro", "none"])
def test_results_of_small_tables(spark, data):
    tables = micro_tables(spark)
    if data == "none":
        tables = type(tables)({name: df.limit(0) for name, df in tables.by_name().items()})
    facts = T.crash_facts(tables.units, tables.persons, tables.charges, tables.damages)
    results = T.results_from_totals(T.row_totals(facts).union(T.crash_totals(facts)))
    expected = R.analysis_results(tables)
    for n, result in results.items():
        assert result.dtypes == expected[n].dtypes, n
        assert rows(result) == rows(expected[n]), n
    assert rows(T.answer_summary(spark, tables)) == rows(R.answer_summary(expected))
