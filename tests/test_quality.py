"""Profiles, placeholder counts, conflicts, copies and CSV round trips, checked
against plain Python over the same rows."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from crashlens import jobs
from crashlens import schemas as S


def python_rows(folder, table):
    t = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    cols = t.column_names
    return cols, [tuple(r[c] for c in cols) for r in t.to_pylist()]


def test_table_profile(spark, folder):
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in jobs.table_profile(spark, folder).collect()}
    for table in S.TABLE_NAMES:
        cols, rows = python_rows(folder, table)
        for i, c in enumerate(cols):
            values = [r[i] for r in rows]
            want = (len(values), sum(v is None for v in values), len({v for v in values if v is not None}))
            assert got[(table, c)] == want, (table, c)


def test_sentinel_value_counts(spark, folder):
    got = {(r.table_name, r.column_name, r.sentinel): r.row_count for r in jobs.sentinel_value_counts(spark, folder).collect()}
    want = Counter()
    for table in S.TABLE_NAMES:
        cols, rows = python_rows(folder, table)
        text_cols = [i for i, c in enumerate(cols) if S.declared_type(c).simpleString() == "string"]
        for r in rows:
            for i in text_cols:
                if r[i] in S.PLACEHOLDER_LABELS:
                    want[(table, cols[i], r[i])] += 1
    assert got == dict(want)


def test_deduplicated_tables_and_csv_roundtrip(spark, folder):
    for r in jobs.deduplicated_tables(spark, folder).collect():
        _, rows = python_rows(folder, r.table_name)
        assert (r.rows_in, r.rows_out) == (len(rows), len(set(rows)))
    for r in jobs.csv_extract_roundtrip(spark, folder).collect():
        _, rows = python_rows(folder, r.table_name)
        assert r.rows_written == r.rows_read == r.rows_equal == len(rows), r


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_crash_tables(spark, folder):
    got = {r.table_name: r.row_count for r in jobs.load_crash_tables(spark, folder).collect()}
    assert got == {t: len(python_rows(folder, t)[1]) for t in S.TABLE_NAMES}
