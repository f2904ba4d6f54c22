"""Order-insensitive comparison of a Spark result with rows from another engine."""

import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def assert_same(df, con, sql, ordered=False):
    columns, expected = duck_rows(con, sql)
    assert df.columns == columns, (df.columns, columns)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected), (sorted(Counter(got) - Counter(expected), key=str)[:5], sorted(Counter(expected) - Counter(got), key=str)[:5])
