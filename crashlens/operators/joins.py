"""Join shapes the analyses share, written so that no join builds all pairs.

Several analyses count rows of a many-to-many join on ``CRASH_ID``: every
vehicle of a crash paired with every person (and charge) of the same crash.
Building those pairs costs the product of the group sizes, which explodes
on a crash with many rows.  ``count_pairs`` gets the same counts from the
per-crash counts of each side: each side is reduced per (crash, grouping
key) first (a partial aggregation before the shuffle, so a hot crash
collapses on the map side), and only the reduced sides are joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import top_k


def join_large(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` by sorting both, for tables that both grow with the data.

    Spark guesses sizes from compressed files, which can be a hundredth of what
    the rows take in memory.  By such a guess it would collect a large table on
    the driver to broadcast it."""
    return left.join(right.hint("merge"), on, how)


def _as_list(x: str | Sequence[str] | None) -> list[str]:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


def count_pairs(
    sides: Sequence[tuple[DataFrame, str | Sequence[str] | None]],
    on: str | Sequence[str] = "CRASH_ID",
    name: str = "count",
    rows: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the inner join of ``sides`` on ``on``, counted per grouping key.

    ``sides`` holds (frame, grouping columns of that frame) pairs; already
    filtered frames give the count of joined rows that pass the filters.
    Equal to ``a.join(b, on).join(c, on).groupBy(keys).count()`` but the
    per-crash work is the product of distinct keys, not of rows.  Where rows
    were merged before, ``rows`` names each side's column with their number.
    """
    on_cols = _as_list(on)
    reduced = []
    for i, (frame, keys) in enumerate(sides):
        keys = _as_list(keys)
        number = F.sum(rows[i]) if rows else F.count(F.lit(1))
        reduced.append(frame.groupBy(*on_cols, *keys).agg(number.alias(f"_n{i}")))
    joined = reduce(lambda a, b: a.join(b, on_cols, "inner"), reduced)
    product = reduce(lambda a, b: a * b, [F.col(f"_n{i}") for i in range(len(reduced))])
    keys = [k for _, ks in sides for k in _as_list(ks)]
    return joined.groupBy(*keys).agg(F.sum(product).alias(name))


def frequent_values(source: DataFrame, column: str, k: int, exclude: Sequence[str] = ()) -> DataFrame:
    """The ``k`` commonest non-NULL values of ``column`` in ``source``, with their row counts.

    Ties go to the value that sorts first.  The result has at most ``k`` rows.
    """
    c = F.col(column)
    kept = source.where(c.isNotNull() & ~c.isin(list(exclude))) if exclude else source.where(c.isNotNull())
    counts = kept.groupBy(column).agg(F.count(F.lit(1)).alias("unit_rows"))
    return top_k(counts, "unit_rows", column, k)


def keep_frequent_values(df: DataFrame, column: str, source: DataFrame, k: int, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``k`` commonest values in ``source``.

    The value list is a top-k, at most ``k`` rows whatever the data size,
    so it is broadcast into a semi-join rather than collected to the driver.
    """
    values = frequent_values(source, column, k, exclude).select(column)
    return df.join(F.broadcast(values), column, "left_semi")


def semi_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a match in ``keys_df`` (each row once, whatever the matches).

    The key side is reduced to distinct keys first, a map-side combined
    aggregation, so a key repeated across many rows is shuffled once per
    partition rather than once per row.
    """
    on_cols = _as_list(on)
    return df.join(keys_df.select(*on_cols).distinct(), on_cols, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` without a match in ``keys_df`` (key side reduced to distinct keys)."""
    on_cols = _as_list(on)
    return df.join(keys_df.select(*on_cols).distinct(), on_cols, "left_anti")

