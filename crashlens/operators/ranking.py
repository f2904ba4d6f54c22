"""Deterministic orderings: full rankings, top-k, rank slices, per-group winners.

Every ordering is total: the measure descending with NULL last, then the key
ascending with NULL last, so ties always fall the same way.  Top-k and slices
plan as ``TakeOrderedAndProject`` (a bounded heap per partition), and the
per-group forms as ``WindowGroupLimit`` before the shuffle, so none of them
sorts a whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def rank_order(measure: str | Sequence[str], key: str | Sequence[str]) -> list[Column]:
    """Measure descending (NULL last), then key ascending (NULL last)."""
    return [F.col(m).desc_nulls_last() for m in _as_list(measure)] + [F.col(k).asc_nulls_last() for k in _as_list(key)]


def sort_descending(df: DataFrame, measure: str, key: str | Sequence[str]) -> DataFrame:
    """The whole ranking in rank order."""
    return df.orderBy(*rank_order(measure, key))


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of the ranking (fewer when there are fewer)."""
    return df.orderBy(*rank_order(measure, key)).limit(k)


def rank_slice(df: DataFrame, measure: str, key: str | Sequence[str], first: int, last: int) -> DataFrame:
    """Rows ranked ``first`` to ``last``, inclusive, 1-based."""
    return df.orderBy(*rank_order(measure, key)).limit(last).offset(first - 1)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small result 1, 2, 3, … in ``order``, with no shared places.

    The window has no partition, so all rows meet in one task: use it only
    on results bounded by a top-k or by a small domain of labels.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    measure: str,
    key: str | Sequence[str],
    n: int = 1,
    position: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group by the total order above."""
    w = Window.partitionBy(*_as_list(group)).orderBy(*rank_order(measure, key))
    ranked = df.withColumn("_position", F.row_number().over(w)).where(F.col("_position") <= n)
    if position:
        return ranked.withColumnRenamed("_position", position)
    return ranked.drop("_position")
