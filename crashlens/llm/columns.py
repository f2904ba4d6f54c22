"""A helper for expressions that use an intermediate value more than once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for each row.

    A named column gives no such promise: the optimizer may copy its
    expression to each place that names it, even into a function that runs
    for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
