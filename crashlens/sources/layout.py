"""A co-located layout of the extracts: tables bucketed and sorted by CRASH_ID.

Almost every job groups or joins on ``CRASH_ID`` (or on keys that begin
with it).  When all six extracts are written once into the same number of
buckets by ``CRASH_ID``, Spark reads each bucket as a partition already
hashed on that key: per-crash aggregations and the joins between extracts
then need no shuffle of the raw rows, and later runs reuse the layout.
Writing the layout is one shuffle per table, paid once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens import schemas as S
from crashlens.sources.tables import CrashTables, conform


def bucketed_name(prefix: str, table: str) -> str:
    """Catalog name of one bucketed extract."""
    return f"{prefix}_{table}"


def save_bucketed(tables: CrashTables, folder: str, prefix: str = "bucketed", buckets: int = 64) -> None:
    """Write every extract as a catalog table bucketed and sorted by CRASH_ID.

    Data goes to ``<folder>/<table>`` (shared storage on a cluster); the
    catalog entry is ``<prefix>_<table>``.  Choose ``buckets`` so that one
    bucket of the largest extract is a comfortable task (a few hundred MB).
    """
    for name, df in tables.by_name().items():
        (
            df.write.bucketBy(buckets, "CRASH_ID")
            .sortBy("CRASH_ID")
            .mode("overwrite")
            .option("path", f"{folder.rstrip('/')}/{name}")
            .saveAsTable(bucketed_name(prefix, name))
        )


def load_bucketed(spark: SparkSession, prefix: str = "bucketed") -> CrashTables:
    """The six extracts from the bucketed catalog tables, with the declared types."""

    def opener(name: str) -> Callable[[], DataFrame]:
        return lambda: conform(spark.table(bucketed_name(prefix, name)), name)

    return CrashTables({name: opener(name) for name in S.TABLE_NAMES})
