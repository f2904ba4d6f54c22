"""Keyed results kept current by a stream: a change log and its view of today.

Each micro-batch stores a row for every key it concerns: the key's new values,
which replace earlier ones (``latest``), or what the batch adds to them
(``added_up``).  The log keeps successive batches together in spans,
``<path>/span=<n>``.  Each span begins with one row for every key so far, so a
reader needs only the newest one: what it reads depends on the number of keys,
not on how long the stream has run.  With values that add up, a stream needs no
state in memory, and a batch costs no more than its own rows.

Nothing in the log is ever replaced or deleted, so readers can go on while
batches arrive.  A batch repeated after a failure adds the same rows with the
same number again, which changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: So many successive batches share a span.
SPAN = 50
#: Makes one row for each key from a log's rows.
Combine = Callable[[DataFrame, Sequence[str]], DataFrame]


def has_no_files(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the highest batch, by a grouped maximum that is combined before the shuffle."""
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def added_up(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the sums of its numbers, and whether any of its flags is set.

    Rows of one key and batch are copies, left by a batch that was repeated."""
    once = log.repartition(*keys).dropDuplicates([*keys, "batch_id"])
    flags = {name for name, kind in log.dtypes if kind == "boolean"}
    sums = [(F.bool_or if c in flags else F.sum)(c).alias(c) for c in log.columns if c not in (*keys, "batch_id")]
    return once.groupBy(*keys).agg(*sums, F.max("batch_id").alias("batch_id"))


def change_writer(path: str, keys: Sequence[str], span: int = SPAN, combined: Combine = latest) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch of changed keys."""
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        here = batch_id // span
        if here and batch_id % span == 0:
            so_far = combined(batch.sparkSession.read.parquet(f"{root}/span={here - 1}"), keys)
            so_far.write.mode("append").parquet(f"{root}/span={here}")
            # Only now may readers turn to the new span.
            batch.sparkSession.range(here, here + 1).write.mode("append").parquet(f"{root}/begun")
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/span={here}")

    return write


def _newest_span(spark: SparkSession, root: str) -> int:
    try:
        return spark.read.schema("id long").parquet(f"{root}/begun").agg(F.max("id")).first()[0] or 0
    except AnalysisException as error:
        if not has_no_files(error):
            raise
        return 0


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None, combined: Combine = latest) -> DataFrame:
    """Per key, the values after the latest batch; empty when nothing was written yet."""
    root = path.rstrip("/")
    try:
        log = spark.read.parquet(f"{root}/span={_newest_span(spark, root)}")
    except AnalysisException as error:
        if schema is None or not has_no_files(error):
            raise
        return spark.createDataFrame([], schema)
    return combined(log, keys).drop("batch_id")
