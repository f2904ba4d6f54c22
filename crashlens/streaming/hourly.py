"""Hourly crash counts that settle, from reports that arrive in any order.

A report made within some hours of the crash is on time and counts towards the
hour of the crash.  Later ones go to a table of their own, and so do reports
without one of the two times.  Whether a report is late is read from the report
itself, not from when it arrives: an hour's count is final once all reports made
up to the limit are in, however the files come.

Each table has one folder for each micro-batch, which a repeated batch
replaces.  So a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from crashlens.streaming.changes import has_no_files

TIMES_SCHEMA = "CRASH_ID bigint, CRASH_TIME timestamp_ntz, REPORTED_TIME timestamp_ntz"
_HOUR_SCHEMA = "crash_date date, crash_hour int"
#: The tables the stream writes, with the columns of each.
TABLES = {
    "on_time": f"{_HOUR_SCHEMA}, CRASH_ID bigint",
    "late": f"{_HOUR_SCHEMA}, {TIMES_SCHEMA}",
    "untimed": TIMES_SCHEMA,
}


def crash_times_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of crash times in ``folder``."""
    reader = spark.readStream.schema(TIMES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def sorted_reports(times: DataFrame, limit_hours: int = 72) -> dict[str, DataFrame]:
    """The rows of each table in ``TABLES``.  A crash counts once an hour, so its repeats on time are dropped here."""
    timed = times.where(F.col("CRASH_TIME").isNotNull() & F.col("REPORTED_TIME").isNotNull()).select(
        F.to_date("CRASH_TIME").alias("crash_date"), F.hour("CRASH_TIME").alias("crash_hour"), "CRASH_ID", "CRASH_TIME", "REPORTED_TIME"
    )
    on_time = F.col("REPORTED_TIME") <= F.col("CRASH_TIME") + F.make_dt_interval(hours=F.lit(limit_hours))
    return {
        "on_time": timed.where(on_time).select("crash_date", "crash_hour", "CRASH_ID").distinct(),
        "late": timed.where(~on_time),
        "untimed": times.where(F.col("CRASH_TIME").isNull() | F.col("REPORTED_TIME").isNull()).select("CRASH_ID", "CRASH_TIME", "REPORTED_TIME"),
    }


def hourly_crashes_stream(times: DataFrame, output_root: str, checkpoint: str, limit_hours: int = 72, available_now: bool = True) -> StreamingQuery:
    """Sorts arriving reports into the folders ``on_time``, ``late`` and ``untimed`` below ``output_root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, rows in sorted_reports(batch, limit_hours).items():
            rows.write.mode("overwrite").parquet(f"{output_root.rstrip('/')}/{name}/batch_id={batch_id}")
        batch.unpersist()

    writer = times.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stored_reports(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """One of the tables the stream has written so far; empty before its first batch."""
    try:
        return spark.read.schema(TABLES[name]).parquet(f"{output_root.rstrip('/')}/{name}")
    except AnalysisException as error:
        if not has_no_files(error):
            raise
        return spark.createDataFrame([], TABLES[name])


def hourly_crashes_current(spark: SparkSession, output_root: str) -> DataFrame:
    """(crash_date, crash_hour, crashes, late_reports) for each hour with a report so far.

    ``crashes`` are distinct crashes reported on time; ``late_reports`` are rows, repeats included."""
    hour = ["crash_date", "crash_hour"]
    on_time = stored_reports(spark, output_root, "on_time").select(*hour, "CRASH_ID").distinct().groupBy(*hour).agg(F.count("CRASH_ID").alias("crashes"))
    late = stored_reports(spark, output_root, "late").groupBy(*hour).agg(F.count("*").alias("late_reports"))
    return on_time.join(late, hour, "full").select(*hour, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("crashes", "late_reports")])


HOURLY_CRASHES_SQL = """
SELECT CAST(CRASH_TIME AS DATE) AS crash_date, CAST(hour(CRASH_TIME) AS INT) AS crash_hour,
  COUNT(DISTINCT CRASH_ID) FILTER (REPORTED_TIME <= CRASH_TIME + INTERVAL 72 HOUR) AS crashes,
  COUNT(*) FILTER (REPORTED_TIME > CRASH_TIME + INTERVAL 72 HOUR) AS late_reports
FROM crash_times WHERE CRASH_TIME IS NOT NULL AND REPORTED_TIME IS NOT NULL
GROUP BY ALL
"""
