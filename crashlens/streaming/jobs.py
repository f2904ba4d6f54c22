"""Streaming versions of the crash jobs, for extracts that land as new files.

Every job reads its extract folders as file streams with the declared
schemas, and can be stopped and restarted from its checkpoint folder without
losing or repeating rows.  Nothing is assumed about arrival order: rows of a crash
may land long after its other rows, so keyed results are kept without a
watermark and are never closed.

Jobs that only filter rows append to a Parquet file sink (exactly once
through the sink's own log).  Jobs that aggregate store what each micro-batch
adds to its keys in a change log (``crashlens.streaming.changes``); a
``*_current`` reader turns the log into the result, and applies any final
ranking, which needs the whole current state.  So no job holds its keys in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from crashlens import schemas as S
from crashlens.functions.columns import not_in
from crashlens.operators.ranking import rank_slice, top_k
from crashlens.plans import analyses as A
from crashlens.plans import rollups as U
from crashlens.sources.tables import CSV_READ_OPTIONS, conform
from crashlens.streaming.changes import added_up, change_writer, has_no_files, latest_rows


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files of one extract in ``folder`` as a stream with the declared types.

    A stream needs its schema before any file lands, so the declared layout
    is given up front.  Parquet binds it by name; for CSV each file's header
    is checked against the declared names (``enforceSchema`` off), so a file
    with reordered columns fails instead of being read into the wrong ones.
    """
    reader = spark.readStream.format(fmt).schema(S.declared_schema(table))
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).option("enforceSchema", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.load(folder), table)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _start_changes(rows: DataFrame, summary: Callable[[DataFrame], DataFrame], keys: list[str], changes_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Stores the ``summary`` of each micro-batch of ``rows``, whose values add up over batches."""
    store = change_writer(changes_path, keys, combined=added_up)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: store(summary(batch), batch_id))
    return _trigger(writer, available_now).start()


def _current(spark: SparkSession, changes_path: str, keys: list[str], schema: str) -> DataFrame:
    return latest_rows(spark, changes_path, keys, schema, added_up)


def two_wheelers_stream(units: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each arriving motorcycle unit row, unchanged, to ``output_path``."""
    rows = A.two_wheelers(units)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(output_path)


def persons_dedup_stream(persons: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct whole person row once, however far apart its copies arrive.

    Arriving rows are compared with all rows stored so far, which are on disk
    and not in memory.  So a batch repeated after a failure adds only what it
    had not stored yet.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_stored", F.lit(False))
        try:
            stored = batch.sparkSession.read.parquet(output_path).select(*batch.columns)
            rows = rows.union(stored.withColumn("_stored", F.lit(True)))
        except AnalysisException as error:
            if not has_no_files(error):
                raise
        new = rows.groupBy(*batch.columns).agg(F.bool_or("_stored").alias("_stored")).where("NOT _stored")
        new.drop("_stored").write.mode("append").parquet(output_path)

    writer = persons.select(*S.PERSONS_COLUMNS).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return _trigger(writer, available_now).start()


def male_fatality_crashes_stream(persons: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the male death sum of every crash current."""
    sums = lambda rows: rows.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").alias("Male_Deaths"))
    return _start_changes(persons.where(F.col("PRSN_GNDR_ID") == "MALE"), sums, ["CRASH_ID"], changes_path, checkpoint, available_now)


def male_fatality_crashes_current(spark: SparkSession, changes_path: str, threshold: int = 2) -> DataFrame:
    sums = _current(spark, changes_path, ["CRASH_ID"], "CRASH_ID bigint, Male_Deaths bigint")
    return sums.where(F.col("Male_Deaths") > threshold).select("CRASH_ID", "Male_Deaths")


def casualty_makes_stream(units: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the casualty total of every known make current."""
    casualties = F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")
    totals = lambda rows: rows.groupBy("VEH_MAKE_ID").agg(F.sum(casualties).alias("TOT_CASUALTIES_CNT_AGG"))
    return _start_changes(units.where(not_in("VEH_MAKE_ID", S.MAKE_SENTINELS)), totals, ["VEH_MAKE_ID"], changes_path, checkpoint, available_now)


def casualty_makes_current(spark: SparkSession, changes_path: str, first: int = 3, last: int = 5) -> DataFrame:
    totals = _current(spark, changes_path, ["VEH_MAKE_ID"], "VEH_MAKE_ID string, TOT_CASUALTIES_CNT_AGG bigint")
    return rank_slice(totals, "TOT_CASUALTIES_CNT_AGG", "VEH_MAKE_ID", first, last)


def non_female_states_stream(persons: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the count of non-female person rows per driver licence state current."""
    gender = F.col("PRSN_GNDR_ID")
    counted = persons.where(gender.isNotNull() & (gender != "FEMALE") & not_in("DRVR_LIC_STATE_ID", S.LICENCE_STATE_SENTINELS))
    counts = lambda rows: rows.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count"))
    return _start_changes(counted, counts, ["DRVR_LIC_STATE_ID"], changes_path, checkpoint, available_now)


def non_female_states_current(spark: SparkSession, changes_path: str) -> DataFrame:
    return _current(spark, changes_path, ["DRVR_LIC_STATE_ID"], "DRVR_LIC_STATE_ID string, count bigint")


def speed_charges_stream(charges: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep all charges and speeding charges per crash current."""
    return _start_changes(charges, U.crash_charge_summary, ["CRASH_ID"], changes_path, checkpoint, available_now)


def speed_charges_current(spark: SparkSession, changes_path: str) -> DataFrame:
    return _current(spark, changes_path, ["CRASH_ID"], "CRASH_ID bigint, charges bigint, speed_charges bigint")


def alcohol_zip_codes_stream(units: DataFrame, persons: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep, per crash, the count of alcohol-flagged unit rows and of person rows per driver ZIP.

    The two extracts may land in any order and far apart, so instead of a
    stream-stream join (which would hold every row and emit every pair) each
    side is counted per crash in one shared log, and the pairs per ZIP
    are the sum of the per-crash products, taken when the result is read.
    """
    unit_side = units.where(A.alcohol_flag()).select("CRASH_ID", F.lit("unit").alias("side"), F.lit(None).cast("string").alias("DRVR_ZIP"))
    person_side = persons.where(F.col("DRVR_ZIP").isNotNull()).select("CRASH_ID", F.lit("person").alias("side"), "DRVR_ZIP")
    keys = ["CRASH_ID", "side", "DRVR_ZIP"]
    counts = lambda rows: rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return _start_changes(unit_side.unionByName(person_side), counts, keys, changes_path, checkpoint, available_now)


def alcohol_zip_codes_current(spark: SparkSession, changes_path: str, k: int = 5) -> DataFrame:
    counts = _current(spark, changes_path, ["CRASH_ID", "side", "DRVR_ZIP"], "CRASH_ID bigint, side string, DRVR_ZIP string, rows bigint")
    units = counts.where(F.col("side") == "unit").groupBy("CRASH_ID").agg(F.sum("rows").alias("_units"))
    people = counts.where(F.col("side") == "person").select("CRASH_ID", "DRVR_ZIP", F.col("rows").alias("_people"))
    pairs = people.join(units, "CRASH_ID").groupBy("DRVR_ZIP").agg(F.sum(F.col("_units") * F.col("_people")).alias("count"))
    return top_k(pairs, "count", "DRVR_ZIP", k)


ROLLUP_KEYS = ["source", "CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def crash_rollup_stream(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-unit, per-person and per-crash partial summaries current for the crash rollup.

    Units and persons are kept at their own grain, so distinct units and
    persons stay countable when late re-reports arrive; charges and damage
    notes are kept per crash.
    """
    none_int = F.lit(None).cast("int")
    false = F.lit(False)
    zero = F.lit(0).cast("bigint")
    parts = [
        units.select(
            F.lit("unit").alias("source"), "CRASH_ID", "UNIT_NBR", none_int.alias("PRSN_NBR"),
            false.alias("killed"), F.lit(None).cast("int").alias("male_deaths"),
            F.coalesce(F.col("VEH_HNR_FL") == "Y", false).alias("fled"), zero.alias("speed"),
        ),
        persons.select(
            F.lit("person").alias("source"), "CRASH_ID", "UNIT_NBR", "PRSN_NBR",
            F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", false).alias("killed"),
            F.when(F.col("PRSN_GNDR_ID") == "MALE", F.col("DEATH_CNT")).alias("male_deaths"),
            false.alias("fled"), zero.alias("speed"),
        ),
        charges.select(
            F.lit("charge").alias("source"), "CRASH_ID", none_int.alias("UNIT_NBR"), none_int.alias("PRSN_NBR"),
            false.alias("killed"), F.lit(None).cast("int").alias("male_deaths"), false.alias("fled"),
            F.coalesce(F.col("CHARGE").contains("SPEED"), false).cast("bigint").alias("speed"),
        ),
        damages.select(
            F.lit("damage").alias("source"), "CRASH_ID", none_int.alias("UNIT_NBR"), none_int.alias("PRSN_NBR"),
            false.alias("killed"), F.lit(None).cast("int").alias("male_deaths"), false.alias("fled"), zero.alias("speed"),
        ),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    summary = lambda new: new.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or("killed").alias("killed"),
        F.sum("male_deaths").alias("male_deaths"),
        F.bool_or("fled").alias("fled"),
        F.sum("speed").alias("speed"),
    )
    return _start_changes(rows, summary, ROLLUP_KEYS, changes_path, checkpoint, available_now)


def crash_rollup_current(spark: SparkSession, changes_path: str) -> DataFrame:
    schema = "source string, CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, rows bigint, killed boolean, male_deaths bigint, fled boolean, speed bigint"
    grain = _current(spark, changes_path, ROLLUP_KEYS, schema)
    src = F.col("source")
    units = grain.where(src == "unit").groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units"), F.bool_or("fled").alias("hit_and_run"))
    persons = grain.where(src == "person").groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if("killed").alias("killed"),
        F.coalesce(F.sum("male_deaths"), F.lit(0)).cast("bigint").alias("male_deaths"),
    )
    charges = grain.where(src == "charge").groupBy("CRASH_ID").agg(
        F.sum("rows").alias("charges"), F.sum("speed").alias("speed_charges")
    )
    damages = grain.where(src == "damage").groupBy("CRASH_ID").agg(F.sum("rows").alias("damage_notes"))
    return U.combine_crash_summaries(units, persons, charges, damages)
