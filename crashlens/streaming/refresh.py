"""Report folders that stay current as extract files land, without reading old files again.

Each micro-batch reduces its new rows to crash facts and stores them.  Totals
grow by those of the new rows, and by what the crashes concerned gain; only
their stored facts are read for that.  The two analyses whose results are rows
of the extracts keep the few rows that matter.  Result folders are then written from
totals and kept rows.

Everything a batch stores lies in a folder of its own, which a repeated batch
replaces, and a batch reads only what earlier ones stored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from crashlens import schemas as S
from crashlens.plans import analyses as A
from crashlens.plans import reports as R
from crashlens.plans.totals import added_up, crash_facts, crash_totals, results_from_totals, row_totals, union_all
from crashlens.session import kept_table
from crashlens.sources.tables import CrashTables, conform, read_table
from crashlens.streaming.changes import has_no_files
from crashlens.streaming.jobs import table_stream

#: Facts of so many successive CRASH_IDs share a folder, so that those of a few crashes are found without reading all.
CRASH_RANGE = 1_000_000
#: Below the output folder, beside the results.
STATE = "totals"


def landed_tables(spark: SparkSession, folders: dict[str, str], fmt: str = "parquet") -> CrashTables:
    """The extracts landed so far; a table without files yet is empty, with its declared columns."""

    def landed(table: str) -> DataFrame:
        try:
            return read_table(spark, folders[table], table, fmt)
        except AnalysisException as error:
            if not has_no_files(error):
                raise
            return conform(spark.createDataFrame([], S.declared_schema(table)), table)

    return CrashTables({table: partial(landed, table) for table in S.TABLE_NAMES})


class _Stored:
    """Tables below one folder, to which each batch adds a part."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int):
        self.spark, self.root, self.batch_id = spark, root.rstrip("/"), batch_id

    def add(self, name: str, rows: DataFrame, *partitions: str) -> DataFrame:
        """Stores this batch's part, and gives the parts of all batches up to it."""
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.root}/{name}/batch_id={self.batch_id}")
        stored = self.spark.read.schema(rows.schema.add("batch_id", "long")).parquet(f"{self.root}/{name}")
        return stored.where(F.col("batch_id") <= self.batch_id)


def add_rows(spark: SparkSession, state: str, batch_id: int, new: dict[str, DataFrame]) -> dict[int, DataFrame]:
    """Adds the new rows of each extract to what is stored below ``state``; gives the results over all rows so far."""
    stored = _Stored(spark, state, batch_id)
    facts = crash_facts(new[S.UNITS], new[S.PERSONS], new[S.CHARGES], new[S.DAMAGES])
    placed = facts.withColumn("crash_range", F.floor(F.col("CRASH_ID") / CRASH_RANGE))
    all_facts = stored.add("facts", placed.repartition("crash_range"), "crash_range")
    added = all_facts.where(F.col("batch_id") == batch_id)
    ranges = [row.crash_range for row in added.select("crash_range").distinct().collect()]
    concerned = all_facts.where(F.col("crash_range").isin(ranges)).join(added.select("CRASH_ID").distinct(), "CRASH_ID", "left_semi")
    before = crash_totals(concerned.where(F.col("batch_id") < batch_id)).withColumn("total", -F.col("total"))
    gained = row_totals(added).union(added_up(crash_totals(concerned).union(before)).where("total <> 0"))
    totals = added_up(stored.add("gained", gained))
    rows = new[S.UNITS].where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE") | A.insured_and_heavily_damaged()).select(*S.UNITS_COLUMNS)
    units = stored.add("units", rows)
    notes = stored.add("notes", new[S.DAMAGES].where(F.col("DAMAGED_PROPERTY").contains("NONE")).select("CRASH_ID", "DAMAGED_PROPERTY"))
    return results_from_totals(totals) | {2: A.two_wheelers(units), 9: A.insured_heavy_damage(notes, units)}


def report_refresh_stream(
    spark: SparkSession,
    folders: dict[str, str],
    output_root: str,
    checkpoint: str,
    fmt: str = "parquet",
    output_fmt: str = "csv",
    available_now: bool = True,
) -> StreamingQuery:
    """Brings the ten result folders up to date whenever new files land in any of the six extract folders.

    A refresh rewrites the folders of the analyses that read a table with new
    files, plus any folder not written yet; the others already match.
    """
    arriving = []
    for table in S.TABLE_NAMES:
        files = table_stream(spark, folders[table], table, fmt)
        arriving.append(files.select(F.lit(table).alias("table_name"), F.struct(*S.TABLE_COLUMNS[table]).alias(table)))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Stored by column, as later steps read few columns each; in memory, one task's part can be many times its file.
        batch = kept_table(session, batch)
        landed = {row.table_name for row in batch.select("table_name").distinct().collect()}
        if landed:
            new = {table: batch.where(F.col("table_name") == table).select(f"{table}.*") for table in S.TABLE_NAMES}
            results = add_rows(session, f"{output_root.rstrip('/')}/{STATE}", batch_id, new)
            for n in {n for n, inputs in R.ANALYSIS_INPUTS.items() if inputs & landed} | R.missing_results(session, output_root):
                R.store_result(results[n], output_root, n, output_fmt)

    writer = union_all(arriving).writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def report_answers(spark: SparkSession, folders: dict[str, str], output_root: str, fmt: str = "parquet", output_fmt: str = "csv") -> DataFrame:
    """The answer summary of the result folders a report refresh last wrote."""
    shapes = R.analysis_results(landed_tables(spark, folders, fmt))
    stored = {n: R.read_result(spark, R.result_path(output_root, n), shapes[n], output_fmt) for n in shapes}
    return R.answer_summary(stored)
