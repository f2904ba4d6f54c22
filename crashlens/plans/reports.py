"""The batch report job: run the ten analyses, store each result, summarise the answers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crashlens import schemas as S
from crashlens.operators.ranking import rank_order, top_k, with_position
from crashlens.plans import analyses as A
from crashlens.plans import variants as V
from crashlens.sources.sinks import write_single_file, write_table
from crashlens.sources.tables import CSV_READ_OPTIONS, CrashTables

# How each analysis result reduces to its short answer.
COUNT_ANSWERS = (1, 2, 4, 9)
TOP_KEY_ANSWERS = (5,)
RANKED_ANSWERS = {3: ("count", "VEH_MAKE_ID"), 6: ("TOT_CASUALTIES_CNT_AGG", "VEH_MAKE_ID"), 8: ("count", "DRVR_ZIP"), 10: ("count", "VEH_MAKE_ID")}
PAIR_ANSWERS = (7,)

# Results written as one file in rank order, as (measure, key); the others are written in parallel.
RANKED_OUTPUTS = {
    3: ("count", "VEH_MAKE_ID"),
    5: ("count", "DRVR_LIC_STATE_ID"),
    6: ("TOT_CASUALTIES_CNT_AGG", "VEH_MAKE_ID"),
    7: ((), "VEH_BODY_STYL_ID"),
    8: ("count", "DRVR_ZIP"),
    10: ("count", "VEH_MAKE_ID"),
}


def analysis_results(tables: CrashTables) -> dict[int, DataFrame]:
    """The ten result tables, keyed by analysis number, as lazy DataFrames."""
    t = tables
    return {
        1: A.male_fatality_crashes(t.persons),
        2: A.two_wheelers(t.units),
        3: A.fatal_no_airbag_makes(t.units, t.persons),
        4: A.licensed_hit_and_run(t.units, t.persons),
        5: A.non_female_states(t.persons),
        6: A.casualty_makes(t.units),
        7: A.body_style_ethnicity(t.units, t.persons),
        8: A.alcohol_zip_codes(t.units, t.persons),
        9: A.insured_heavy_damage(t.damages, t.units),
        10: A.speeding_makes(t.charges, t.persons, t.units),
    }


def asked_results(tables: CrashTables) -> dict[int, DataFrame]:
    """The seven as-asked variants, keyed by the number of the analysis they revise."""
    t = tables
    return {
        3: V.fatal_no_airbag_makes_as_asked(t.units, t.persons),
        4: V.licensed_hit_and_run_as_asked(t.units, t.persons),
        5: V.non_female_states_as_asked(t.persons),
        7: V.body_style_ethnicity_as_asked(t.units, t.persons),
        8: V.alcohol_zip_codes_as_asked(t.units, t.persons),
        9: V.insured_heavy_damage_as_asked(t.units, t.damages),
        10: V.speeding_makes_as_asked(t.charges, t.persons, t.units),
    }


def _rows(analysis: int, position: Column, answer: Column, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(analysis).cast("int").alias("analysis"),
        position.cast("int").alias("position"),
        answer.cast("string").alias("answer"),
    )


def answer_rows(analysis: int, result: DataFrame) -> DataFrame:
    """The short answer of one analysis as (analysis, position, answer) rows."""
    if analysis in COUNT_ANSWERS:
        return _rows(analysis, F.lit(1), F.col("n"), result.agg(F.count(F.lit(1)).alias("n")))
    if analysis in TOP_KEY_ANSWERS:
        first = top_k(result, "count", "DRVR_LIC_STATE_ID", 1)
        return _rows(analysis, F.lit(1), F.col("DRVR_LIC_STATE_ID"), first)
    if analysis in RANKED_ANSWERS:
        measure, key = RANKED_ANSWERS[analysis]
        return _rows(analysis, F.col("position"), F.col(key), with_position(result, rank_order(measure, key)))
    if analysis in PAIR_ANSWERS:
        placed = with_position(result, rank_order((), "VEH_BODY_STYL_ID"))
        return _rows(analysis, F.col("position"), F.concat_ws("\t", "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"), placed)
    raise ValueError(f"no analysis {analysis}")


def answer_summary(results: dict[int, DataFrame]) -> DataFrame:
    """All short answers in one table: analysis, position, answer."""
    parts = [answer_rows(n, results[n]) for n in sorted(results)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def variant_answer_summary(tables: CrashTables) -> DataFrame:
    """Coded and as-asked answers side by side, with a version column."""
    coded = analysis_results(tables)
    asked = asked_results(tables)
    parts = []
    for n in sorted(asked):
        for version, result in (("coded", coded[n]), ("asked", asked[n])):
            parts.append(answer_rows(n, result).withColumn("version", F.lit(version)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("analysis", "position", "version", "answer")


# The extracts each analysis reads.
ANALYSIS_INPUTS = {
    1: {S.PERSONS},
    2: {S.UNITS},
    3: {S.UNITS, S.PERSONS},
    4: {S.UNITS, S.PERSONS},
    5: {S.PERSONS},
    6: {S.UNITS},
    7: {S.UNITS, S.PERSONS},
    8: {S.UNITS, S.PERSONS},
    9: {S.DAMAGES, S.UNITS},
    10: {S.CHARGES, S.PERSONS, S.UNITS},
}


def run_reports(
    spark: SparkSession,
    tables: CrashTables,
    output_root: str,
    fmt: str = "csv",
    options: dict | None = None,
    analyses: Iterable[int] | None = None,
) -> DataFrame:
    """Run the analyses, replace result folder ``<output_root>/<n>`` for each, and
    return the answer summary of all ten stored results.

    ``analyses`` limits the run to some analyses (default all ten); the other
    folders must already hold results from an earlier run.  A rerun
    recomputes from the inputs and overwrites each folder, so a run stopped
    part-way leaves the same folders as a clean run once it is repeated.
    Results bounded by a ranking are written as one file in rank order; the
    others are written in parallel.
    """
    tables.by_name()  # all six extracts must open and validate, the two unused ones included
    results = analysis_results(tables)
    chosen = set(results) if analyses is None else set(analyses)
    stored = {}
    for n in sorted(results):
        if n in chosen:
            store_result(results[n], output_root, n, fmt, options)
        stored[n] = read_result(spark, result_path(output_root, n), results[n], fmt, options)
    return answer_summary(stored)


def store_result(result: DataFrame, output_root: str, analysis: int, fmt: str = "csv", options: dict | None = None) -> None:
    """Replaces the result folder of one analysis."""
    path = result_path(output_root, analysis)
    if analysis in RANKED_OUTPUTS:
        write_single_file(result, path, fmt, rank_order(*RANKED_OUTPUTS[analysis]), options)
    else:
        write_table(result, path, fmt, options)


def result_path(output_root: str, analysis: int) -> str:
    return f"{output_root.rstrip('/')}/{analysis}"


def missing_results(spark: SparkSession, output_root: str) -> set[int]:
    """Analyses whose result folder does not exist yet (a path check, no data read)."""
    missing = set()
    for n in ANALYSIS_INPUTS:
        try:
            spark.read.format("text").load(result_path(output_root, n))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.add(n)
    return missing


def read_result(spark: SparkSession, path: str, like: DataFrame, fmt: str = "csv", options: dict | None = None) -> DataFrame:
    """Read a stored result folder back with the schema of the frame that wrote it."""
    reader = spark.read.format(fmt).schema(like.schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if options:
        reader = reader.options(**options)
    return reader.load(path)
