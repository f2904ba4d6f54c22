"""The ten analyses from totals that can be added up.

Each extract is read once and reduced to facts: one row for each crash and
combination of the labels that some analysis asks for, with counts.  Totals are
made from facts alone.  Some are sums over rows.  The others are sums over
crashes, in which rows of one table meet rows of another.  When rows are added,
the former grow by the totals of the new rows, the latter by what the totals of
the crashes concerned gain.  Rows only ever arrive, so no total shrinks.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.columns import not_in, valid_licence
from crashlens.operators.joins import count_pairs, semi_join
from crashlens.operators.ranking import rank_slice, sort_descending, top_k, top_per_group
from crashlens.plans import analyses as A
from crashlens.plans.reports import answer_rows
from crashlens.session import kept_table
from crashlens.sources.tables import CrashTables

UNIT_LABELS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"]
PERSON_LABELS = ["PRSN_ETHNICITY_ID", "DRVR_ZIP", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID"]
TOTAL_KEYS = ["total_of", "key_1", "key_2", "key_3"]


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def crash_facts(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash, source and combination of labels; ``rows`` says how many rows it stands for."""
    rows = F.count(F.lit(1)).alias("rows")
    sources = {
        "unit": units.groupBy("CRASH_ID", *UNIT_LABELS).agg(
            rows,
            F.count_if(F.col("VEH_HNR_FL") == "Y").alias("hit_and_run"),
            F.count_if(A.alcohol_flag()).alias("alcohol"),
            F.count_if(A.insured_and_heavily_damaged()).alias("heavily_damaged"),
            F.sum(A.casualties()).alias("casualties"),
        ),
        "person": persons.groupBy("CRASH_ID", *PERSON_LABELS).agg(
            rows,
            F.count_if(A.killed_without_airbag()).alias("killed_without_airbag"),
            F.count_if(A.known_not_female()).alias("not_female"),
            F.sum(F.when(F.col("PRSN_GNDR_ID") == "MALE", F.col("DEATH_CNT"))).alias("male_deaths"),
        ),
        "speeding": charges.where(F.col("CHARGE").contains("SPEED")).groupBy("CRASH_ID").agg(rows),
        "no_damage": damages.where(F.col("DAMAGED_PROPERTY").contains("NONE")).groupBy("CRASH_ID").agg(rows),
    }
    return union_all([df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()])


def _total(total_of: str, df: DataFrame, keys: list[str], total: Column | str) -> DataFrame:
    padded = [F.col(key).cast("string") for key in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
    total = F.col(total) if isinstance(total, str) else total
    return df.select(F.lit(total_of).alias("total_of"), *[c.alias(f"key_{i}") for i, c in enumerate(padded, 1)], total.cast("bigint").alias("total"))


def added_up(totals: DataFrame) -> DataFrame:
    """One row per total."""
    return totals.groupBy(*TOTAL_KEYS).agg(F.sum("total").alias("total"))


def row_totals(facts: DataFrame) -> DataFrame:
    """Sums over rows; those of two sets of rows add up to those of both."""
    units, persons = (facts.where(F.col("source") == source) for source in ("unit", "person"))
    return added_up(
        union_all([
            _total("male_deaths", persons.where(F.col("male_deaths").isNotNull()), ["CRASH_ID"], "male_deaths"),
            _total("two_wheelers", A.two_wheeled(units), [], "rows"),
            _total("not_female", persons.where(not_in("DRVR_LIC_STATE_ID", S.LICENCE_STATE_SENTINELS) & (F.col("not_female") > 0)), ["DRVR_LIC_STATE_ID"], "not_female"),
            _total("casualties", units.where(not_in("VEH_MAKE_ID", S.MAKE_SENTINELS)), ["VEH_MAKE_ID"], "casualties"),
            _total("state", units.where(not_in("VEH_LIC_STATE_ID", S.VEHICLE_CODE_SENTINELS)), ["VEH_LIC_STATE_ID"], "rows"),
            _total("colour", units.where(not_in("VEH_COLOR_ID", S.VEHICLE_CODE_SENTINELS)), ["VEH_COLOR_ID"], "rows"),
        ])
    )


def crash_totals(facts: DataFrame) -> DataFrame:
    """Sums over crashes of what their rows give together; those of two sets of crashes add up to those of both."""
    units, persons, speeding, no_damage = (facts.where(F.col("source") == source) for source in ("unit", "person", "speeding", "no_damage"))
    common = units.where(not_in("VEH_LIC_STATE_ID", S.VEHICLE_CODE_SENTINELS) & not_in("VEH_COLOR_ID", S.VEHICLE_CODE_SENTINELS))
    styled, known_people = units.where(not_in("VEH_BODY_STYL_ID", S.BODY_STYLE_SENTINELS)), persons.where(not_in("PRSN_ETHNICITY_ID", S.ETHNICITY_SENTINELS))
    sides = {
        "killed_without_airbag": [(units.where(not_in("VEH_MAKE_ID", S.MAKE_SENTINELS)), ["VEH_MAKE_ID"], "rows"), (persons.where("killed_without_airbag > 0"), [], "killed_without_airbag")],
        "ethnicity": [(styled, ["VEH_BODY_STYL_ID"], "rows"), (known_people, ["PRSN_ETHNICITY_ID"], "rows")],
        "alcohol": [(units.where("alcohol > 0"), [], "alcohol"), (persons.where("DRVR_ZIP IS NOT NULL"), ["DRVR_ZIP"], "rows")],
        "heavily_damaged": [(units.where("heavily_damaged > 0"), [], "heavily_damaged"), (no_damage, [], "rows")],
        "speeding": [(speeding, [], "rows"), (persons.where(valid_licence()), [], "rows"), (common, ["VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"], "rows")],
    }
    parts = []
    for total_of, joined in sides.items():
        counts = count_pairs([(df, keys) for df, keys, _ in joined], rows=[rows for *_, rows in joined])
        parts.append(_total(total_of, counts.where(F.col("count").isNotNull()), [key for _, keys, _ in joined for key in keys], "count"))
    licences = persons.where(valid_licence()).select("CRASH_ID", "DRVR_LIC_TYPE_ID").distinct()
    parts.append(_total("hit_and_run", semi_join(licences, units.where("hit_and_run > 0"), "CRASH_ID"), ["CRASH_ID", "DRVR_LIC_TYPE_ID"], F.lit(1)))
    return union_all(parts)


def results_from_totals(totals: DataFrame) -> dict[int, DataFrame]:
    """The results of all analyses but 2 and 9, whose rows are rows of the extracts."""

    def of(total_of: str, *names: str, total: str = "count") -> DataFrame:
        return totals.where(F.col("total_of") == total_of).select(*[F.col(f"key_{i}").alias(name) for i, name in enumerate(names, 1)], F.col("total").alias(total))

    speeding = of("speeding", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    for column, total_of, k in (("VEH_COLOR_ID", "colour", 10), ("VEH_LIC_STATE_ID", "state", 25)):
        speeding = speeding.join(F.broadcast(top_k(of(total_of, column), "count", column, k)).select(column), column, "left_semi")
    by_make = speeding.groupBy("VEH_MAKE_ID").agg(F.sum("count").alias("count"))
    crash_id = F.col("CRASH_ID").cast("bigint").alias("CRASH_ID")
    return {
        1: of("male_deaths", "CRASH_ID", total="Male_Deaths").where("Male_Deaths > 2").select(crash_id, "Male_Deaths"),
        3: top_k(of("killed_without_airbag", "VEH_MAKE_ID"), "count", "VEH_MAKE_ID", 5),
        4: of("hit_and_run", "CRASH_ID").select(crash_id, F.lit("Y").alias("VEH_HNR_FL")),
        5: sort_descending(of("not_female", "DRVR_LIC_STATE_ID"), "count", "DRVR_LIC_STATE_ID"),
        6: rank_slice(of("casualties", "VEH_MAKE_ID", total="TOT_CASUALTIES_CNT_AGG"), "TOT_CASUALTIES_CNT_AGG", "VEH_MAKE_ID", 3, 5),
        7: top_per_group(of("ethnicity", "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"), "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID").select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
        8: top_k(of("alcohol", "DRVR_ZIP"), "count", "DRVR_ZIP", 5),
        10: top_k(by_make, "count", "VEH_MAKE_ID", 5),
    }


def answers_from_totals(totals: DataFrame) -> DataFrame:
    """The short answers of all ten analyses: analysis, position, answer."""
    parts = [answer_rows(n, result) for n, result in results_from_totals(totals).items()]
    for n, total_of in ((2, "two_wheelers"), (9, "heavily_damaged")):
        number = totals.where(F.col("total_of") == total_of).agg(F.coalesce(F.sum("total"), F.lit(0)).cast("string").alias("answer"))
        parts.append(number.select(F.lit(n).alias("analysis"), F.lit(1).alias("position"), "answer"))
    return union_all(parts)


def answer_summary(spark: SparkSession, tables: CrashTables) -> DataFrame:
    """The short answers, with one scan of each extract that an analysis reads."""
    facts = kept_table(spark, crash_facts(tables.units, tables.persons, tables.charges, tables.damages))
    return answers_from_totals(kept_table(spark, row_totals(facts).union(crash_totals(facts))))
