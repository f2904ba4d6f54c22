"""The ten crash analyses, counting rows as the reports always have.

Each function takes the extracts it reads as DataFrames and returns its
result table as a lazy DataFrame; nothing runs until the caller writes or
collects.  Thresholds and labels are keyword parameters whose defaults are
the job's constants.

Several analyses count rows of a join on ``CRASH_ID`` alone, which pairs a
vehicle with every person of its crash, not only its own occupants.  That
multiplicity is the defined result; it is computed from per-crash counts
(``count_pairs``) so that no pair is ever materialised.

Each ``*_SQL`` constant states the same result in plain SQL over views named
after the extracts, for checking the DataFrame plans against another engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.columns import any_of, contains_any, damage_above_as_text, not_in, valid_licence
from crashlens.operators.joins import count_pairs, keep_frequent_values, semi_join
from crashlens.operators.ranking import rank_slice, sort_descending, top_k, top_per_group


def male_fatality_crashes(persons: DataFrame, threshold: int = 2) -> DataFrame:
    """Crashes whose male deaths, summed over all person rows, exceed ``threshold``."""
    return (
        persons.where(F.col("PRSN_GNDR_ID") == "MALE")
        .groupBy("CRASH_ID")
        .agg(F.sum("DEATH_CNT").alias("Male_Deaths"))
        .where(F.col("Male_Deaths") > threshold)
    )


MALE_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, CAST(SUM(DEATH_CNT) AS BIGINT) AS Male_Deaths
FROM crash_persons
WHERE PRSN_GNDR_ID = 'MALE'
GROUP BY CRASH_ID
HAVING SUM(DEATH_CNT) > 2
"""


def two_wheeled(units: DataFrame, marker: str = "MOTORCYCLE") -> DataFrame:
    return units.where(F.col("VEH_BODY_STYL_ID").contains(marker))


def two_wheelers(units: DataFrame, marker: str = "MOTORCYCLE") -> DataFrame:
    """Unit rows whose body style mentions ``marker``, repeats kept, all unit columns."""
    return two_wheeled(units, marker).select(*S.UNITS_COLUMNS)


TWO_WHEELERS_SQL = """
SELECT * FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


def killed_without_airbag() -> Column:
    return (F.col("PRSN_INJRY_SEV_ID") == "KILLED") & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")


def fatal_no_airbag_makes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top makes by (unit, person) pairs of a crash with a killed person whose airbag stayed off."""
    kept_units = units.where(not_in("VEH_MAKE_ID", S.MAKE_SENTINELS))
    killed = persons.where(killed_without_airbag())
    counts = count_pairs([(kept_units, "VEH_MAKE_ID"), (killed, None)])
    return top_k(counts, "count", "VEH_MAKE_ID", k)


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, COUNT(*) AS count
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
  AND u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID
LIMIT 5
"""


def licensed_hit_and_run(units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per (hit-and-run crash, valid licence type held by anyone in it)."""
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y")
    licences = persons.where(valid_licence()).select("CRASH_ID", "DRVR_LIC_TYPE_ID").distinct()
    return semi_join(licences, hit_and_run, "CRASH_ID").select("CRASH_ID", F.lit("Y").alias("VEH_HNR_FL"))


LICENSED_HIT_AND_RUN_SQL = """
SELECT CRASH_ID, 'Y' AS VEH_HNR_FL FROM (
  SELECT DISTINCT p.CRASH_ID, p.DRVR_LIC_TYPE_ID
  FROM crash_persons p
  WHERE p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID AND u.VEH_HNR_FL = 'Y')
)
"""


def known_not_female() -> Column:
    return F.col("PRSN_GNDR_ID").isNotNull() & (F.col("PRSN_GNDR_ID") != "FEMALE")


def non_female_states(persons: DataFrame) -> DataFrame:
    """Licence states ranked by person rows whose gender is known and not female."""
    kept = persons.where(known_not_female() & not_in("DRVR_LIC_STATE_ID", S.LICENCE_STATE_SENTINELS))
    counts = kept.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count"))
    return sort_descending(counts, "count", "DRVR_LIC_STATE_ID")


NON_FEMALE_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS count
FROM crash_persons
WHERE PRSN_GNDR_ID IS NOT NULL AND PRSN_GNDR_ID <> 'FEMALE'
  AND DRVR_LIC_STATE_ID IS NOT NULL AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID
"""


def casualties() -> Column:
    """Injuries plus deaths in a unit; NULL if either is."""
    return F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")


def make_casualties(units: DataFrame) -> DataFrame:
    """Per known make: casualties (injuries plus deaths, a row with either NULL adds nothing) and unit rows."""
    return (
        units.where(not_in("VEH_MAKE_ID", S.MAKE_SENTINELS))
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(casualties()).alias("casualties"), F.count(F.lit(1)).alias("unit_rows"))
    )


def casualty_makes(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by injuries plus deaths."""
    totals = make_casualties(units).select("VEH_MAKE_ID", F.col("casualties").alias("TOT_CASUALTIES_CNT_AGG"))
    return rank_slice(totals, "TOT_CASUALTIES_CNT_AGG", "VEH_MAKE_ID", first, last)


CASUALTY_MAKES_SQL = """
SELECT VEH_MAKE_ID, TOT_CASUALTIES_CNT_AGG FROM (
  SELECT VEH_MAKE_ID, CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS TOT_CASUALTIES_CNT_AGG
  FROM crash_units
  WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY VEH_MAKE_ID
  ORDER BY TOT_CASUALTIES_CNT_AGG DESC NULLS LAST, VEH_MAKE_ID
  LIMIT 3 OFFSET 2
)
"""


def body_style_ethnicity(units: DataFrame, persons: DataFrame) -> DataFrame:
    """The commonest ethnicity per body style over all unit-person pairs of a crash."""
    styled = units.where(not_in("VEH_BODY_STYL_ID", S.BODY_STYLE_SENTINELS))
    people = persons.where(not_in("PRSN_ETHNICITY_ID", S.ETHNICITY_SENTINELS))
    counts = count_pairs([(styled, "VEH_BODY_STYL_ID"), (people, "PRSN_ETHNICITY_ID")])
    return top_per_group(counts, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"
    )


BODY_STYLE_ETHNICITY_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, COUNT(*) AS n
  FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_BODY_STYL_ID IS NOT NULL
    AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID) AS rn FROM pairs
) WHERE rn = 1
"""

ALCOHOL_MARKERS = ("ALCOHOL", "DRINKING")
FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")


def alcohol_flag(markers: Sequence[str] = ALCOHOL_MARKERS) -> Column:
    """Either of the first two contributing factors mentions alcohol."""
    return any_of(FACTOR_COLUMNS, lambda c: contains_any(c, markers))


def alcohol_zip_codes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIP codes by unit-person pairs of crashes where a unit lists alcohol."""
    flagged = units.where(alcohol_flag())
    zipped = persons.where(F.col("DRVR_ZIP").isNotNull())
    counts = count_pairs([(flagged, None), (zipped, "DRVR_ZIP")])
    return top_k(counts, "count", "DRVR_ZIP", k)


ALCOHOL_ZIP_CODES_SQL = """
SELECT p.DRVR_ZIP, COUNT(*) AS count
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_ZIP IS NOT NULL
  AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_1_ID, 'DRINKING')
       OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'DRINKING'))
GROUP BY p.DRVR_ZIP
ORDER BY count DESC, p.DRVR_ZIP
LIMIT 5
"""

SCALE_COLUMNS = ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")


def insured_and_heavily_damaged() -> Column:
    return any_of(SCALE_COLUMNS, damage_above_as_text) & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")


def insured_heavy_damage(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Damage-note and unit pairs of a crash: note mentions NONE, unit insured and heavily damaged."""
    notes = damages.where(F.col("DAMAGED_PROPERTY").contains("NONE")).select("CRASH_ID", "DAMAGED_PROPERTY")
    heavy = units.where(insured_and_heavily_damaged())
    return notes.join(heavy, "CRASH_ID", "inner").select(
        "CRASH_ID", "DAMAGED_PROPERTY", *[c for c in S.UNITS_COLUMNS if c != "CRASH_ID"]
    )


INSURED_HEAVY_DAMAGE_SQL = """
SELECT d.CRASH_ID, d.DAMAGED_PROPERTY, u.* EXCLUDE (CRASH_ID)
FROM crash_damages d JOIN crash_units u ON d.CRASH_ID = u.CRASH_ID
WHERE ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
  AND contains(d.DAMAGED_PROPERTY, 'NONE')
  AND contains(u.FIN_RESP_TYPE_ID, 'INSURANCE')
"""


def speeding_makes(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    states: int = 25,
    colours: int = 10,
    speed_text: str = "SPEED",
) -> DataFrame:
    """Top makes by (charge, person, unit) triples of a crash: speeding charge, licensed
    person, unit of a common colour and licence state.  A charge is speeding when
    its text contains ``speed_text``; pass '' for charges already selected."""
    common = keep_frequent_values(units, "VEH_LIC_STATE_ID", units, states, S.VEHICLE_CODE_SENTINELS)
    common = keep_frequent_values(common, "VEH_COLOR_ID", units, colours, S.VEHICLE_CODE_SENTINELS)
    speeding = charges.where(F.col("CHARGE").contains(speed_text)) if speed_text else charges
    licensed = persons.where(valid_licence())
    counts = count_pairs([(speeding, None), (licensed, None), (common, "VEH_MAKE_ID")])
    return top_k(counts, "count", "VEH_MAKE_ID", k)


SPEEDING_MAKES_SQL = """
WITH states AS (
  SELECT VEH_LIC_STATE_ID FROM crash_units
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID <> 'NA'
  GROUP BY 1 ORDER BY COUNT(*) DESC, VEH_LIC_STATE_ID LIMIT 25
), colours AS (
  SELECT VEH_COLOR_ID FROM crash_units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY COUNT(*) DESC, VEH_COLOR_ID LIMIT 10
)
SELECT u.VEH_MAKE_ID, COUNT(*) AS count
FROM crash_charges c
JOIN crash_persons p ON c.CRASH_ID = p.CRASH_ID
JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID NULLS LAST
LIMIT 5
"""
