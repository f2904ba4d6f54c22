"""The analysis questions answered as worded, where the coded analyses differ.

The coded analyses pair every vehicle with every person of a crash and count
joined rows.  These variants tie each person to their own vehicle (same
``CRASH_ID`` and ``UNIT_NBR``), count each crash or vehicle once, and read a
driver as a person whose type contains ``DRIVER`` (a parameter).  Each keeps
the output columns of its coded counterpart unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.columns import damage_level, is_driver, not_in, valid_licence
from crashlens.operators.joins import anti_join, count_pairs, frequent_values, semi_join
from crashlens.operators.ranking import rank_order, sort_descending, top_k, top_per_group, with_position
from crashlens.plans.analyses import alcohol_flag

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def drivers(persons: DataFrame, marker: str = S.DRIVER_MARKER) -> DataFrame:
    """Person rows of drivers."""
    return persons.where(is_driver("PRSN_TYPE_ID", marker))


def _vehicles_by_make(vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
    """Distinct vehicles for each make in ``crashes``.  They are counted by crash first, so a crash of many is a few rows in the join."""
    by_crash = vehicles.groupBy("CRASH_ID", "VEH_MAKE_ID").agg(F.count("*").alias("_n"))
    return semi_join(by_crash, crashes, "CRASH_ID").groupBy("VEH_MAKE_ID").agg(F.sum("_n").alias("count"))


def fatal_no_airbag_makes_as_asked(units: DataFrame, persons: DataFrame, k: int = 5, marker: str = S.DRIVER_MARKER) -> DataFrame:
    """Top makes by vehicles (each once) in crashes where a driver died with the airbag not deployed."""
    fatal = drivers(persons, marker).where(
        (F.col("PRSN_INJRY_SEV_ID") == "KILLED") & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    ).select("CRASH_ID")
    vehicles = units.where(not_in("VEH_MAKE_ID", S.MAKE_SENTINELS)).select("VEH_MAKE_ID", *UNIT_KEY).distinct()
    counts = _vehicles_by_make(vehicles, fatal)
    return top_k(counts, "count", "VEH_MAKE_ID", k)


FATAL_NO_AIRBAG_MAKES_AS_ASKED_SQL = """
SELECT VEH_MAKE_ID, COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS count
FROM crash_units u
WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
  AND CRASH_ID IN (SELECT CRASH_ID FROM crash_persons
                   WHERE contains(PRSN_TYPE_ID, 'DRIVER') AND PRSN_INJRY_SEV_ID = 'KILLED'
                     AND PRSN_AIRBAG_ID = 'NOT DEPLOYED')
GROUP BY VEH_MAKE_ID
ORDER BY count DESC, VEH_MAKE_ID
LIMIT 5
"""


def licensed_hit_and_run_as_asked(units: DataFrame, persons: DataFrame, marker: str = S.DRIVER_MARKER) -> DataFrame:
    """Hit-and-run vehicles whose own driver holds a valid licence, each once."""
    fled = units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY)
    licensed = drivers(persons, marker).where(valid_licence()).select(*UNIT_KEY)
    return semi_join(fled, licensed, UNIT_KEY).distinct()


LICENSED_HIT_AND_RUN_AS_ASKED_SQL = """
SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR
FROM crash_units u
WHERE u.VEH_HNR_FL = 'Y'
  AND EXISTS (SELECT 1 FROM crash_persons p
              WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND contains(p.PRSN_TYPE_ID, 'DRIVER')
                AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""


def non_female_states_as_asked(persons: DataFrame) -> DataFrame:
    """Licence states ranked by crashes (each once) in which no female was involved."""
    with_female = persons.where(F.col("PRSN_GNDR_ID") == "FEMALE").select("CRASH_ID")
    states = persons.where(not_in("DRVR_LIC_STATE_ID", S.LICENCE_STATE_SENTINELS)).select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct()
    counts = anti_join(states, with_female, "CRASH_ID").groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count"))
    return sort_descending(counts, "count", "DRVR_LIC_STATE_ID")


NON_FEMALE_STATES_AS_ASKED_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) AS count
FROM crash_persons
WHERE DRVR_LIC_STATE_ID IS NOT NULL AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
  AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID
"""


def body_style_ethnicity_as_asked(units: DataFrame, persons: DataFrame) -> DataFrame:
    """The commonest ethnicity per body style, each person paired with their own vehicle."""
    styled = units.where(not_in("VEH_BODY_STYL_ID", S.BODY_STYLE_SENTINELS))
    people = persons.where(not_in("PRSN_ETHNICITY_ID", S.ETHNICITY_SENTINELS))
    counts = count_pairs([(styled, "VEH_BODY_STYL_ID"), (people, "PRSN_ETHNICITY_ID")], on=UNIT_KEY)
    return top_per_group(counts, "VEH_BODY_STYL_ID", "count", "PRSN_ETHNICITY_ID").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"
    )


BODY_STYLE_ETHNICITY_AS_ASKED_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, COUNT(*) AS n
  FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID IS NOT NULL
    AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID) AS rn FROM pairs
) WHERE rn = 1
"""


def alcohol_zip_codes_as_asked(units: DataFrame, persons: DataFrame, k: int = 5, marker: str = S.DRIVER_MARKER) -> DataFrame:
    """Top driver ZIP codes by crashes (each once) where that driver's own vehicle lists alcohol."""
    flagged = units.where(alcohol_flag()).select(*UNIT_KEY)
    zipped = drivers(persons, marker).where(F.col("DRVR_ZIP").isNotNull()).select(*UNIT_KEY, "DRVR_ZIP")
    counts = (
        semi_join(zipped, flagged, UNIT_KEY)
        .select("DRVR_ZIP", "CRASH_ID")
        .distinct()
        .groupBy("DRVR_ZIP")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k(counts, "count", "DRVR_ZIP", k)


ALCOHOL_ZIP_CODES_AS_ASKED_SQL = """
SELECT p.DRVR_ZIP, COUNT(DISTINCT p.CRASH_ID) AS count
FROM crash_persons p
WHERE contains(p.PRSN_TYPE_ID, 'DRIVER') AND p.DRVR_ZIP IS NOT NULL
  AND EXISTS (SELECT 1 FROM crash_units u
              WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
                AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_1_ID, 'DRINKING')
                     OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'DRINKING')))
GROUP BY p.DRVR_ZIP
ORDER BY count DESC, p.DRVR_ZIP
LIMIT 5
"""

NO_DAMAGE_NOTES = ("NONE", "NONE1")


def insured_heavy_damage_as_asked(units: DataFrame, damages: DataFrame, level: int = 4) -> DataFrame:
    """Crashes (each once) with an insured unit damaged above ``level`` and no damaged property noted."""
    heavy = units.where(
        F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
        & ((damage_level("VEH_DMAG_SCL_1_ID") > level) | (damage_level("VEH_DMAG_SCL_2_ID") > level))
    ).select("CRASH_ID").distinct()
    noted = damages.where(not_in("DAMAGED_PROPERTY", NO_DAMAGE_NOTES)).select("CRASH_ID")
    return anti_join(heavy, noted, "CRASH_ID")


INSURED_HEAVY_DAMAGE_AS_ASKED_SQL = """
SELECT DISTINCT CRASH_ID
FROM crash_units
WHERE contains(FIN_RESP_TYPE_ID, 'INSURANCE')
  AND (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1) AS INTEGER) > 4
    OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1) AS INTEGER) > 4)
  AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_damages
                       WHERE DAMAGED_PROPERTY IS NOT NULL AND DAMAGED_PROPERTY NOT IN ('NONE', 'NONE1'))
"""


def state_offences(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Per vehicle licence state: charge rows of the crashes that involve a unit of that state."""
    per_crash = charges.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_charges"))
    states = units.where(not_in("VEH_LIC_STATE_ID", S.VEHICLE_CODE_SENTINELS)).select("CRASH_ID", "VEH_LIC_STATE_ID").distinct()
    return states.join(per_crash, "CRASH_ID").groupBy("VEH_LIC_STATE_ID").agg(F.sum("_charges").alias("offences"))


def state_offence_ranking(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Every vehicle licence state with its offences (charge rows of the crashes that
    involve a unit of the state) and its 1-based rank, most offences first.

    One row per state, a small label domain, so the numbering window runs
    in one task over the per-state totals.
    """
    totals = state_offences(charges, units)
    return with_position(totals, rank_order("offences", "VEH_LIC_STATE_ID"), "rank").select(
        "VEH_LIC_STATE_ID", "offences", F.col("rank").cast("int").alias("rank")
    )


STATE_OFFENCE_RANKING_SQL = """
WITH per_crash AS (SELECT CRASH_ID, COUNT(*) AS n FROM crash_charges GROUP BY CRASH_ID),
states AS (
  SELECT DISTINCT CRASH_ID, VEH_LIC_STATE_ID FROM crash_units
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID <> 'NA'
)
SELECT s.VEH_LIC_STATE_ID, CAST(SUM(c.n) AS BIGINT) AS offences,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(c.n) DESC, s.VEH_LIC_STATE_ID) AS INTEGER) AS rank
FROM states s JOIN per_crash c ON s.CRASH_ID = c.CRASH_ID
GROUP BY s.VEH_LIC_STATE_ID
"""


def speeding_makes_as_asked(
    charges: DataFrame,
    persons: DataFrame,
    units: DataFrame,
    k: int = 5,
    states: int = 25,
    colours: int = 10,
    marker: str = S.DRIVER_MARKER,
) -> DataFrame:
    """Top known makes by vehicles (each once) with a licensed driver, in a crash with a
    speeding charge, of a common colour and a state among those with most offences."""
    top_states = top_k(state_offences(charges, units), "offences", "VEH_LIC_STATE_ID", states).select("VEH_LIC_STATE_ID")
    top_colours = frequent_values(units, "VEH_COLOR_ID", colours, S.VEHICLE_CODE_SENTINELS).select("VEH_COLOR_ID")
    speeding = charges.where(F.col("CHARGE").contains("SPEED")).select("CRASH_ID")
    licensed = drivers(persons, marker).where(valid_licence()).select(*UNIT_KEY)
    kept = (
        units.where(not_in("VEH_MAKE_ID", S.MAKE_SENTINELS))
        .join(F.broadcast(top_states), "VEH_LIC_STATE_ID", "left_semi")
        .join(F.broadcast(top_colours), "VEH_COLOR_ID", "left_semi")
    )
    vehicles = semi_join(kept.select("VEH_MAKE_ID", *UNIT_KEY).distinct(), licensed, UNIT_KEY)
    counts = _vehicles_by_make(vehicles, speeding)
    return top_k(counts, "count", "VEH_MAKE_ID", k)


SPEEDING_MAKES_AS_ASKED_SQL = """
WITH per_crash AS (
  SELECT CRASH_ID, COUNT(*) AS n FROM crash_charges GROUP BY CRASH_ID
), states AS (
  SELECT s.VEH_LIC_STATE_ID FROM (
    SELECT DISTINCT CRASH_ID, VEH_LIC_STATE_ID FROM crash_units
    WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID <> 'NA'
  ) s JOIN per_crash c ON s.CRASH_ID = c.CRASH_ID
  GROUP BY 1 ORDER BY SUM(c.n) DESC, s.VEH_LIC_STATE_ID LIMIT 25
), colours AS (
  SELECT VEH_COLOR_ID FROM crash_units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY COUNT(*) DESC, VEH_COLOR_ID LIMIT 10
)
SELECT u.VEH_MAKE_ID, COUNT(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS count
FROM crash_units u
WHERE u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND EXISTS (SELECT 1 FROM crash_persons p
              WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND contains(p.PRSN_TYPE_ID, 'DRIVER')
                AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
  AND u.CRASH_ID IN (SELECT CRASH_ID FROM crash_charges WHERE contains(CHARGE, 'SPEED'))
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID
LIMIT 5
"""
