"""Crash-level and vehicle-level summaries the extracts lack.

Each summary first reduces rows to the grain it counts (a unit, a person, a
crash) with a grouping, which collapses repeated and re-reported rows on the
map side before any shuffle, and only then joins the reduced tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.columns import is_driver
from crashlens.operators.joins import frequent_values
from crashlens.operators.ranking import rank_order, top_per_group, with_position
from crashlens.plans.analyses import make_casualties

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def _killed() -> F.Column:
    return F.col("PRSN_INJRY_SEV_ID") == "KILLED"


def crash_unit_summary(units: DataFrame) -> DataFrame:
    """Per crash: distinct units and whether any unit fled."""
    per_unit = units.groupBy(*UNIT_KEY).agg(F.bool_or(F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False))).alias("_fled"))
    return per_unit.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units"), F.bool_or("_fled").alias("hit_and_run"))


def crash_person_summary(persons: DataFrame) -> DataFrame:
    """Per crash: distinct persons, killed persons and male deaths (all rows summed)."""
    male_deaths = F.when(F.col("PRSN_GNDR_ID") == "MALE", F.col("DEATH_CNT"))
    per_person = persons.groupBy(*PERSON_KEY).agg(
        F.bool_or(F.coalesce(_killed(), F.lit(False))).alias("_killed"),
        F.sum(male_deaths).alias("_male_deaths"),
    )
    return per_person.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if("_killed").alias("killed"),
        F.coalesce(F.sum("_male_deaths"), F.lit(0)).cast("bigint").alias("male_deaths"),
    )


def crash_charge_summary(charges: DataFrame) -> DataFrame:
    """Per crash: charge rows and those whose text contains SPEED."""
    return charges.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_if(F.coalesce(F.col("CHARGE").contains("SPEED"), F.lit(False))).alias("speed_charges"),
    )


def crash_damage_summary(damages: DataFrame) -> DataFrame:
    return damages.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("damage_notes"))


def combine_crash_summaries(units_part: DataFrame, persons_part: DataFrame, charges_part: DataFrame, damages_part: DataFrame) -> DataFrame:
    """Join per-crash summaries into one row per crash found in units or persons."""
    crashes = units_part.join(persons_part, "CRASH_ID", "full")
    crashes = crashes.join(charges_part, "CRASH_ID", "left").join(damages_part, "CRASH_ID", "left")
    zero = F.lit(0).cast("bigint")
    return crashes.select(
        "CRASH_ID",
        F.coalesce("units", zero).alias("units"),
        F.coalesce("persons", zero).alias("persons"),
        F.coalesce("killed", zero).alias("killed"),
        F.coalesce("male_deaths", zero).alias("male_deaths"),
        F.coalesce("hit_and_run", F.lit(False)).alias("hit_and_run"),
        F.coalesce("charges", zero).alias("charges"),
        F.coalesce("speed_charges", zero).alias("speed_charges"),
        F.coalesce("damage_notes", zero).alias("damage_notes"),
    )


def crash_rollup(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One summary row per crash across the four extracts."""
    return combine_crash_summaries(
        crash_unit_summary(units), crash_person_summary(persons), crash_charge_summary(charges), crash_damage_summary(damages)
    )


CRASH_ROLLUP_SQL = """
WITH u AS (
  SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS units, bool_or(COALESCE(VEH_HNR_FL = 'Y', false)) AS hit_and_run
  FROM crash_units GROUP BY CRASH_ID
), pp AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
         bool_or(COALESCE(PRSN_INJRY_SEV_ID = 'KILLED', false)) AS k,
         SUM(CASE WHEN PRSN_GNDR_ID = 'MALE' THEN DEATH_CNT END) AS md
  FROM crash_persons GROUP BY 1, 2, 3
), p AS (
  SELECT CRASH_ID, COUNT(*) AS persons, COUNT(*) FILTER (WHERE k) AS killed, CAST(COALESCE(SUM(md), 0) AS BIGINT) AS male_deaths
  FROM pp GROUP BY CRASH_ID
), c AS (
  SELECT CRASH_ID, COUNT(*) AS charges, COUNT(*) FILTER (WHERE contains(CHARGE, 'SPEED')) AS speed_charges
  FROM crash_charges GROUP BY CRASH_ID
), d AS (
  SELECT CRASH_ID, COUNT(*) AS damage_notes FROM crash_damages GROUP BY CRASH_ID
)
SELECT COALESCE(u.CRASH_ID, p.CRASH_ID) AS CRASH_ID,
       COALESCE(u.units, 0) AS units, COALESCE(p.persons, 0) AS persons, COALESCE(p.killed, 0) AS killed,
       COALESCE(p.male_deaths, 0) AS male_deaths, COALESCE(u.hit_and_run, false) AS hit_and_run,
       COALESCE(c.charges, 0) AS charges, COALESCE(c.speed_charges, 0) AS speed_charges,
       COALESCE(d.damage_notes, 0) AS damage_notes
FROM u FULL JOIN p ON u.CRASH_ID = p.CRASH_ID
LEFT JOIN c ON c.CRASH_ID = COALESCE(u.CRASH_ID, p.CRASH_ID)
LEFT JOIN d ON d.CRASH_ID = COALESCE(u.CRASH_ID, p.CRASH_ID)
"""

UNIT_DRIVER_UNIT_COLUMNS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL", "VEH_LIC_STATE_ID", "VEH_COLOR_ID"]
UNIT_DRIVER_PERSON_COLUMNS = ["PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP"]


def unit_drivers(units: DataFrame, persons: DataFrame, marker: str = S.DRIVER_MARKER) -> DataFrame:
    """Each vehicle with its own driver; exact repeats collapse, conflicting versions pair up."""
    vehicles = units.select(*UNIT_KEY, *UNIT_DRIVER_UNIT_COLUMNS).distinct()
    drivers = persons.where(is_driver("PRSN_TYPE_ID", marker)).select(*PERSON_KEY, *UNIT_DRIVER_PERSON_COLUMNS).distinct()
    return vehicles.join(drivers, UNIT_KEY, "inner").select(*PERSON_KEY, *UNIT_DRIVER_UNIT_COLUMNS, *UNIT_DRIVER_PERSON_COLUMNS)


UNIT_DRIVERS_SQL = """
SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, p.PRSN_NBR, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, u.VEH_HNR_FL,
       u.VEH_LIC_STATE_ID, u.VEH_COLOR_ID, p.PRSN_INJRY_SEV_ID, p.PRSN_AIRBAG_ID, p.DRVR_LIC_TYPE_ID,
       p.DRVR_LIC_STATE_ID, p.DRVR_ZIP
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE contains(p.PRSN_TYPE_ID, 'DRIVER')
"""


def injury_severity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct persons per (body style of their own vehicle, injury severity)."""
    styles = units.select(*UNIT_KEY, "VEH_BODY_STYL_ID").distinct()
    people = persons.select(*PERSON_KEY, "PRSN_INJRY_SEV_ID").distinct()
    paired = people.join(styles, UNIT_KEY, "inner").select("VEH_BODY_STYL_ID", "PRSN_INJRY_SEV_ID", *PERSON_KEY).distinct()
    return paired.groupBy("VEH_BODY_STYL_ID", "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("persons"))


INJURY_SEVERITY_BY_BODY_STYLE_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_INJRY_SEV_ID, COUNT(DISTINCT (p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR)) AS persons
FROM crash_persons p JOIN crash_units u ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY 1, 2
"""


def crash_size_distribution(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes, persons and killed persons per number of vehicles in the crash."""
    sizes = units.select(*UNIT_KEY).distinct().groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units"))
    per_person = persons.groupBy(*PERSON_KEY).agg(F.bool_or(F.coalesce(_killed(), F.lit(False))).alias("_killed"))
    people = per_person.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_persons"), F.count_if("_killed").alias("_killed"))
    return sizes.join(people, "CRASH_ID", "left").groupBy("units").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(F.sum("_persons"), F.lit(0)).cast("bigint").alias("persons"),
        F.coalesce(F.sum("_killed"), F.lit(0)).cast("bigint").alias("killed"),
    )


CRASH_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS units FROM crash_units GROUP BY 1),
pp AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or(COALESCE(PRSN_INJRY_SEV_ID = 'KILLED', false)) AS k
  FROM crash_persons GROUP BY 1, 2, 3
), p AS (SELECT CRASH_ID, COUNT(*) AS n, COUNT(*) FILTER (WHERE k) AS kn FROM pp GROUP BY 1)
SELECT s.units, COUNT(*) AS crashes, CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS persons,
       CAST(COALESCE(SUM(p.kn), 0) AS BIGINT) AS killed
FROM s LEFT JOIN p ON s.CRASH_ID = p.CRASH_ID
GROUP BY s.units
"""


def unit_person_count_check(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each count column: unit rows checked, agreeing with and differing from the sum over their people."""
    sums = persons.distinct().groupBy(*UNIT_KEY).agg(*[F.sum(c).alias(f"_p_{c}") for c in S.COUNT_COLUMNS])
    checked = units.distinct().select(*UNIT_KEY, *S.COUNT_COLUMNS).join(sums, UNIT_KEY, "left")
    aggs = []
    for c in S.COUNT_COLUMNS:
        unit_value = F.col(c)
        people_value = F.coalesce(F.col(f"_p_{c}"), F.lit(0))
        aggs += [
            F.count(unit_value).alias(f"{c}__checked"),
            F.count_if(unit_value == people_value).alias(f"{c}__agree"),
            F.count_if(unit_value.isNull()).alias(f"{c}__null"),
        ]
    wide = checked.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("count_column"),
            F.col(f"{c}__checked").alias("checked"),
            F.col(f"{c}__agree").alias("agree"),
            (F.col(f"{c}__checked") - F.col(f"{c}__agree")).alias("disagree"),
            F.col(f"{c}__null").alias("null_units"),
        )
        for c in S.COUNT_COLUMNS
    ]
    return wide.select(F.inline(F.array(*rows)))


UNIT_PERSON_COUNT_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS count_column, COUNT(u.{c}) AS checked,
       COUNT(*) FILTER (WHERE u.{c} = COALESCE(s.v, 0)) AS agree,
       COUNT(u.{c}) - COUNT(*) FILTER (WHERE u.{c} = COALESCE(s.v, 0)) AS disagree,
       COUNT(*) FILTER (WHERE u.{c} IS NULL) AS null_units
FROM (SELECT DISTINCT * FROM crash_units) u
LEFT JOIN (SELECT CRASH_ID, UNIT_NBR, SUM({c}) AS v FROM (SELECT DISTINCT * FROM crash_persons) GROUP BY 1, 2) s
  ON u.CRASH_ID = s.CRASH_ID AND u.UNIT_NBR = s.UNIT_NBR"""
    for c in S.COUNT_COLUMNS
)


def casualty_make_ranking(units: DataFrame) -> DataFrame:
    """Every known make with its casualties, unit rows and 1-based rank.

    Makes are a small label domain, so the ranking window runs in one task
    over the per-make totals, after the aggregation has shrunk the data.
    """
    totals = make_casualties(units)
    return with_position(totals, rank_order("casualties", "VEH_MAKE_ID"), "rank").select(
        "VEH_MAKE_ID", "casualties", "unit_rows", F.col("rank").cast("int").alias("rank")
    )


CASUALTY_MAKE_RANKING_SQL = """
SELECT VEH_MAKE_ID, casualties, unit_rows,
       CAST(ROW_NUMBER() OVER (ORDER BY casualties DESC NULLS LAST, VEH_MAKE_ID) AS INTEGER) AS rank
FROM (
  SELECT VEH_MAKE_ID, CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties, COUNT(*) AS unit_rows
  FROM crash_units
  WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1
)
"""


def casualty_rate_by_make(units: DataFrame) -> DataFrame:
    """Casualties per unit row for every known make, beside the totals.

    Totals favour common makes; the rate per unit row compares makes by how
    badly their crashes go rather than by how many of them crash.  A row
    with either count NULL adds nothing to the casualties, as in the
    analyses; the rate divides by all unit rows of the make.
    """
    totals = make_casualties(units)
    return totals.select(
        "VEH_MAKE_ID",
        "unit_rows",
        "casualties",
        (F.col("casualties").cast("double") / F.col("unit_rows")).alias("casualties_per_unit"),
    )


CASUALTY_RATE_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, COUNT(*) AS unit_rows, CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties,
       CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS DOUBLE) / COUNT(*) AS casualties_per_unit
FROM crash_units
WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')
GROUP BY 1
"""


def top_makes_per_body_style(units: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` commonest makes within each body style."""
    counts = (
        units.where(F.col("VEH_BODY_STYL_ID").isNotNull() & F.col("VEH_MAKE_ID").isNotNull())
        .groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("unit_rows"))
    )
    ranked = top_per_group(counts, "VEH_BODY_STYL_ID", "unit_rows", "VEH_MAKE_ID", n, position="position")
    return ranked.select("VEH_BODY_STYL_ID", "VEH_MAKE_ID", "unit_rows", F.col("position").cast("int").alias("position"))


TOP_MAKES_PER_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, unit_rows, CAST(position AS INTEGER) AS position FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY unit_rows DESC, VEH_MAKE_ID) AS position
  FROM (SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, COUNT(*) AS unit_rows FROM crash_units
        WHERE VEH_BODY_STYL_ID IS NOT NULL AND VEH_MAKE_ID IS NOT NULL GROUP BY 1, 2)
) WHERE position <= 3
"""


def frequent_unit_states(units: DataFrame, k: int = 25) -> DataFrame:
    return frequent_values(units, "VEH_LIC_STATE_ID", k, S.VEHICLE_CODE_SENTINELS)


FREQUENT_UNIT_STATES_SQL = """
SELECT VEH_LIC_STATE_ID, COUNT(*) AS unit_rows FROM crash_units
WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID <> 'NA'
GROUP BY 1 ORDER BY unit_rows DESC, VEH_LIC_STATE_ID LIMIT 25
"""


def frequent_unit_colours(units: DataFrame, k: int = 10) -> DataFrame:
    return frequent_values(units, "VEH_COLOR_ID", k, S.VEHICLE_CODE_SENTINELS)


FREQUENT_UNIT_COLOURS_SQL = """
SELECT VEH_COLOR_ID, COUNT(*) AS unit_rows FROM crash_units
WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
GROUP BY 1 ORDER BY unit_rows DESC, VEH_COLOR_ID LIMIT 10
"""


def speeding_charges_by_licence_state(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charges and speeding charges per licence state of the charged person.

    Each side is reduced per person key first (charges to counts, persons to
    their distinct versions per state), so a person charged many times is
    not paired row by row.
    """
    speeding = F.coalesce(F.col("CHARGE").contains("SPEED"), F.lit(False))
    per_person = (
        charges.where(F.col("UNIT_NBR").isNotNull() & F.col("PRSN_NBR").isNotNull())
        .groupBy(*PERSON_KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(speeding).alias("_speed"))
    )
    versions = persons.distinct().groupBy(*PERSON_KEY, "DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("_v"))
    return per_person.join(versions, PERSON_KEY, "inner").groupBy("DRVR_LIC_STATE_ID").agg(
        F.sum(F.col("_n") * F.col("_v")).alias("charges"),
        F.sum(F.col("_speed") * F.col("_v")).alias("speed_charges"),
    )


SPEEDING_CHARGES_BY_LICENCE_STATE_SQL = """
SELECT p.DRVR_LIC_STATE_ID, COUNT(*) AS charges, COUNT(*) FILTER (WHERE contains(c.CHARGE, 'SPEED')) AS speed_charges
FROM crash_charges c
JOIN (SELECT DISTINCT * FROM crash_persons) p
  ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
GROUP BY 1
"""

ALL_FACTOR_COLUMNS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]


def contributing_factor_counts(units: DataFrame) -> DataFrame:
    """Vehicles and crashes listing each contributing factor in any factor column."""
    factors = units.select(*UNIT_KEY, *ALL_FACTOR_COLUMNS).unpivot(UNIT_KEY, ALL_FACTOR_COLUMNS, "_slot", "factor")
    listed = factors.where(F.col("factor").isNotNull()).select("factor", *UNIT_KEY).distinct()
    per_crash = listed.groupBy("factor", "CRASH_ID").agg(F.count(F.lit(1)).alias("_units"))
    return per_crash.groupBy("factor").agg(F.sum("_units").alias("units"), F.count(F.lit(1)).alias("crashes"))


CONTRIBUTING_FACTOR_COUNTS_SQL = """
WITH f AS (
  SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS factor FROM crash_units
  UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM crash_units
  UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_P1_ID FROM crash_units
)
SELECT factor, COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS units, COUNT(DISTINCT CRASH_ID) AS crashes
FROM f WHERE factor IS NOT NULL GROUP BY factor
"""


def hit_and_run_by_vehicle_state(units: DataFrame) -> DataFrame:
    """Vehicles, hit-and-run vehicles and their share per vehicle licence state."""
    per_unit = units.groupBy("VEH_LIC_STATE_ID", *UNIT_KEY).agg(
        F.bool_or(F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False))).alias("_fled")
    )
    return per_unit.groupBy("VEH_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count_if("_fled").alias("hit_and_run_units")
    ).withColumn("share", F.col("hit_and_run_units").cast("double") / F.col("units"))


HIT_AND_RUN_BY_VEHICLE_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, COUNT(*) AS units, COUNT(*) FILTER (WHERE fled) AS hit_and_run_units,
       CAST(COUNT(*) FILTER (WHERE fled) AS DOUBLE) / COUNT(*) AS share
FROM (SELECT VEH_LIC_STATE_ID, CRASH_ID, UNIT_NBR, bool_or(COALESCE(VEH_HNR_FL = 'Y', false)) AS fled
      FROM crash_units GROUP BY 1, 2, 3)
GROUP BY 1
"""


def killed_by_restraint(persons: DataFrame) -> DataFrame:
    """Persons, killed persons and the killed share per restraint use and airbag state."""
    per_person = persons.groupBy("PRSN_REST_ID", "PRSN_AIRBAG_ID", *PERSON_KEY).agg(
        F.bool_or(F.coalesce(_killed(), F.lit(False))).alias("_killed")
    )
    return per_person.groupBy("PRSN_REST_ID", "PRSN_AIRBAG_ID").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("_killed").alias("killed")
    ).withColumn("killed_share", F.col("killed").cast("double") / F.col("persons"))


KILLED_BY_RESTRAINT_SQL = """
SELECT PRSN_REST_ID, PRSN_AIRBAG_ID, COUNT(*) AS persons, COUNT(*) FILTER (WHERE k) AS killed,
       CAST(COUNT(*) FILTER (WHERE k) AS DOUBLE) / COUNT(*) AS killed_share
FROM (SELECT PRSN_REST_ID, PRSN_AIRBAG_ID, CRASH_ID, UNIT_NBR, PRSN_NBR,
             bool_or(COALESCE(PRSN_INJRY_SEV_ID = 'KILLED', false)) AS k
      FROM crash_persons GROUP BY 1, 2, 3, 4, 5)
GROUP BY 1, 2
"""


def licence_codes_by_class(persons: DataFrame, endorsements: DataFrame, restrictions: DataFrame, marker: str = S.DRIVER_MARKER) -> DataFrame:
    """Vehicles per (driver licence class, endorsement or restriction code)."""
    classes = persons.where(is_driver("PRSN_TYPE_ID", marker)).select(*UNIT_KEY, "DRVR_LIC_CLS_ID").distinct()
    codes = (
        endorsements.select(*UNIT_KEY, F.lit("endorsement").alias("kind"), F.col("DRVR_LIC_ENDORS_ID").alias("code"))
        .unionByName(restrictions.select(*UNIT_KEY, F.lit("restriction").alias("kind"), F.col("DRVR_LIC_RESTRIC_ID").alias("code")))
        .distinct()
    )
    return (
        codes.join(classes, UNIT_KEY, "inner")
        .groupBy("DRVR_LIC_CLS_ID", "kind", "code")
        .agg(F.count(F.lit(1)).alias("units"))
    )


LICENCE_CODES_BY_CLASS_SQL = """
WITH cls AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_CLS_ID FROM crash_persons WHERE contains(PRSN_TYPE_ID, 'DRIVER')
), codes AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, 'endorsement' AS kind, DRVR_LIC_ENDORS_ID AS code FROM crash_endorsements
  UNION
  SELECT DISTINCT CRASH_ID, UNIT_NBR, 'restriction', DRVR_LIC_RESTRIC_ID FROM crash_restrictions
)
SELECT cls.DRVR_LIC_CLS_ID, codes.kind, codes.code, COUNT(*) AS units
FROM codes JOIN cls ON codes.CRASH_ID = cls.CRASH_ID AND codes.UNIT_NBR = cls.UNIT_NBR
GROUP BY 1, 2, 3
"""
