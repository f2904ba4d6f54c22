"""Person records fit for publishing: nobody in them can be singled out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
HIDDEN_ZIP = "***"


def age_band(age: Column) -> Column:
    """Ten years a band, '90+' for the oldest, 'UNKNOWN' for what is no age."""
    low = F.floor(age.try_cast("int") / 10) * 10
    band = F.when(low >= 90, F.lit("90+")).otherwise(F.concat_ws("-", low.cast("string"), (low + 9).cast("string")))
    return F.when(age.rlike(r"^[0-9]{1,3}\z"), band).otherwise(F.lit("UNKNOWN"))


def _common(records: DataFrame, least: int) -> DataFrame:
    """Combinations of traits that at least ``least`` persons share."""
    return records.select("traits", "person").distinct().groupBy("traits").agg(F.count("*").alias("_n")).where(F.col("_n") >= least).select("traits")


def deidentified_persons(persons: DataFrame, least: int = 5) -> DataFrame:
    """Each distinct person record without keys, with a coarse age and ZIP area.

    Where fewer than ``least`` persons share age band, gender, ethnicity and ZIP area, the area is
    hidden; records that are still rare after that are withheld.  NULL traits equal each other."""
    records = persons.select(*PERSON_KEY, "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "DRVR_ZIP", "PRSN_INJRY_SEV_ID").distinct()
    area = F.when(F.col("DRVR_ZIP").rlike(r"^[0-9]{5}\z"), F.substring("DRVR_ZIP", 1, 3)).otherwise(F.lit(HIDDEN_ZIP))
    traits = F.struct(age_band(F.col("PRSN_AGE")).alias("age_band"), F.col("PRSN_GNDR_ID").alias("gender"), F.col("PRSN_ETHNICITY_ID").alias("ethnicity"), area.alias("zip3"))
    coarse = records.select(F.struct(*PERSON_KEY).alias("person"), traits.alias("traits"), F.col("PRSN_INJRY_SEV_ID").alias("severity"))
    marked = coarse.join(_common(coarse, least).withColumn("_common", F.lit(True)), "traits", "left")
    hidden = marked.withColumn("traits", F.when(F.col("_common"), F.col("traits")).otherwise(F.col("traits").withField("zip3", F.lit(HIDDEN_ZIP))))
    return hidden.join(_common(hidden, least), "traits", "left_semi").select("traits.*", "severity")


DEIDENTIFIED_PERSONS_SQL = """
WITH records AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_AGE, PRSN_GNDR_ID AS gender, PRSN_ETHNICITY_ID AS ethnicity, DRVR_ZIP, PRSN_INJRY_SEV_ID AS severity
  FROM crash_persons
), coarse AS (
  SELECT *, (CRASH_ID, UNIT_NBR, PRSN_NBR) AS person,
    CASE WHEN PRSN_AGE IS NULL OR NOT regexp_full_match(PRSN_AGE, '[0-9]{1,3}') THEN 'UNKNOWN'
      WHEN TRY_CAST(PRSN_AGE AS INT) >= 90 THEN '90+'
      ELSE (TRY_CAST(PRSN_AGE AS INT) // 10 * 10) || '-' || (TRY_CAST(PRSN_AGE AS INT) // 10 * 10 + 9) END AS age_band,
    CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}') THEN substr(DRVR_ZIP, 1, 3) ELSE '***' END AS area
  FROM records
), sizes AS (
  SELECT age_band, gender, ethnicity, area, COUNT(DISTINCT person) AS n FROM coarse GROUP BY ALL
), hidden AS (
  SELECT c.person, c.age_band, c.gender, c.ethnicity, CASE WHEN s.n < 5 THEN '***' ELSE c.area END AS zip3, c.severity
  FROM coarse c JOIN sizes s ON c.age_band = s.age_band AND c.area = s.area
    AND c.gender IS NOT DISTINCT FROM s.gender AND c.ethnicity IS NOT DISTINCT FROM s.ethnicity
), kept AS (
  SELECT age_band, gender, ethnicity, zip3 FROM hidden GROUP BY ALL HAVING COUNT(DISTINCT person) >= 5
)
SELECT h.age_band, h.gender, h.ethnicity, h.zip3, h.severity
FROM hidden h JOIN kept k ON h.age_band = k.age_band AND h.zip3 = k.zip3
  AND h.gender IS NOT DISTINCT FROM k.gender AND h.ethnicity IS NOT DISTINCT FROM k.ethnicity
"""
