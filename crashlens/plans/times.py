"""When crashes happen: weekday and hour, days with unusually many, and vehicles that crash again.

Clerks report the time of a crash, sometimes more than once; the latest report
counts.  Times are wall-clock times, and no time zone is applied to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.columns import any_of, contains_any, valid_vin

DRINKING_MARKERS = ("ALCOHOL", "DRINKING")


def crash_times(times: DataFrame) -> DataFrame:
    """(CRASH_ID, time): each crash's time by its latest report.

    A report without a date is older than all others; of equally late ones, the later crash time counts."""
    report = F.struct(*[F.col(c).cast("timestamp_ntz").alias(c) for c in ("REPORTED_TIME", "CRASH_TIME")])
    known = times.where(F.col("CRASH_TIME").isNotNull() & F.col("CRASH_ID").isNotNull())
    return known.groupBy("CRASH_ID").agg(F.max(report).alias("_last")).select("CRASH_ID", F.col("_last.CRASH_TIME").alias("time"))


LATEST_TIMES_SQL = """
latest AS (
  SELECT CRASH_ID, CRASH_TIME AS time FROM crash_times WHERE CRASH_TIME IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY REPORTED_TIME DESC NULLS LAST, CRASH_TIME DESC) = 1
)
"""


def crash_time_profile(times: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes, deadly crashes and alcohol crashes for each weekday (1 is Monday) and hour, all 168 of them."""
    fatal = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID").distinct().withColumn("fatal", F.lit(1))
    drinking = any_of(("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"), lambda c: contains_any(c, DRINKING_MARKERS))
    alcohol = units.where(drinking).select("CRASH_ID").distinct().withColumn("alcohol", F.lit(1))
    slot = (F.weekday("time") * 24 + F.hour("time")).cast("long").alias("id")
    counts = crash_times(times).join(fatal, "CRASH_ID", "left").join(alcohol, "CRASH_ID", "left").groupBy(slot).agg(
        F.count("*").alias("crashes"), F.count("fatal").alias("fatal_crashes"), F.count("alcohol").alias("alcohol_crashes")
    )
    return times.sparkSession.range(7 * 24).join(counts, "id", "left").select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("crashes", "fatal_crashes", "alcohol_crashes")],
    )


CRASH_TIME_PROFILE_SQL = f"""
WITH {LATEST_TIMES_SQL}, slots AS (
  SELECT d.range AS weekday, h.range AS hour FROM range(1, 8) d, range(24) h
)
SELECT s.weekday, s.hour, COUNT(CRASH_ID) AS crashes,
  COUNT(CRASH_ID) FILTER (CRASH_ID IN (SELECT CRASH_ID FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')) AS fatal_crashes,
  COUNT(CRASH_ID) FILTER (CRASH_ID IN (SELECT CRASH_ID FROM crash_units
    WHERE regexp_matches(CONTRIB_FACTR_1_ID, 'ALCOHOL|DRINKING') OR regexp_matches(CONTRIB_FACTR_2_ID, 'ALCOHOL|DRINKING'))) AS alcohol_crashes
FROM slots s LEFT JOIN latest ON isodow(time) = s.weekday AND hour(time) = s.hour
GROUP BY ALL
"""


def crash_surge_days(times: DataFrame, factor: float = 1.5, days: int = 28) -> DataFrame:
    """Each day's crashes beside the daily mean of the ``days`` days before, and whether they exceed ``factor`` times that.

    The window runs over one row a day, so its single task stays small however many crashes there are."""
    daily = crash_times(times).groupBy(F.to_date("time").alias("crash_date")).agg(F.count("*").alias("crashes"))
    by_day = Window.orderBy(F.datediff("crash_date", F.lit("1970-01-01").cast("date")))
    before = F.coalesce(F.sum("crashes").over(by_day.rangeBetween(-days, -1)), F.lit(0)) / days
    first = F.min("crash_date").over(by_day.rangeBetween(Window.unboundedPreceding, 0))
    usual = F.when(F.datediff("crash_date", first) >= days, before)
    return daily.select("crash_date", "crashes", usual.alias("usual")).withColumn("surge", F.col("crashes") > factor * F.col("usual"))


CRASH_SURGE_DAYS_SQL = f"""
WITH {LATEST_TIMES_SQL}, daily AS (
  SELECT CAST(time AS DATE) AS crash_date, COUNT(*) AS crashes FROM latest GROUP BY 1
), compared AS (
  SELECT d.crash_date, d.crashes,
    CASE WHEN d.crash_date >= (SELECT MIN(crash_date) FROM daily) + 28 THEN
      (SELECT COALESCE(SUM(b.crashes), 0) FROM daily b WHERE b.crash_date BETWEEN d.crash_date - 28 AND d.crash_date - 1) / 28.0 END AS usual
  FROM daily d
)
SELECT *, crashes > 1.5 * usual AS surge FROM compared
"""


def repeat_vehicle_crashes(units: DataFrame, times: DataFrame) -> DataFrame:
    """Each further crash of a vehicle with a valid VIN: the crash before it, the full hours since, and its number.

    Crashes are put in order for each VIN and day, so that one VIN on very many rows is spread over
    tasks.  What a day takes over from the VIN's days before, their count and last crash, comes from a
    table of one row per VIN and day."""
    seen = units.where(valid_vin("VIN") & F.col("VIN").isNotNull()).select("VIN", "CRASH_ID").distinct()
    timed = seen.join(crash_times(times), "CRASH_ID").select("VIN", F.to_date("time").alias("_day"), F.struct("time", "CRASH_ID").alias("_crash"))
    of_day = Window.partitionBy("VIN", "_day").orderBy("_crash")
    # The null tests leave nothing to add for the join below, so both its sides share one shuffle.
    ordered = timed.where(F.col("_day").isNotNull()).select(
        "VIN", "_day", "_crash",
        F.row_number().over(of_day).alias("_number"),
        F.lag("_crash").over(of_day).alias("_previous"),
        F.lead("_crash").over(of_day).isNull().alias("_ends_day"),
    )
    by_day = Window.partitionBy("VIN").orderBy("_day")
    carried = ordered.where("_ends_day").select(
        "VIN", "_day",
        F.sum("_number").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lag("_crash").over(by_day).alias("_last_earlier"),
    )
    previous = F.coalesce("_previous", "_last_earlier")
    since = F.col("_crash.time") - previous["time"]
    hours = F.extract(F.lit("DAY"), since) * 24 + F.extract(F.lit("HOUR"), since)
    number = F.col("_number") + F.coalesce("_earlier", F.lit(0))
    return ordered.join(carried.where("_earlier > 0"), ["VIN", "_day"], "left").where(previous.isNotNull()).select(
        "VIN", "_crash.CRASH_ID", previous["CRASH_ID"].alias("previous_crash_id"), hours.cast("long").alias("hours_since"), number.cast("long").alias("crash_number")
    )


REPEAT_VEHICLE_CRASHES_SQL = f"""
WITH {LATEST_TIMES_SQL}, seen AS (
  SELECT DISTINCT VIN, CRASH_ID FROM crash_units
  WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{{17}}') AND VIN <> repeat(substr(VIN, 1, 1), 17)
)
SELECT VIN, CRASH_ID, lag(CRASH_ID) OVER w AS previous_crash_id,
  CAST(floor(date_diff('second', lag(time) OVER w, time) / 3600) AS BIGINT) AS hours_since, row_number() OVER w AS crash_number
FROM seen JOIN latest USING (CRASH_ID)
WINDOW w AS (PARTITION BY VIN ORDER BY time, CRASH_ID)
QUALIFY crash_number > 1
"""
