"""Bounded-memory estimates for very large tables: distinct counts, frequent
values and quantiles, each with a stated error bound.

All of them are sketches: summaries of fixed size that are filled in parallel
and then merged, so a group's state doesn't grow with its rows or its distinct
values.  On small tables the distinct counts and frequent values are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import digit_age, valid_vin

# A sketch keeps up to 2^14 hashes: exact below that many values, and within 0.8% (one deviation) above.
SKETCH_LOG_SIZE = 14


def estimated_distinct(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Distinct ``value`` per ``group`` (NULL a group), from one theta sketch per group, in one scan and one shuffle."""
    sketch = F.theta_sketch_agg(F.col(value), F.lit(SKETCH_LOG_SIZE))
    return df.groupBy(group).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name))


def approx_distinct_crashes_by_licence_state(persons: DataFrame) -> DataFrame:
    """Estimated distinct crashes per driver licence state (NULL and placeholders are groups)."""
    return estimated_distinct(persons.select("DRVR_LIC_STATE_ID", "CRASH_ID"), "DRVR_LIC_STATE_ID", "CRASH_ID", "crashes_estimate")


EXACT_DISTINCT_CRASHES_BY_LICENCE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(COUNT(DISTINCT CRASH_ID) AS DOUBLE) AS crashes_estimate
FROM crash_persons GROUP BY 1
"""


def approx_distinct_vehicles_by_make(units: DataFrame) -> DataFrame:
    """Estimated distinct valid VINs per known make."""
    vins = units.where(F.col("VEH_MAKE_ID").isNotNull() & valid_vin("VIN")).select("VEH_MAKE_ID", "VIN")
    return estimated_distinct(vins, "VEH_MAKE_ID", "VIN", "vehicles_estimate")


EXACT_DISTINCT_VEHICLES_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(DISTINCT VIN) AS DOUBLE) AS vehicles_estimate
FROM crash_units
WHERE VEH_MAKE_ID IS NOT NULL AND regexp_matches(VIN, '^[A-HJ-NPR-Z0-9]{17}$')
  AND VIN <> repeat(substr(VIN, 1, 1), 17)
GROUP BY 1
"""


# Values a frequency sketch keeps.  Exact up to so many; beyond, counts are at most 0.03% of all rows too high, never too low.
TRACKED_VALUES = 10_000
# Sketches are merged in so many groups first, as one task would take long to merge those of very many partitions.
MERGE_GROUPS = 256


def approx_frequent_makes(units: DataFrame, share: float = 0.01) -> DataFrame:
    """Makes holding at least ``share`` of all unit rows, with their estimated row counts.

    One scan and bounded memory, however many distinct makes there are.  No such make is
    missed; one that has up to 0.03% of all rows less may be reported too.
    """
    tracked = F.lit(TRACKED_VALUES)
    partial = units.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.call_function("approx_top_k_accumulate", F.col("VEH_MAKE_ID"), tracked).alias("_sketch")
    )
    merged = partial.groupBy(F.lit("all").alias("_all")).agg(F.sum("_rows").alias("_total"), F.call_function("approx_top_k_combine", F.col("_sketch"), tracked).alias("_sketch"))
    most = F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(min(TRACKED_VALUES, int(1.1 / share) + 2)))
    found = merged.select("_total", F.explode(most).alias("_make")).where(F.col("_make.item").isNotNull() & (F.col("_make.count") >= F.lit(share) * F.col("_total")))
    return found.select(F.col("_make.item").alias("VEH_MAKE_ID"), F.col("_make.count").cast("double").alias("rows_estimate"))


APPROX_FREQUENT_MAKES_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(*) AS DOUBLE) AS rows_estimate
FROM crash_units WHERE VEH_MAKE_ID IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM crash_units)
"""

# Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_age_quartiles_by_severity(persons: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact age counts and sketched quartiles of age per injury severity."""
    ages = persons.select("PRSN_INJRY_SEV_ID", digit_age("PRSN_AGE").alias("_age")).where(F.col("_age").isNotNull())
    q = F.percentile_approx("_age", [0.25, 0.5, 0.75], accuracy)
    return ages.groupBy("PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "PRSN_INJRY_SEV_ID",
        "n",
        F.col("_q")[0].cast("int").alias("q1"),
        F.col("_q")[1].cast("int").alias("median"),
        F.col("_q")[2].cast("int").alias("q3"),
    )
