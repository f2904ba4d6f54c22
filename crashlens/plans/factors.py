"""Contributing factors that occur together in crashes more often than chance."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import cut_lineage

FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
NO_FACTOR = ("NA", "NONE")


def crash_factors(units: DataFrame) -> DataFrame:
    """(factors): the distinct factors of each crash that has any."""
    found = F.array_distinct(F.flatten(F.array(*[F.collect_set(c) for c in FACTOR_COLUMNS])))
    named = F.array_except(found, F.array(*[F.lit(x) for x in NO_FACTOR]))
    return units.groupBy("CRASH_ID").agg(named.alias("factors")).where(F.size("factors") > 0).select("factors")


def contributing_factor_rules(spark: SparkSession, units: DataFrame, support: float = 0.01) -> DataFrame:
    """For each set of factors found in at least ``support`` of the crashes that have any, and each factor in it:
    how often it comes with the set's others (confidence), and how many times as often as in all crashes (lift)."""
    crashes = cut_lineage(spark, crash_factors(units))
    total = crashes.count()
    # Slightly less than asked, so that rounding drops no set at the limit; the last filter is exact.
    rules = FPGrowth(itemsCol="factors", minSupport=support * (1 - 1e-9), minConfidence=0.0).fit(crashes).associationRules
    return rules.select(
        F.sort_array("antecedent").alias("given"),
        F.element_at("consequent", 1).alias("factor"),
        F.round(F.col("support") * total).cast("long").alias("crashes"),
        "confidence",
        "lift",
    ).where(F.col("crashes") / total >= support)
