"""Charge texts: cleaning case, spacing and Unicode form, and sorting charges
into offence kinds.

Charge text repeats heavily, so each job first reduces the charges to one
row per distinct raw text (a map-side combined aggregation) and runs the
Unicode folding, the one step Spark has no built-in for, only on those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import normal_text
from crashlens.plans.analyses import speeding_makes



def raw_charge_texts(charges: DataFrame) -> DataFrame:
    """One row per distinct non-NULL charge text with its row count and normal form."""
    per_text = (
        charges.where(F.col("CHARGE").isNotNull())
        .groupBy("CHARGE")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return per_text.withColumn("charge_normal", normal_text("CHARGE"))


def normalized_charge_counts(charges: DataFrame) -> DataFrame:
    """Charge rows per cleaned text, with the raw variants folded into it and the
    speeding counts as the case-sensitive test and the cleaned test see them."""
    texts = raw_charge_texts(charges)
    return texts.groupBy("charge_normal").agg(
        F.sum("_rows").alias("charge_rows"),
        F.count(F.lit(1)).alias("raw_variants"),
        F.coalesce(F.sum(F.when(F.col("CHARGE").contains("SPEED"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("speed_as_coded"),
        F.coalesce(F.sum(F.when(F.col("charge_normal").contains("SPEED"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("speed_normalized"),
    )


# Words that mark each offence kind in cleaned charge text, English and Spanish,
# tried in this order; the first kind whose words appear wins.
OFFENCE_WORDS = (
    ("speeding", ("SPEED", "VELOCIDAD", "RACING")),
    ("alcohol", ("DWI", "DUI", "INTOXICATED", "ALCOHOL", "OPEN CONTAINER", "DRUNK", "EBRI")),
    ("licence", ("LICENSE", "LICENCE", "LICENCIA", "UNLICENSED")),
    ("insurance", ("INSURANCE", "FINANCIAL RESPONSIBILITY", "SEGURO")),
)
OFFENCE_KINDS = tuple(kind for kind, _ in OFFENCE_WORDS) + ("other",)


def offence_kind(normal: Column) -> Column:
    """The offence kind of a cleaned charge text; 'other' when no kind's words appear."""
    expr = F.lit("other")
    for kind, words in reversed(OFFENCE_WORDS):
        hit = F.lit(False)
        for w in words:
            hit = hit | normal.contains(w)
        expr = F.when(F.coalesce(hit, F.lit(False)), F.lit(kind)).otherwise(expr)
    return expr


def classified_charges(charges: DataFrame) -> DataFrame:
    """Every charge row with its cleaned text and offence kind (NULL text is 'other')."""
    kinds = raw_charge_texts(charges).select("CHARGE", "charge_normal", offence_kind(F.col("charge_normal")).alias("offence_kind"))
    return charges.join(kinds, "CHARGE", "left").withColumn("offence_kind", F.coalesce("offence_kind", F.lit("other")))


def speeding_offence_classification(charges: DataFrame) -> DataFrame:
    """Charge rows, distinct cleaned texts and crashes per offence kind.

    Charges are first counted per (crash, raw text); those counts meet the
    classified distinct texts in one join, and a single aggregation per kind
    gives all three figures.
    """
    per_crash_text = charges.groupBy("CRASH_ID", "CHARGE").agg(F.count(F.lit(1)).alias("_rows"))
    kinds = raw_charge_texts(charges).select("CHARGE", "charge_normal", offence_kind(F.col("charge_normal")).alias("offence_kind"))
    joined = per_crash_text.join(kinds, "CHARGE", "left").withColumn("offence_kind", F.coalesce("offence_kind", F.lit("other")))
    return joined.groupBy("offence_kind").agg(
        F.sum("_rows").alias("charge_rows"),
        F.count_distinct("charge_normal").alias("distinct_texts"),
        F.count_distinct("CRASH_ID").alias("crashes"),
    )


def speeding_makes_cleaned(charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Analysis 10 with speeding read from cleaned charge text.

    Identical to the coded analysis except that a charge counts as speeding
    when its offence kind is 'speeding' (case, spacing, Unicode form and
    Spanish wording folded), not when its raw text contains 'SPEED'.  Set
    beside the coded result, it shows which makes the literal test misses.
    """
    speeding = classified_charges(charges).where(F.col("offence_kind") == "speeding").drop("charge_normal", "offence_kind")
    return speeding_makes(speeding, persons, units, k, speed_text="")
