"""Vehicles across crashes: crash groups linked by a shared VIN, and resolving
the same vehicle despite VIN typos, missing VINs and placeholders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.functions.columns import clean_vin, valid_vin
from crashlens.operators.components import connected_components
from crashlens.operators.joins import join_large
from crashlens.session import cut_lineage


def shared_vehicle_crash_groups(spark: SparkSession, units: DataFrame) -> DataFrame:
    """Crashes linked, directly or through a chain, by a valid VIN seen in both.

    One row per crash of a group of at least two crashes: the group's
    smallest crash, its size and its distinct valid VINs.  Only VINs seen in
    two or more crashes can link anything, so the iterative linking runs
    over those alone (found in one grouped pass); the VIN count per group
    still covers every valid VIN of its crashes.
    """
    links = units.where(valid_vin("VIN")).select(F.col("CRASH_ID").alias("record"), F.col("VIN").alias("key")).distinct()
    shared = links.groupBy("key").agg(F.min("record").alias("_lo"), F.max("record").alias("_hi")).where(F.col("_lo") != F.col("_hi"))
    groups = connected_components(spark, join_large(links, shared.select("key"), "key", "left_semi"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    vins = (
        join_large(links, groups, "record")
        .select("component", "key")
        .distinct()
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("vins"))
    )
    return (
        join_large(join_large(groups, sizes.where(F.col("group_size") >= 2), "component"), vins, "component")
        .select(
            F.col("record").alias("CRASH_ID"),
            F.col("component").alias("group_id"),
            "group_size",
            "vins",
        )
    )


SHARED_VEHICLE_CRASH_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT CRASH_ID, VIN FROM crash_units
  WHERE regexp_matches(VIN, '^[A-HJ-NPR-Z0-9]{17}$') AND VIN <> repeat(substr(VIN, 1, 1), 17)
), pairs AS (
  SELECT DISTINCT a.CRASH_ID AS c1, b.CRASH_ID AS c2 FROM links a JOIN links b ON a.VIN = b.VIN
), reach(c1, c2) AS (
  SELECT c1, c2 FROM pairs
  UNION
  SELECT r.c1, p.c2 FROM reach r JOIN pairs p ON r.c2 = p.c1
), groups AS (
  SELECT c1 AS CRASH_ID, MIN(c2) AS group_id FROM reach GROUP BY c1
), sizes AS (
  SELECT group_id, COUNT(*) AS group_size FROM groups GROUP BY group_id
), vins AS (
  SELECT g.group_id, COUNT(DISTINCT l.VIN) AS vins FROM groups g JOIN links l ON g.CRASH_ID = l.CRASH_ID GROUP BY 1
)
SELECT g.CRASH_ID, g.group_id, s.group_size, v.vins
FROM groups g JOIN sizes s ON g.group_id = s.group_id JOIN vins v ON g.group_id = v.group_id
WHERE s.group_size >= 2
"""

VIN_LENGTH = 17
#: What describes a vehicle beside its VIN.
ATTRIBUTES = ("make", "model", "year", "colour", "zip")


def _clean(c: str) -> F.Column:
    """Upper-cased, trimmed text with placeholder labels as NULL."""
    text = F.upper(F.trim(F.col(c)))
    return F.when(text.isin(list(S.PLACEHOLDER_LABELS)) | (text == ""), F.lit(None)).otherwise(text)


def vehicle_records(units: DataFrame) -> DataFrame:
    """One record per (CRASH_ID, UNIT_NBR) with cleaned vehicle attributes."""
    return units.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.min(clean_vin("VIN")).alias("vin"),
        F.min(clean_vin("VIN", VIN_LENGTH - 1)).alias("short_vin"),
        F.min(_clean("VEH_MAKE_ID")).alias("make"),
        F.min(_clean("VEH_MOD_ID")).alias("model"),
        F.min(F.when(F.col("VEH_MOD_YEAR").rlike("^[0-9]{4}$"), F.col("VEH_MOD_YEAR"))).alias("year"),
        F.min(_clean("VEH_COLOR_ID")).alias("colour"),
        F.min(F.when(F.col("OWNR_ZIP").rlike("^[0-9]{5}$"), F.col("OWNR_ZIP"))).alias("zip"),
    ).withColumn("record", F.struct("CRASH_ID", "UNIT_NBR"))


def vin_keys(records: DataFrame) -> DataFrame:
    """Link keys of records with a valid VIN: the VIN itself, and the VIN with one
    position masked, so VINs one typo apart meet.

    The last position is never masked: it counts vehicles, and those of one
    fleet often differ only there.  A masked key links anything only when two
    different VINs produce it, so keys held by one VIN alone (almost all of
    them) are dropped in one grouped pass before the iterative linking, which
    then runs over the exact VINs and the few real typo links.
    """
    with_vin = records.where(F.col("vin").isNotNull())
    exact = with_vin.select("record", F.concat(F.lit("V:"), F.col("vin")).alias("key"))
    typos = [F.overlay(F.col("vin"), F.lit("*"), F.lit(i), F.lit(1)) for i in range(1, VIN_LENGTH)]
    masked = with_vin.select("record", "vin", F.explode(F.array(*typos)).alias("key"))
    shared = masked.groupBy("key").agg(F.min("vin").alias("_lo"), F.max("vin").alias("_hi")).where(F.col("_lo") != F.col("_hi"))
    linking = masked.join(shared.select("key"), "key", "left_semi").select("record", "key")
    return exact.unionByName(linking)


def attribute_weights(records: DataFrame) -> dict[str, float]:
    """How much agreement in each attribute speaks for one vehicle, in bits.

    Learnt from the records with a VIN: how often two of the same VIN agree, against how often any two do."""
    pairs = lambda n: n.cast("double") * (n - 1)
    share = lambda agreeing, n: (F.sum(agreeing) + 1) / (F.sum(n) + 1)
    values = records.where(F.col("vin").isNotNull()).unpivot("vin", list(ATTRIBUTES), "attribute", "value").where(F.col("value").isNotNull())

    def agreement(*group: str) -> DataFrame:
        counts = values.groupBy("attribute", *group, "value").agg(F.count(F.lit(1)).alias("n"))
        groups = counts.groupBy("attribute", *group).agg(F.sum(pairs(F.col("n"))).alias("agreeing"), F.sum("n").alias("n"))
        return groups.groupBy("attribute").agg(share(F.col("agreeing"), pairs(F.col("n"))).alias("_".join(["share", *group])))

    weights = agreement("vin").join(agreement(), "attribute").select("attribute", F.log2(F.col("share_vin") / F.col("share")).alias("weight"))
    return {row.attribute: row.weight for row in weights.collect()}


def attribute_keys(weights: dict[str, float]) -> list[F.Column]:
    """All attributes together, then all but one, the least telling left out first; NULL where one isn't known."""
    left_out = [None, *sorted(ATTRIBUTES, key=lambda a: (weights.get(a, 0.0), a))]
    keys = []
    for absent in left_out:
        parts = [F.col(a) for a in ATTRIBUTES if a != absent]
        # Unlike concat_ws, concat gives NULL if any part is.
        keys.append(F.concat(F.lit(f"{absent or 'all'}:"), *[x for part in parts for x in (part, F.lit("|"))]))
    return keys


def vehicle_entity_resolution(spark: SparkSession, units: DataFrame) -> DataFrame:
    """Assign every vehicle record (CRASH_ID, UNIT_NBR) to a resolved vehicle.

    Records with a VIN, cleaned of case, outer spaces and letters typed for digits, are linked by equal VINs and by VINs one
    character apart, other than the last.  A record without a usable VIN joins a VIN-identified vehicle if that is the only
    one with its VIN of 16 characters, one end of which is missing; or else with its make, model, year, colour and owner ZIP;
    or else with all of these but one, tried in the order of the weights learnt for them.  Of the others, records
    that share all five attributes form a vehicle of their own.  Anything else stays a vehicle by itself.  vehicle_id names
    the vehicle's smallest record with a VIN, or else its smallest record, as ``CRASH_ID-UNIT_NBR``.
    """
    records = vehicle_records(units)
    by_vin = connected_components(spark, vin_keys(records))
    vin_records = join_large(records, by_vin, "record")
    attributes = attribute_keys(attribute_weights(records))
    ends = [F.concat(F.lit("vin:"), F.substring("vin", start, VIN_LENGTH - 1)) for start in (1, 2)]
    vehicles = (
        vin_records.select("component", F.explode(F.array(*ends, *attributes)).alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("component").alias("_vehicle"), F.max("component").alias("_other"))
        .where(F.col("_vehicle") == F.col("_other"))
    )
    no_vin = records.where(F.col("vin").isNull())
    wanted = no_vin.select("record", F.posexplode(F.array(F.concat(F.lit("vin:"), F.col("short_vin")), *attributes)).alias("rank", "key"))
    found = join_large(wanted.where(F.col("key").isNotNull()), vehicles, "key").groupBy("record").agg(F.min(F.struct("rank", "_vehicle")).alias("_found"))
    matched = join_large(no_vin.select("record", attributes[0].alias("attrs")), found, "record", "left")
    others = matched.where(F.col("_found").isNull())
    described = others.where(F.col("attrs").isNotNull())
    attr_groups = described.groupBy("attrs").agg(F.min("record").alias("_group"))
    resolved_no_vin = (
        matched.where(F.col("_found").isNotNull())
        .select(
            "record",
            F.col("_found._vehicle").alias("component"),
            F.when(F.col("_found.rank") == 0, F.lit("short_vin")).otherwise(F.lit("attributes_to_vin")).alias("basis"),
        )
        .unionByName(
            join_large(described, attr_groups, "attrs").select("record", F.col("_group").alias("component"), F.lit("attributes").alias("basis"))
        )
        .unionByName(others.where(F.col("attrs").isNull()).select("record", F.col("record").alias("component"), F.lit("unmatched").alias("basis")))
    )
    resolved_vin = vin_records.select("record", "component", F.lit("vin").alias("basis"))
    resolved = resolved_vin.unionByName(resolved_no_vin)
    crashes = resolved.groupBy("component").agg(F.count_distinct("record.CRASH_ID").alias("vehicle_crashes"))
    return join_large(resolved, crashes, "component").select(
        F.col("record.CRASH_ID").alias("CRASH_ID"),
        F.col("record.UNIT_NBR").alias("UNIT_NBR"),
        F.concat_ws("-", F.col("component.CRASH_ID").cast("string"), F.col("component.UNIT_NBR").cast("string")).alias("vehicle_id"),
        "basis",
        "vehicle_crashes",
    )


def vin_attribute_conflicts(units: DataFrame) -> DataFrame:
    """VINs reported with more than one make or model year: recording errors or cloned vehicles.

    One grouped pass finds the few such VINs; only their rows are counted in full."""

    def label(c: str) -> F.Column:
        text = F.upper(F.trim(F.col(c)))
        return F.when(~text.isin("", "NA", "UNKNOWN"), text)

    seen = units.select(clean_vin("VIN").alias("vin"), "CRASH_ID", "UNIT_NBR", label("VEH_MAKE_ID").alias("make"), label("VEH_MOD_YEAR").alias("year")).where("vin IS NOT NULL")
    several = seen.groupBy("vin").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("make", "year") for f in (F.min, F.max)])
    several = several.where("min_make < max_make OR min_year < max_year").select("vin")
    return seen.join(several, "vin", "left_semi").groupBy("vin").agg(
        F.count_distinct(F.struct("CRASH_ID", "UNIT_NBR")).alias("units"),
        F.count_distinct("CRASH_ID").alias("crashes"),
        F.sort_array(F.collect_set("make")).alias("makes"),
        F.sort_array(F.collect_set("year")).alias("model_years"),
    )


VIN_ATTRIBUTE_CONFLICTS_SQL = """
WITH seen AS (
  SELECT translate(upper(trim(VIN)), 'IOQ', '100') AS vin, CRASH_ID, UNIT_NBR,
    CASE WHEN upper(trim(VEH_MAKE_ID)) NOT IN ('', 'NA', 'UNKNOWN') THEN upper(trim(VEH_MAKE_ID)) END AS make,
    CASE WHEN upper(trim(VEH_MOD_YEAR)) NOT IN ('', 'NA', 'UNKNOWN') THEN upper(trim(VEH_MOD_YEAR)) END AS year
  FROM crash_units
)
SELECT vin, COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS units, COUNT(DISTINCT CRASH_ID) AS crashes,
  COALESCE(list_sort(list(DISTINCT make) FILTER (make IS NOT NULL)), []) AS makes,
  COALESCE(list_sort(list(DISTINCT year) FILTER (year IS NOT NULL)), []) AS model_years
FROM seen WHERE regexp_full_match(vin, '[A-Z0-9]{17}') AND vin <> repeat(substr(vin, 1, 1), 17)
GROUP BY vin HAVING COUNT(DISTINCT make) > 1 OR COUNT(DISTINCT year) > 1
"""


def vehicle_resolution_quality(spark: SparkSession, units: DataFrame, reviews: DataFrame) -> DataFrame:
    """How well resolved vehicles agree with pairs of units that clerks compared, by how many of the two have a VIN.

    Pairs without a verdict, or with both verdicts, are left out, as are those that name a unit not in ``units``."""
    one, two = (F.struct(F.col(f"CRASH_ID_{i}").alias("CRASH_ID"), F.col(f"UNIT_NBR_{i}").alias("UNIT_NBR")) for i in (1, 2))
    pairs = reviews.dropna(subset=["CRASH_ID_1", "UNIT_NBR_1", "CRASH_ID_2", "UNIT_NBR_2"]).select(
        F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), F.col("SAME_VEHICLE").alias("same")
    )
    judged = pairs.where("a <> b").groupBy("a", "b").agg(F.min("same").alias("same"), F.max("same").alias("_other")).where("same = _other")
    resolved = cut_lineage(spark, vehicle_entity_resolution(spark, units)).select(
        F.struct("CRASH_ID", "UNIT_NBR").alias("unit"), F.col("vehicle_id").alias("vehicle"), (F.col("basis") == "vin").cast("int").alias("vin")
    )
    a, b = (resolved.toDF(x, f"vehicle_{x}", f"vin_{x}") for x in "ab")
    found = F.col("vehicle_a") == F.col("vehicle_b")
    counts = join_large(join_large(judged, a, "a"), b, "b").groupBy((F.col("vin_a") + F.col("vin_b")).alias("clean_vins")).agg(
        F.count("*").alias("pairs"), F.count_if("same").alias("same_pairs"), F.count_if(found).alias("found"), F.count_if(found & F.col("same")).alias("found_same")
    )
    return counts.withColumn("precision", F.try_divide("found_same", "found")).withColumn("recall", F.try_divide("found_same", "same_pairs"))
