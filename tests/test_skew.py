"""A crash holding a third of all rows: pair counts stay exact without building the pairs."""

import time

import pytest
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.operators.components import connected_components
from crashlens.plans import analyses as A
from crashlens.plans import variants as V
from crashlens.plans.times import repeat_vehicle_crashes
from crashlens.sources.tables import conform

HOT = 3000


def _units(spark):
    # Made-up units: crash 1 has HOT vehicles, crashes 2..HOT+1 one each.
    rows = spark.range(2 * HOT).select(
        F.when(F.col("id") < HOT, F.lit(1)).otherwise(F.col("id") - HOT + 2).cast("bigint").alias("CRASH_ID"),
        (F.col("id") % HOT + 1).cast("int").alias("UNIT_NBR"),
        F.when(F.col("id") % 2 == 0, F.lit("FORD")).otherwise(F.lit("TOYOTA")).alias("VEH_MAKE_ID"),
        F.lit("PICKUP").alias("VEH_BODY_STYL_ID"),
        F.lit("UNDER INFLUENCE - ALCOHOL").alias("CONTRIB_FACTR_1_ID"),
    )
    return conform(_fill(rows, S.UNITS), S.UNITS)


def _persons(spark):
    rows = spark.range(2 * HOT).select(
        F.when(F.col("id") < HOT, F.lit(1)).otherwise(F.col("id") - HOT + 2).cast("bigint").alias("CRASH_ID"),
        F.lit(1).alias("UNIT_NBR"),
        (F.col("id") + 1).cast("int").alias("PRSN_NBR"),
        F.lit("KILLED").alias("PRSN_INJRY_SEV_ID"),
        F.lit("NOT DEPLOYED").alias("PRSN_AIRBAG_ID"),
        F.lit("WHITE").alias("PRSN_ETHNICITY_ID"),
        F.lit("75217").alias("DRVR_ZIP"),
    )
    return conform(_fill(rows, S.PERSONS), S.PERSONS)


def _fill(df, table):
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(S.declared_type(c)).alias(c) for c in S.TABLE_COLUMNS[table]])


@pytest.fixture(scope="module")
def hot(spark):
    return _units(spark), _persons(spark)


def test_pair_counts_on_a_hot_crash(hot):
    units, persons = hot
    start = time.perf_counter()
    got = {r.VEH_MAKE_ID: r["count"] for r in A.fatal_no_airbag_makes(units, persons).collect()}
    # Crash 1 alone pairs HOT vehicles with HOT people; the other crashes pair one with one.
    half = HOT // 2
    assert got == {"FORD": half * HOT + half, "TOYOTA": half * HOT + half}
    zips = {r.DRVR_ZIP: r["count"] for r in A.alcohol_zip_codes(units, persons).collect()}
    assert zips == {"75217": HOT * HOT + HOT}
    styles = A.body_style_ethnicity(units, persons).collect()
    assert [tuple(r) for r in styles] == [("PICKUP", "WHITE")]
    assert time.perf_counter() - start < 60


def test_each_vehicle_and_crash_counts_once_on_a_hot_crash(spark, hot):
    # Made-up drivers, insurance and charges for the same crashes; crash 1 has HOT of each.
    units, persons = hot
    units = units.withColumns({"VEH_LIC_STATE_ID": F.lit("TX"), "VEH_COLOR_ID": F.lit("WHI"), "FIN_RESP_TYPE_ID": F.lit("LIABILITY INSURANCE"), "VEH_DMAG_SCL_1_ID": F.lit("DAMAGED 6")})
    persons = persons.withColumns({"UNIT_NBR": (F.pmod(F.col("PRSN_NBR") - 1, F.lit(HOT)) + 1).cast("int"), "PRSN_TYPE_ID": F.lit("DRIVER"), "DRVR_LIC_TYPE_ID": F.lit("DRIVER LICENSE"), "DRVR_LIC_STATE_ID": F.lit("Texas")})
    charges = units.select("CRASH_ID", F.lit("SPEEDING").alias("CHARGE"))
    notes = spark.createDataFrame([(1, "FENCE"), (2, "NONE")], "CRASH_ID long, DAMAGED_PROPERTY string")
    makes = {"FORD": HOT, "TOYOTA": HOT}
    assert dict(map(tuple, V.fatal_no_airbag_makes_as_asked(units, persons).collect())) == makes
    assert dict(map(tuple, V.speeding_makes_as_asked(charges, persons, units).collect())) == makes
    assert [tuple(r) for r in V.non_female_states_as_asked(persons).collect()] == [("Texas", HOT + 1)]
    assert V.insured_heavy_damage_as_asked(units, notes).count() == HOT


def test_hot_vin_joins_every_crash_in_one_group(spark):
    # Made-up links: one key shared by HOT records, plus a short chain.
    edges = spark.range(HOT).select(F.col("id").alias("record"), F.lit("hot").alias("key"))
    chain = spark.createDataFrame([(HOT + 1, "a"), (HOT + 2, "a"), (HOT + 2, "b"), (HOT + 3, "b")], "record long, key string")
    labels = connected_components(spark, edges.unionByName(chain))
    sizes = {r.component: r["count"] for r in labels.groupBy("component").count().collect()}
    assert sizes == {0: HOT, HOT + 1: 3}


def test_crashes_of_one_vin_are_numbered_across_its_days(spark):
    # A made-up VIN in 3,000 crashes, some at the same minute, and one in a single crash.
    crashes = spark.range(HOT + 1).select(
        F.col("id").alias("CRASH_ID"),
        F.when(F.col("id") < HOT, "1FTFW1ET5DFC10312").otherwise("2FTFW1ET5DFC10312").alias("VIN"),
        (F.lit("2020-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=(F.col("id") * 7919 % HOT - F.col("id") * 7919 % HOT % 3).cast("int") * 30)).alias("CRASH_TIME"),
        F.lit(None).cast("timestamp_ntz").alias("REPORTED_TIME"),
    )
    found = {row.crash_number: row for row in repeat_vehicle_crashes(crashes, crashes).collect()}
    in_order = sorted((row.CRASH_TIME, row.CRASH_ID) for row in crashes.where(F.col("CRASH_ID") < HOT).collect())
    assert sorted(found) == list(range(2, HOT + 1))
    for n, ((before, previous), (time_, crash)) in enumerate(zip(in_order, in_order[1:]), 2):
        hours = int((time_ - before).total_seconds() // 3600)
        assert (found[n].CRASH_ID, found[n].previous_crash_id, found[n].hours_since) == (crash, previous, hours)
