"""Connected components without a limit on rounds.

Records that share a key are linked to the smallest record of the key, never
to each other.  Then two steps alternate until nothing changes: every record
links its larger neighbours, and after that its smaller ones, to the smallest
record it knows.  Paths shrink by a factor in each round, so the rounds grow
with the logarithm of the longest chain.  Links are stored after each round,
so the plan never grows with their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.joins import join_large
from crashlens.session import cut_lineage


def _link_larger(links: DataFrame) -> DataFrame:
    """Each record's larger neighbours, linked to the smallest among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return join_large(both.where("b > a"), smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Each record and its smaller neighbours, linked to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    others = join_large(links, smallest, "a").where("b > m").select("b", "m")
    return others.union(smallest).toDF("a", "b").distinct()


def linked_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(record, component) for every record in ``links``, whose two columns hold linked records.

    The component is its smallest record."""
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = cut_lineage(spark, pairs.distinct())
    alone, stars, before = pairs.where("a = b"), pairs.where("a > b"), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or state[0] == 0:
            break
        before, stars = state, cut_lineage(spark, _link_smaller(_link_larger(stars)))
    roots = stars.select("b", "b").toDF("a", "b").union(join_large(alone, stars, "a", "left_anti"))
    return stars.union(roots.distinct()).toDF("record", "component").distinct()


def connected_components(spark: SparkSession, edges: DataFrame, record: str = "record", key: str = "key") -> DataFrame:
    """(record, component) for every record of ``edges`` that has a key; component is the smallest
    record of its component.  ``edges`` holds one row per (record, key) link."""
    known = edges.select(record, key).where(F.col(key).isNotNull())
    first = known.groupBy(key).agg(F.min(record).alias("_first"))
    return linked_components(spark, join_large(known, first, key).select(record, "_first")).withColumnRenamed("record", record)
