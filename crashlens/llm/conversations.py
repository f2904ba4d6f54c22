"""Training text from logged conversations, without logs that a longer one contains.

Chat logs often hold a conversation many times, each time with a few more
turns.  Every turn is hashed with its place, role and text; joined from the
first turn on, these hashes name each beginning of a conversation.  A logged
conversation that is the beginning of a longer one, or a copy of one with a
smaller id, is dropped by an anti-join.  The others are rendered.

Long conversations are split into parts of a fixed number of turns, so no
task has to hold all of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers in one part.
PART_TURNS = 256
_HASH = ("_n", "_a", "_b")


def _joined(over: Window | None = None) -> list[Column]:
    """The number of turns and two joint hashes.  Turns carry their place, so order needs no care here."""
    sums = (F.sum("_n"), F.bit_xor("_a"), F.bit_xor("_b"))
    return [(x if over is None else x.over(over)).alias(name) for x, name in zip(sums, _HASH, strict=True)]


def hashed_turns(turns: DataFrame) -> DataFrame:
    """The distinct turns with their part and hashes.  A turn without a number comes first; nulls count as empty."""
    filled = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return filled.distinct().select(
        "*",
        F.floor(F.col("turn") / PART_TURNS).alias("part"),
        F.lit(1).alias("_n"),
        F.xxhash64("turn", "role", "text").alias("_a"),
        F.xxhash64("text", "role", "turn").alias("_b"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of every conversation that is neither the beginning nor a copy of another kept one."""
    hashed = hashed_turns(turns).where(F.col("conv_id").isNotNull())
    parts = hashed.groupBy("conv_id", "part").agg(*_joined())
    wholes = parts.groupBy("conv_id").agg(*_joined())
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("conv_id", "part", *_joined(before)).select("conv_id", "part", *(F.coalesce(c, F.lit(0)).alias(f"{c}0") for c in _HASH))
    # One beginning for each turn number, even where several turns share it.
    numbered = hashed.groupBy("conv_id", "part", "turn").agg(*_joined())
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    within = numbered.select("conv_id", "part", "turn", *_joined(so_far))
    beginnings = within.join(earlier, ["conv_id", "part"])
    beginnings = beginnings.select("conv_id", (F.col("_n") + F.col("_n0")).alias("_n"), F.col("_a").bitwiseXOR(F.col("_a0")).alias("_a"), F.col("_b").bitwiseXOR(F.col("_b0")).alias("_b"))
    sizes = wholes.select("conv_id", F.col("_n").alias("_size"))
    proper = beginnings.join(sizes, "conv_id").where(F.col("_n") < F.col("_size")).select(*_HASH).distinct()
    distinct = wholes.groupBy(*_HASH).agg(F.min("conv_id").alias("conv_id"))
    return distinct.join(proper, list(_HASH), "left_anti").select("conv_id")


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text) for each maximal conversation; most have only part 0.

    A turn is written as ``<|role|>``, its text, and ``<|end|>``, each on a
    line of its own.  The sign ``<|`` inside a text gets a space, so that no text can
    pass for a mark.  Turns without a conversation are left out; repeated rows
    count once; turns with the same number are sorted by role and text."""
    kept = hashed_turns(turns).join(maximal_conversations(turns), "conv_id", "left_semi")
    plain = lambda c: F.replace(F.col(c), F.lit("<|"), F.lit("< |"))
    lines = F.concat(F.lit("<|"), plain("role"), F.lit("|>\n"), plain("text"), F.lit("\n<|end|>\n"))
    parts = kept.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", lines.alias("line")))).alias("_turns"))
    return parts.select("conv_id", "part", F.size("_turns").alias("n_turns"), F.array_join("_turns.line", "").alias("text"))
