"""Near-duplicate texts, by a join on word shingles with Bayesian pruning.

Two texts are linked if the sets of their five-word shingles have a Jaccard
similarity of 0.8 or more.  Texts with equal sets are one class and take part
once.  Each class has 96 MinHash values; three of them at a time name a bucket,
and two texts at the limit share one of the 16 buckets but once in 100,000.

Within a bucket, values are compared a few at a time.  After each step, the
agreement so far gives the likelihood that the similarity reaches the limit,
from even odds for all similarities before; once that is below one in a
million, the pair is dropped.  What is left is verified on the whole sets.

No bucket is spread into pairs of rows.  Pairs exist only within a task, as
numbers in arrays, and large buckets are cut into tiles for many tasks.  A pair
that shares several buckets is looked at in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.columns import let
from crashlens.llm.stored import stored_table
from crashlens.operators.components import linked_components

WORDS, LIMIT = 5, 0.8
VALUES, BANDS, ROWS = 96, 16, 3
#: A pair is dropped if its chance to reach the limit is below this.
TOLERANCE = 1e-6
#: Values compared at each step, classes in a tile's side, and pairs held at once.
STEP, TILE, PAIRS = 12, 512, 1_000_000

_random = np.random.default_rng(5)
_BYTES = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_MULTIPLIERS = _random.integers(1, 2**63, VALUES, np.uint64) | np.uint64(1)
_OFFSETS = _random.integers(1, 2**63, VALUES, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64th."""
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(length, base, np.uint64)]), dtype=np.uint64) for base in (_BASE, _BASE_INVERSE))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashes of all runs of five words, sorted.  A shorter text is one shingle; one without words has none."""
    letters = np.frombuffer((text or "").encode(), np.uint8)
    filled = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
    borders = np.flatnonzero(filled[1:] != filled[:-1])
    starts, ends = borders[::2], borders[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(1 << len(letters).bit_length())
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTES[letters] * up[: len(letters)], out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * down[starts])
    size = min(WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
    return np.unique(_mixed(runs))


def min_hashes(found: np.ndarray) -> np.ndarray:
    """96 MinHash values of 16 bits."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for i in range(0, len(found), 1024):
        np.minimum(least, (found[i : i + 1024, None] * _MULTIPLIERS + _OFFSETS).min(axis=0), out=least)
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16)


def text_sketch(text: Column) -> Column:
    """A struct of two joint hashes of the text's shingles and its MinHash values; null for a text without words."""

    @F.arrow_udf("struct<a: long, b: long, sketch: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shingles(text.as_py())
            if len(found):
                both = np.array([found.sum(dtype=np.uint64), _mixed(found ^ np.uint64(_BASE)).sum(dtype=np.uint64)], np.uint64).view(np.int64)
                rows.append({"a": int(both[0]), "b": int(both[1]), "sketch": min_hashes(found).tobytes()})
            else:
                rows.append(None)
        return pa.array(rows, pa.struct([("a", pa.int64()), ("b", pa.int64()), ("sketch", pa.binary())]))

    return sketch(text)


@lru_cache(maxsize=1)
def least_matches() -> np.ndarray:
    """For each number of compared values, the fewest matches with which a pair stays."""
    similarity = (np.arange(20_000) + 0.5) / 20_000
    fewest = np.zeros(VALUES + 1, np.int64)
    for n in range(1, VALUES + 1):
        for matches in range(n + 1):
            logs = matches * np.log(similarity) + (n - matches) * np.log1p(-similarity)
            weights = np.exp(logs - logs.max())
            if weights[similarity >= LIMIT].sum() >= TOLERANCE * weights.sum():
                fewest[n] = matches
                break
    return fewest


def likely_pairs(groups: np.ndarray, sides: np.ndarray, bands: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the same group that may be similar enough.

    ``groups`` is sorted.  In a group with two sides, only rows of different
    sides meet.  Pairs that share an earlier band than the group's own are left to it."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(groups)]]))
    mixed = np.repeat(np.minimum.reduceat(sides, starts) != np.maximum.reduceat(sides, starts), sizes)
    later = np.repeat(starts + sizes, sizes) - np.arange(len(groups)) - 1
    total = np.concatenate([[0], np.cumsum(later)])
    fewest, at = least_matches(), 0
    keys = sketches[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    while at < len(groups):
        to = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS, side="right")) - 1)
        a = np.repeat(np.arange(at, to), later[at:to])
        b = a + 1 + np.arange(len(a)) - np.repeat(total[at:to] - total[at], later[at:to])
        at = to
        stays = ~mixed[a] | (sides[a] != sides[b])
        a, b = a[stays], b[stays]
        matches = np.zeros(len(a), np.int64)
        for step in range(0, VALUES, STEP):
            matches += (sketches[a, step : step + STEP] == sketches[b, step : step + STEP]).sum(axis=1)
            stays = matches >= fewest[step + STEP]
            a, b, matches = a[stays], b[stays], matches[stays]
        first = (keys[a] == keys[b]).all(axis=2).argmax(axis=1) == bands[a]
        yield a[first], b[first]


def _whole_groups(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[pa.Table]:
    """The sorted rows in tables that never part a group, which has equal values of ``names``."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        same = np.ones(table.num_rows, bool)
        for name in names:
            values = table[name].to_numpy()
            same &= values == values[-1]
        border = table.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
        if border:
            yield table.slice(0, border)
        rest = table.slice(border)
    if rest is not None:
        yield rest


def _meeting_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class that has likely partners in a tile, with those that come after it there."""
    for table in _whole_groups(batches, "key", "tile"):
        key, tile, side, ids = (table[x].to_numpy() for x in ("key", "tile", "side", "id"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, VALUES)
        groups = np.cumsum(np.concatenate([[False], (key[1:] != key[:-1]) | (tile[1:] != tile[:-1])]))
        for a, b in likely_pairs(groups, side, key >> 48 & 15, sketches):
            if len(a):
                used = np.union1d(a, b)
                partners = np.searchsorted(a, used), np.searchsorted(a, used, side="right")
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([partners[0], partners[1][-1:]]), pa.int32()), pa.array(ids[b]))
                yield pa.RecordBatch.from_arrays([pa.array(key[used]), pa.array(tile[used]), pa.array(ids[used]), lists], ["key", "tile", "id", "partners"])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The Jaccard similarity of two sorted sets."""
    if min(len(a), len(b)) < LIMIT * max(len(a), len(b)):
        return 0.0
    places = np.searchsorted(a, b)
    shared = int((a[np.minimum(places, len(a) - 1)] == b).sum())
    return shared / (len(a) + len(b) - shared)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class in a tile, the documents it is linked to there, and the smallest class that links lead to."""
    for table in _whole_groups(batches, "key", "tile"):
        key, tile = table["key"].to_numpy(), table["tile"].to_numpy()
        ids, copies = table["id"].to_pylist(), table["copies"].to_pylist()
        borders = [*np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (tile[1:] != tile[:-1])])).tolist(), len(ids)]
        found: list[tuple[int, int, int]] = []
        for start, end in zip(borders, borders[1:], strict=False):
            sets, weight, partners = {}, {}, []
            for i in range(start, end):
                sets[ids[i]], weight[ids[i]] = shingles(table["text"][i].as_py()), copies[i]
                partners.extend((ids[i], other) for other in table["partners"][i].as_py())
            links, root = dict.fromkeys(sets, 0), {i: i for i in sets}

            def top(i: int, root: dict[int, int] = root) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for a, b in partners:
                if similarity(sets[a], sets[b]) >= LIMIT:
                    links[a] += weight[b]
                    links[b] += weight[a]
                    low, high = sorted((top(a), top(b)))
                    root[high] = low
            found.extend((i, n, top(i)) for i, n in links.items() if n)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["id", "n_links", "root"])


def _classes(sketched: DataFrame) -> DataFrame:
    """One row for each set of shingles: its smallest doc_id, its documents, and its sketch."""
    return sketched.where(F.col("a").isNotNull()).groupBy("a", "b").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))


def similar_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, copy_of) for every row of ``documents`` with a doc_id.

    ``class_id`` is the smallest doc_id that links lead to, directly or in turn;
    ``n_links`` counts the other documents that are similar enough; ``copy_of`` is
    the smallest doc_id with the same shingles.  Null texts and texts without words
    are like no other.  Repeated rows count as copies of each other."""
    sketched = stored_table(spark, documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text", text_sketch(F.col("text")).alias("_s")).select("doc_id", "_s.*"))
    classes = stored_table(spark, _classes(sketched))
    # A bucket's name is its band and the band's three values.
    values = F.transform(F.sequence(F.lit(0), F.lit(BANDS * ROWS - 1)), lambda i: F.conv(F.hex(F.substring("sketch", i * 2 + 1, F.lit(2))), 16, 10).cast("long"))
    keys = let(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.shiftleft(i.cast("long"), 48) + F.get(v, i * 3) * 2**32 + F.get(v, i * 3 + 1) * 2**16 + F.get(v, i * 3 + 2),
    ))
    buckets = classes.select("id", F.explode(keys).alias("key"))
    shared = buckets.groupBy("key").count().where("count > 1")
    sides = F.ceil(F.col("count") / TILE).cast("long")
    members = buckets.join(shared, "key").select("id", "key", sides.alias("sides"), F.pmod(F.xxhash64("id"), sides).alias("side"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("sides") - 1), lambda other: F.least("side", other) * F.col("sides") + F.greatest("side", other))
    placed = members.withColumn("tile", F.explode(tiles)).join(classes.select("id", "sketch"), "id")
    placed = placed.select("key", "tile", "side", "id", "sketch").repartition("key", "tile").sortWithinPartitions("key", "tile")
    meeting = placed.mapInArrow(_meeting_places, "key long, tile long, id long, partners array<long>")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    met = stored_table(spark, meeting)
    # The ids grow with the documents, so they are joined by a shuffle at every size, never sent to all.
    needed = texts.join(met.select("id").distinct().hint("merge"), "id", "left_semi")
    whole = met.join(classes.select("id", "copies"), "id").join(needed, "id").select("key", "tile", "id", "copies", "partners", "text")
    linked = stored_table(spark, whole.repartition("key", "tile").sortWithinPartitions("key", "tile").mapInArrow(_verified, "id long, n_links long, root long"))
    components = linked_components(spark, linked.select("id", "root"))
    counts = linked.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    of_class = classes.join(counts, "id", "left").join(components.withColumnRenamed("record", "id"), "id", "left").select("a", "b", F.col("id").alias("copy_of"), "copies", "n_links", "component")
    return sketched.select("doc_id", "a", "b").join(of_class, ["a", "b"], "left").select(
        "doc_id",
        F.coalesce("component", "copy_of", "doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
    )


def distinct_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class of near duplicates, the one with the smallest doc_id.

    Rows that share a doc_id are one document; rows without one stay."""
    spare = similar_texts(spark, documents).where("doc_id <> class_id").select("doc_id").distinct()
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    kept = documents.select("doc_id", own.alias("_own"), F.struct(*documents.columns).alias("_document")).join(spare, "doc_id", "left_anti")
    one = kept.dropDuplicates(["doc_id", "_own"])
    return one.select(*[F.col("_document").getField(name).alias(name) for name in documents.columns])
