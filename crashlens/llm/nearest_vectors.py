"""Nearest vectors by inner product, from a join of matrix blocks.

Queries and candidates are cut into blocks, and each pair of blocks is one row
of a join.  Vectors are also kept as 8-bit codes.  The product of two blocks'
codes gives all their inner products but for an error that the codes' own errors
bound.  Only pairs that may still be among a query's nearest are computed again
from the original vectors, and merged into its list.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and in one of queries, about.
CANDIDATES, QUERIES = 4096, 1024


def usable_vectors(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector) with one row for each id, without vectors that are null, zero or not finite throughout.

    Of rows that share an id, the smallest vector counts."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.col(vector_id).isNotNull() & finite & F.exists(values, lambda x: x != 0))
    return kept.groupBy(F.col(vector_id).cast("long").alias("id")).agg(F.min(values).alias("vector"))


def _blocks(vectors: DataFrame, count: int, name: str) -> DataFrame:
    """One row for each block: its number, its vectors' length, and their ids and values as bytes."""

    def pack(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        values = group["vector"].combine_chunks().flatten().to_numpy()
        return pa.table({name: [group[name][0].as_py()], "width": [len(values) // len(ids)], f"{name}_ids": [ids.tobytes()], f"{name}_values": [values.tobytes()]})

    dealt = vectors.withColumns({name: F.pmod(F.xxhash64("id"), F.lit(count)), "width": F.size("vector").cast("long")})
    return dealt.groupBy(name, "width").applyInArrow(pack, f"{name} long, width long, {name}_ids binary, {name}_values binary")


def coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of the rows, their scales, and the lengths of what the codes say and of their errors."""
    scales = np.abs(values).max(axis=1) / 127
    codes = np.rint(values / scales[:, None]).astype(np.int8)
    said = codes * scales[:, None]
    return codes, scales, np.linalg.norm(said, axis=1), np.linalg.norm(values - said, axis=1)


def likely_pairs(queries: np.ndarray, candidates: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that may be among a query's k largest products.

    ``least`` has a product for each query that is already known to be reached k times."""
    (a, a_scale, a_said, a_error), (b, b_scale, b_said, b_error) = coded(queries), coded(candidates)
    # Products of codes are whole numbers, exact as floats; 32 bits are enough for vectors of up to 1040 components.
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    about = (a.astype(kind) @ b.astype(kind).T) * a_scale[:, None] * b_scale
    error = a_error[:, None] * (b_said + b_error) + a_said[:, None] * b_error
    error += 1e-5 * (a_said + a_error)[:, None] * (b_said + b_error)  # of the floating-point products themselves
    if len(candidates) > k:
        least = np.maximum(least, np.partition(about - error, -k - 1, axis=1)[:, -k - 1])  # one more, as a query may meet itself
    return np.nonzero(about + error >= least[:, None])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest other vectors by inner product, ties to smaller ids.

    ``is_query`` chooses queries by the column ``id``.  Vectors of another
    length than the query's are no candidates.  No query, no rows."""
    usable = usable_vectors(vectors, vector_id, vector)
    total, asked = usable.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = max(1, -(-total // CANDIDATES)), max(1, -(-asked // QUERIES))
    left = _blocks(usable.where(is_query), down, "q").withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(across - 1)).cast("array<long>")))
    right = _blocks(usable, across, "c").withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(down - 1)).cast("array<long>")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "c_ids"))
                queries, candidates = (np.frombuffer(row[x]).reshape(-1, row["width"]) for x in ("q_values", "c_values"))
                a, b = likely_pairs(queries, candidates, k, np.full(len(queries), -np.inf))
                others = query_ids[a] != ids[b]
                a, b = a[others], b[others]
                scores = np.concatenate([np.einsum("ij,ij->i", queries[a[i : i + 65536]], candidates[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.empty(0)])
                found: list[tuple[int, int, float]] = []
                bounds = np.searchsorted(a, np.arange(len(queries) + 1))
                for i, query in enumerate(query_ids.tolist()):
                    some = slice(bounds[i], bounds[i + 1])
                    nearest = heapq.nsmallest(k, zip((-scores[some]).tolist(), ids[b[some]].tolist(), strict=True))
                    found.extend((query, number, -score) for score, number in nearest)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    pairs = left.join(right, ["q", "c", "width"]).select("width", "q_ids", "q_values", "c_ids", "c_values")
    found = pairs.mapInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
