"""Exact nearest vectors by inner product, with the threshold algorithm.

A block of vectors is held as one sorted list for each dimension. A query reads the lists from the end that its
component prefers, scores every vector that it meets, and stops when no vector further down can reach the kth
score: the bound is the inner product of the query with the values read last. Blocks of queries meet blocks of
vectors in tasks of bounded size, and the best of each are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
BLOCK = 8192
QUERIES = 512
FIRST_DEPTH = 64


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; products must stay below 2**53. Equal
    scores rank by the smaller vec_id. A vector that is NULL or holds NULL takes no part, nor does a row without an
    id; repeated rows count once. Shorter vectors count as padded with zeros.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), is_query.alias("query"))
    rows = rows.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").distinct()
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    blocks, groups, width = max(1, -(-sizes["n"] // BLOCK)), max(1, -(-sizes["queries"] // QUERIES)), sizes["width"] or 0
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    group = F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(groups))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    held = rows.select("vec_id", "vector", F.lit(False).alias("query"), own.alias("block"), every(groups).alias("group"))
    asked = rows.where("query").select("vec_id", "vector", "query", every(blocks).alias("block"), group.alias("group"))

    def search(table: pa.Table) -> pa.Table:
        sides = [table.filter(pa.compute.equal(table["query"], flag)) for flag in (False, True)]
        (ids, x), (query_ids, q) = ((t["vec_id"].to_numpy(), _matrix(t["vector"], width)) for t in sides)
        found = nearest(ids, x, query_ids, q, k)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    best = held.union(asked).groupBy("block", "group").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v.values.to_numpy()
    return out


def nearest(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, vector id, score) of the ``k`` best rows of ``x`` for each query, by the threshold algorithm."""
    n = len(x)
    order = np.argsort(x, axis=0, kind="stable").T
    values = np.take_along_axis(x.T, order, axis=1)
    out: list[tuple[np.ndarray, ...]] = []
    for query_id, q in zip(query_ids.tolist(), queries):
        up, down = np.flatnonzero(q > 0), np.flatnonzero(q < 0)
        seen = ids == query_id
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        read, depth = 0, FIRST_DEPTH
        while n and not seen.all():
            depth = min(depth, n)
            met = np.zeros(n, bool)
            met[order[up, n - depth : n - read]] = True
            met[order[down, read:depth]] = True
            if depth == n:
                met[:] = True  # also for a query of zeros, which prefers no list
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            best_ids, best = np.concatenate([best_ids, ids[new]]), np.concatenate([best, x[new] @ q])
            kept = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[kept], best[kept]
            bound = values[up, n - depth] @ q[up] + values[down, depth - 1] @ q[down]
            if len(best) == k and best[-1] > bound:
                break
            read, depth = depth, 2 * depth
        out.append((np.full(len(best), query_id), best_ids, best.astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
