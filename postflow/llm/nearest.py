"""Approximate nearest neighbours with a forest of hash-prefix trees.

Every tree gives a vector a long hash string, one bit per random hyperplane, and keeps the strings
of its vectors as a sorted array: vectors that share a prefix lie next to each other. A query
descends every tree to its longest matching prefixes, then ascends all trees together, one bit at
a time, until the matching ranges hold enough candidates, which are ranked by exact cosine.

Vectors and queries are dealt into blocks of bounded size at random; every block of queries meets
every block of vectors in a task of its own, and the best of all blocks are merged. Work is the
number of queries times the number of vectors, times the share of a block that a query visits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 24


def _hash_strings(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Hash strings as integers, one row per tree, the first bit most significant."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), trees, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def forest_search(points: np.ndarray, queries: np.ndarray, trees: int, candidates: int, seed: int):
    """Yield (query number, candidate numbers): the vectors that share the query's longest prefixes.

    The ascent stops at the longest prefix length at which the ranges of all trees together hold
    ``candidates`` entries; ranges are taken whole, so equal vectors are found together.
    """
    strings = _hash_strings(points, trees, seed)
    order = np.argsort(strings, axis=1, kind="stable")
    strings = np.take_along_axis(strings, order, axis=1)
    asked = _hash_strings(queries, trees, seed)
    low = np.zeros((BITS + 1, trees, len(queries)), dtype=np.int64)
    high = np.full_like(low, len(points))
    for length in range(1, BITS + 1):
        rest = BITS - length
        start = asked >> rest << rest
        for t in range(trees):
            low[length, t] = np.searchsorted(strings[t], start[t])
            high[length, t] = np.searchsorted(strings[t], start[t] + (1 << rest))
    found = (high - low).sum(axis=1)
    level = BITS - np.argmax((found >= min(candidates, trees * len(points)))[::-1], axis=0)
    seen = np.zeros(len(points), dtype=bool)
    for q, length in enumerate(level):
        seen[:] = False
        for t in range(trees):
            seen[order[t, low[length, t, q] : high[length, t, q]]] = True
        yield q, np.flatnonzero(seen)


def usable(vector):
    """Whether a vector column holds a direction: not NULL, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    trees: int = 48,
    candidate_share: float = 0.8,
    block_rows: int = 8192,
    seed: int = 17,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine: query_id, rank, ``vector_id``, score.

    ``queries`` has the columns of ``vectors``; a vector is never its own neighbour (same id).
    ``candidate_share`` sets how many range entries, as a multiple of the block's rows, a query
    collects over all trees; more raises recall and cost. Equal scores rank the smaller id first.
    Vectors that are NULL, zero or hold a NULL or non-finite component take no part, and vectors of
    different lengths never meet. Rows that repeat an id count as one vector each.
    """

    def prepared(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col(vector)) & F.col(vector_id).isNotNull()).select(
            F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("dim")
        )

    points, asked = prepared(vectors), prepared(queries)
    point_blocks = max(1, math.ceil(vectors.count() / block_rows))
    query_blocks = max(1, math.ceil(queries.count() / block_rows))

    def block(salt: int, blocks: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks)).cast("int")

    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    every_point_block = F.explode(F.sequence(F.lit(0), F.lit(point_blocks - 1)))
    left = points.withColumn("p", block(1, point_blocks)).withColumn("q", every_query_block)
    right = asked.withColumn("q", block(2, query_blocks)).withColumn("p", every_point_block)

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(wanted):
            ids, x = rows["id"].to_numpy(), np.stack(rows["v"])
            query_ids, y = wanted["id"].to_numpy(), np.stack(wanted["v"])
            # Scaling by the largest component keeps the squares of huge or tiny values in range.
            x /= np.abs(x).max(axis=1, keepdims=True)
            y /= np.abs(y).max(axis=1, keepdims=True)
            x_norm, y_norm = np.sqrt((x * x).sum(axis=1)), np.sqrt((y * y).sum(axis=1))
            # With k + 1 entries a tree, the ranges hold at least k vectors besides the query's own.
            enough = max(int(candidate_share * len(x)), trees * (k + 1))
            for q, near in forest_search(x, y, trees, enough, seed):
                near = near[ids[near] != query_ids[q]]
                score = x[near] @ y[q] / (x_norm[near] * y_norm[q])
                if len(near) > k:
                    close = score >= np.partition(score, len(score) - k)[len(score) - k]
                    near, score = near[close], score[close]
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": query_ids[q], "id": ids[near[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = (
        left.groupBy("dim", "p", "q")
        .cogroup(right.groupBy("dim", "p", "q"))
        .applyInPandas(search, "query_id long, id long, score double")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(vector_id), "score")
    )
