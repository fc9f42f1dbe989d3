"""Clustering of vectors around centroids, in whole numbers.

Vectors are turned into integers once, so sums and distances are exact and every run gives the same
clusters on any number of machines. A round is one pass: each row finds its nearest centroid by
array expressions over the centroids, which are part of the plan, and sums per cluster are combined
before the shuffle. Only the centroids themselves reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components are cut to this size, so that squared distances of up to 128 components fit in 64 bits.
LARGEST = 1 << 27


@dataclass
class Clusters:
    """``rows``: the kept columns, ``cluster`` and ``distance``; ``centroids`` by cluster number."""

    rows: DataFrame
    centroids: list[list[int]]


def whole_numbers(vector: Column, scale: float) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))))


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, none of them NULL or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~broken, F.lit(False))


def nearest_centroid(vector: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance; the smaller number wins a tie."""
    every = F.expr(f"array({', '.join(f'array({", ".join(f"{x}L" for x in c)})' for c in centroids)})")

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.transform(every, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))))


def cluster_vectors(
    vectors: DataFrame, vector: str, first: Column, clusters: int, rounds: int, size: int, scale: float = 256.0, keep: tuple[str, ...] = ("vec_id",)
) -> Clusters:
    """Cluster the rows of ``vectors`` by ``rounds`` rounds of k-means; of their columns, ``keep`` stay.

    The rows that come first by ``first`` (then by their vector) are the starting centroids; with fewer
    usable rows than ``clusters`` there are fewer. An empty cluster keeps its centroid. Rows whose vector
    is NULL, has another size, or holds NULL or non-finite components are left out; rows that repeat are kept.
    An input without usable rows gives an empty result.
    """
    kept = vectors.where(usable(F.col(vector), size)).select(*keep, whole_numbers(F.col(vector), scale).alias("_whole"), first.alias("_first"))
    centroids = [list(r[0]) for r in kept.select("_whole", "_first").orderBy("_first", "_whole").limit(clusters).collect()]
    if not centroids:
        return Clusters(kept.select(*keep, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    for _ in range(rounds):
        found = kept.select(nearest_centroid(F.col("_whole"), centroids)["cluster"].alias("cluster"), *[F.col("_whole")[i].alias(f"x{i}") for i in range(size)])
        sums = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"x{i}").alias(f"x{i}") for i in range(size)])
        for row in sums.collect():
            centroids[row.cluster] = [row[f"x{i}"] // row.rows for i in range(size)]
    nearest = kept.withColumn("_nearest", nearest_centroid(F.col("_whole"), centroids))
    return Clusters(nearest.select(*keep, F.col("_nearest.cluster").alias("cluster"), F.col("_nearest.distance").alias("distance")), centroids)
