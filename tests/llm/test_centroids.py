"""Clustering in whole numbers, against a plain version of the same rounds."""

from __future__ import annotations

import hashlib
import math
import os

import pytest

from postflow.llm import queries
from postflow.llm.centroids import cluster_vectors
from tests.conftest import data_dir


def plain_rounds(vectors: list[tuple], clusters: int, rounds: int):
    """(row -> (distance, cluster)) and the centroids, for (order, id, whole-number vector) rows."""
    centroids = [v for _, _, v in sorted(vectors, key=lambda r: (r[0], r[2]))[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, own in groups.items():
            centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return {i: nearest(v) for _, i, v in vectors}, centroids


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_of_the_embeddings(spark, folder):
    tables = os.path.join(data_dir(), folder)
    vectors = []
    for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect():
        v = r.embedding
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v):
            vectors.append((hashlib.sha256(f"2:{r.vec_id}".encode()).hexdigest(), r.vec_id, [math.floor(256 * x) for x in v]))
    want, centroids = plain_rounds(vectors, 40, 5)
    rows = queries.clustered_vectors(spark, tables).collect()
    assert len(rows) == len(vectors)
    inertia = [0] * len(centroids)
    for distance, cluster in want.values():
        inertia[cluster] += distance
    for r in rows:
        assert (r.distance, r.cluster) == want[r.vec_id]
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_odd_vectors_ties_and_clashing_columns(spark):
    good = [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [-1e300, 1e300]), (None, [0.5, 0.5])]
    bad = [(4, None), (5, []), (6, [1.0]), (7, [1.0, None]), (8, [math.nan, 1.0]), (9, [math.inf, 1.0])]
    df = spark.createDataFrame([(*r, "x", 1) for r in good + bad], "id int, v array<double>, cluster string, _whole int")
    found = cluster_vectors(df, "v", df.id, clusters=3, rounds=2, size=2, keep=("id",))
    assert sorted((r.id or 0) for r in found.rows.collect()) == [0, 1, 2, 2, 3]
    assert len(found.centroids) == 3
    none = cluster_vectors(df.where("id > 3"), "v", df.id, clusters=3, rounds=2, size=2, keep=("id",))
    assert none.rows.columns == ["id", "cluster", "distance"] and none.rows.count() == 0
