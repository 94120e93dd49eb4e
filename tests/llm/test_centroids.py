"""Centroid clustering against plain k-means in Python's own whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ecopanel.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, id string, distance int"


def plain_kmeans(rows, dimensions, scale, clusters, rounds, seed):
    """Sorted (id, cluster, distance), the centroids, and the inertia of each cluster."""
    kept = []
    for vec_id, vector, *_ in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(float(np.float32(x)) * scale) for x in vector]))
    digest = lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    order = sorted(kept, key=lambda r: (r[0] is None, "" if r[0] is None else digest(r[0]), r[1]))
    means = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(means))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        means = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else m for k, m in enumerate(means)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    return sorted(found, key=str), means, [sum(d for _, k, d in found if k == n) for n in range(len(means))]


@pytest.mark.parametrize("block, chunk", [(1, 7), (2, 50), (3, 1000)])
def test_clusters_equal_plain_kmeans(spark, block, chunk):
    rnd = random.Random(5)
    vector = lambda: [rnd.gauss(rnd.choice([-1, 0, 1]), 0.3) for _ in range(6)]
    rows = [(i, vector(), "a", "b", 1) for i in range(300)]
    rows += [(1000 + i, rows[0][1], "a", "b", 1) for i in range(60)] + [rows[3], rows[3], (None, vector(), "a", "b", 1)]
    odd = [None, [], [0.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [-1e-30] * 6]
    rows += [(2000 + i, v, None, None, None) for i, v in enumerate(odd)]
    settings = dict(dimensions=6, scale=16, clusters=9, rounds=4, seed=3)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = centroids.cluster_vectors(table, **settings, block=block, chunk=chunk)
    members, means, inertia = plain_kmeans(rows, **settings)
    assert sorted(map(tuple, found.members.collect()), key=str) == members
    assert found.centroids.tolist() == means
    assert found.inertia == inertia


def test_fewer_vectors_than_clusters_and_none(spark):
    few = centroids.cluster_vectors(spark.createDataFrame([(1, [0.5, 2.0], "", "", 0)] * 2, SCHEMA), dimensions=2)
    assert [r["cluster"] for r in few.members.collect()] == [0, 0]
    assert len(few.centroids) == 2 and few.inertia == [0, 0]
    none = centroids.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert none.members.count() == 0 and none.inertia == []
