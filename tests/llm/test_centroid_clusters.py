"""Column-blocked k-means against plain loops over whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from sparkmart.llm import centroid_clusters


def plain(vectors: dict[int, list[float]], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    centres = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    for turn in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for i, v in whole.items()}
        if turn < rounds:
            for n in range(len(centres)):
                mine = [whole[i] for i in whole if near[i][1] == n]
                centres[n] = [sum(c) // len(mine) for c in zip(*mine)] if mine else centres[n]
    return {i: (n, d) for i, (d, n) in near.items()}, centres


def test_clusters_equal_plain_loops(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(5, 20))
    vectors = {i: [float(x) for x in base[i % 5] + rng.normal(size=20) * 0.3] for i in range(300)}
    vectors |= {300 + i: vectors[i] for i in range(20)}
    odd = [(900, None), (901, [1.0]), (902, [None] * 20), (903, [float("nan")] * 20), (904, [float("inf")] * 20)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, part int, shard string")
    found, centroids = centroid_clusters.cluster_vectors(df.repartition(3), k=7, rounds=4, dim=20)
    expected, centres = plain(vectors, 7, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected and centroids.tolist() == centres


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, -0.5]), (2, [1e30, -1e30])], "vec_id long, embedding array<double>")
    found, centroids = centroid_clusters.cluster_vectors(df, dim=2)
    assert len(centroids) == 2 and [r.distance for r in found.collect()] == [0, 0]
    found, centroids = centroid_clusters.cluster_vectors(df.where("vec_id > 5"), dim=2)
    assert found.count() == 0 and len(centroids) == 0
