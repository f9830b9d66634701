"""Clusters against a plain version that compares every vector with every centroid in each round."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tidemark.llm.clustering import cluster_vectors, loosening


def plain(rows: list[tuple], k: int, rounds: int, scale: int = 64) -> tuple[dict, list]:
    vectors = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}
        if turn < rounds:
            members = [[vectors[i] for i, (_, n) in found.items() if n == c] for c in range(len(centroids))]
            centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else centroids[c] for c, m in enumerate(members)]
    return {i: (n, d) for i, (d, n) in found.items()}, centroids


@pytest.mark.parametrize("k, rounds", [(5, 4), (1, 2), (400, 1)])
def test_clusters_equal_plain_version(spark, k, rounds):
    rng = np.random.default_rng(k)
    middles = rng.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + rng.normal(size=8) * 0.3).round(1).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [None] * 8)]
    frame = spark.createDataFrame([(*r, 3) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found, clusters = cluster_vectors(frame, k, rounds, dimensions=8)
    want, centroids = plain(rows, k, rounds)
    got = found.collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    assert clusters.centroids == centroids
    assert clusters.sizes == [sum(r.cluster == c for r in got) for c in range(len(centroids))]
    assert clusters.inertias == [sum(r.distance for r in got if r.cluster == c) for c in range(len(centroids))]


def test_loosening_is_safe_and_smaller_than_the_drift():
    rng = np.random.default_rng(8)
    smaller = 0
    for _ in range(200):
        old = rng.normal(size=(4, 5)) * 5
        new = old + rng.normal(size=(4, 5))
        radius = rng.uniform(0, 3, 4)
        loose = loosening(old, new, radius)
        for a in range(4):
            at = rng.normal(size=(300, 5))
            points = old[a] + at / np.linalg.norm(at, axis=1)[:, None] * radius[a]
            others = [j for j in range(4) if j != a]
            gained = max((np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)).max() for j in others)
            assert gained <= loose[a]
            drift = max(np.linalg.norm(new[j] - old[j]) for j in others)
            assert loose[a] <= drift * 1.001
            smaller += loose[a] < 0.9 * drift
    assert smaller > 200


def test_repeated_rows_and_no_rows(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    found, clusters = cluster_vectors(frame, 3, dimensions=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0, 0]
    found, clusters = cluster_vectors(frame.limit(0), 3, dimensions=2)
    assert found.collect() == [] and clusters.centroids == []
