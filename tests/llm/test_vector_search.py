"""Nearest neighbours against a full comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import vector_search


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS", 500)
    monkeypatch.setattr(vector_search, "QUERIES", 40)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 48)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [1.0] * 47 + [None], [float("inf")] + [0.0] * 47, [1.0, 2.0]]
    rows += [(2000 + 20 * i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 48, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found: dict[int, list] = {}
    for row in vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    assert set(found) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(float), 0
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len(set(best) & {r.vec_id for r in near})
        assert [r.rank for r in near] == list(range(1, 21))
        assert [r.score for r in near] == [scores[r.vec_id] for r in near]
        assert near == sorted(near, key=lambda r: (-r.score, r.vec_id))
    assert hits >= 0.97 * 20 * len(found)
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []
