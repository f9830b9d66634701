"""Mixing: targets against a plain loop, and taken words against targets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidemark.llm import mixture


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, free, out = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in free}
        out |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    sources = ["a", "b", "c", "é", "Z", "one", None]
    rows = [(i, "w " * rng.choice([0, 5, 40, 200, 3000]), s) for i, s in enumerate(rng.choices(sources, [30, 9, 9, 9, 9, 1, 4], k=700))]
    rows += [(5000, None, "a"), (5001, "", "only empty"), (7, "again " * 9, "b"), (7, "again " * 9, "b"), (None, "x y", "c")]
    return spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, source string, size string")


def test_targets_are_met(docs, monkeypatch):
    monkeypatch.setattr(mixture, "GROUP_DOCUMENTS", 100)
    rows = mixture.mixture_report(docs).collect()
    assert len(rows) == docs.count()
    sizes: Counter = Counter()
    taken: Counter = Counter()
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
    want = plain_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(want[row.source])
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.03, abs=5)
    assert sorted(map(str, mixture.mixture_report(docs).collect())) == sorted(map(str, rows))
    mixed = Counter(mixture.mix_sources(docs).select("doc_id", "text", "source", "size").collect())
    assert sum(len((r.text or "").split()) * n for r, n in mixed.items()) == sum(taken.values())
    assert {r["size"] for r in mixed} == {"own"}


def test_targets_of_equal_sources(spark):
    sizes = {f"s{i:02}": 100 + i % 7 for i in range(20)}
    rows = mixture.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


def test_empty(docs):
    assert mixture.mixture_report(docs.limit(0)).collect() == []
    assert mixture.mix_sources(docs.limit(0)).collect() == []
