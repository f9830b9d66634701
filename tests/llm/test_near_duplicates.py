"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import keep_one_of_each_group, near_duplicates


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def direct(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    part = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return part


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO ", 5: "one two three", 6: "a b c d e", 7: "A b c d  e"}
    for group in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            base = copy if rng.random() < 0.5 else base  # some groups are chains of small changes
            texts[len(texts) * 7] = " ".join(copy)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    want = direct(texts)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t)) for i, t in texts.items()}
    assert {r.doc_id for r in keep_one_of_each_group(docs).collect()} == {i for i, c in want.items() if i == c}


def test_odd_rows(spark):
    text = "some words that are repeated in each of these rows"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (5, None), (None, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert got == [("3", "3", True), ("3", "3", True), ("5", "5", True), ("None", "3", False), ("None", "3", False)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 180)] + [(9, 200 + i) for i in range(50)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    part = {n: n for e in edges for n in e}
    for a, b in edges:
        low, high = sorted((part[a], part[b]))
        part = {n: low if p == high else p for n, p in part.items()}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: p for n, p in part.items() if n != p}


def test_long_texts_in_one_band_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.near_duplicates.BLOCK_BYTES", 20_000)
    monkeypatch.setattr("tidemark.llm.near_duplicates.LEADER_ROUNDS", 0)  # leave all to the comparison of blocks
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts: dict[int, str | None] = {}
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 25)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == direct(texts)
