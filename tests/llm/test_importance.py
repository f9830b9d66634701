"""Importance resampling against a plain version that counts and scores one document at a time."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.gather import ranked
from tidemark.llm.importance import crc32_all, importance_ranks, resample


def features(text: str | None, longest: int) -> list[str]:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs: list[tuple], target: list[str | None], percent: int, least: int, longest: int) -> dict:
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    ours = Counter(bucket(f) for _, text in docs for f in features(text, longest))
    theirs = Counter(bucket(f) for text in target for f in features(text, longest))
    s_all, t_all = sum(ours.values()), sum(theirs.values())
    out = {}
    for i, text in docs:
        found = [math.floor(1000 * math.log((theirs[b] + 1) * (s_all + 10_000) / ((ours[b] + 1) * (t_all + 10_000)))) for b in map(bucket, features(text, longest))]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i, text in docs if len(features(text, 1)) >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(fit[: percent * len(fit) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_equal_plain_version(spark, longest):
    rng = random.Random(longest)
    word = lambda: "".join(rng.choices("abcdeABÉß9", k=rng.randint(1, 6)))
    docs = [(0, None), (1, ""), (2, "one"), (3, "x" * 5000 + " y"), (4, " . \n"), (5, "a " * 40_000)]
    docs += [(i, "".join(word() + rng.choice([" ", ", ", "\n", "_", " "]) for _ in range(rng.randint(1, 60)))) for i in range(6, 200)]
    target = [None, "", *(" ".join(word() for _ in range(30)) for _ in range(20))]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, importance int, `a b` string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_ranks(frame, goal, 30, longest_run=longest).collect()
    want = plain(docs, target, 30, 20, longest)
    assert {r.doc_id: (r.importance.n_features, r.importance.weight, r.importance.score, r["rank"]) for r in got} == want
    kept = resample(frame, goal, 30, longest_run=longest)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, v in want.items() if v[3])


def test_odd_rows(spark):
    text = "word " * 25
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, None)], "doc_id long, text string")
    rows = importance_ranks(docs, docs.limit(0), 100).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert importance_ranks(docs.limit(0), docs).collect() == []


def test_crcs_of_all_lengths():
    pieces = [bytes([n % 251]) * n for n in range(300)] * 2
    assert crc32_all(pa.array(pieces, pa.large_binary())).tolist() == [zlib.crc32(p) for p in pieces]


def test_numbers_follow_the_order_across_tasks(spark):
    values = np.random.default_rng(5).integers(0, 50, 4000).tolist()
    df = spark.createDataFrame(list(enumerate(values)), "i int, v int").repartition(7)
    rows = ranked(df, [df.v.desc(), df.i.asc()]).collect()
    assert [r.i for r in sorted(rows, key=lambda r: r["rank"])] == [i for i, v in sorted(enumerate(values), key=lambda x: (-x[1], x[0]))]
    assert sorted(r["rank"] for r in rows) == list(range(1, 4001))
