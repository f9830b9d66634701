"""Line removal against a plain version, also after documents were added and taken out."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm.line_index import CuckooFilter, LineIndex, remove_repeated_lines

SPACE = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(docs: dict, among: dict | None = None) -> dict:
    first: dict[str, int] = {}
    for i in sorted(among or docs):
        for line in ((among or docs)[i] or "").split("\n"):
            first.setdefault(key(line), i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or first.get(key(x), i) >= i]
        out[i] = (None if text is None else "\n".join(stay), len(lines), len(lines) - len(stay))
    return out


def made_up(seed: int) -> dict:
    rng = random.Random(seed)
    common = ["All rights reserved.", " ALL rights reserved.\t", "short", "ééééééééé", "éééééééééé", "\x0bnine char", "ten chars!", "İstanbul is a city", ""]
    docs = {i * 3: "\n".join(rng.choice(common) if rng.random() < 0.5 else f"line number {rng.randint(0, 150)}" for _ in range(rng.randint(1, 12))) for i in range(120)}
    return docs | {1: None, 2: "", 4: "\n\n", 5: "All rights reserved.\r\n" * 3000}


def frame(spark, docs: dict):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], "doc_id long, text string, `a key` string, doc int").repartition(3)


def result(df) -> dict:
    return {r.doc_id: (r.text, r.repeats.lines, r.repeats.dropped) for r in df.collect()}


def test_lines_equal_plain_version(spark):
    docs = made_up(1)
    cut = remove_repeated_lines(frame(spark, docs))
    assert cut.columns == ["doc_id", "text", "a key", "doc", "repeats"]
    assert result(cut) == plain(docs)


def test_documents_come_and_go(spark):
    one, two = made_up(2), {i + 1000: t for i, t in made_up(3).items()} | {-5: "line number 7\nline number 8"}
    index = LineIndex.begin(spark, 4).add(frame(spark, one))
    both = index.add(frame(spark, two))
    assert result(both.cut(frame(spark, two))) == plain(two, one | two)
    left = {i: t for i, t in two.items() if i % 2}
    gone = both.remove(frame(spark, one)).remove(frame(spark, {i: t for i, t in two.items() if i not in left}))
    assert result(gone.cut(frame(spark, left))) == plain(left)
    size = lambda x: sum(int((np.frombuffer(r.cells, np.uint32) > 0).sum()) for r in x.filters.collect())
    assert size(gone) == size(LineIndex.begin(spark, 4).add(frame(spark, left)))
    assert result(index.cut(frame(spark, one))) == plain(one)  # the first index still stands


def test_odd_rows(spark):
    text = "the same long line\nanother line here"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.text), r.repeats.dropped) for r in remove_repeated_lines(docs).collect())
    assert got == [("3", text, 0), ("3", text, 0), ("None", "", 2), ("None", "None", 0)]
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_filter_holds_and_forgets():
    rng = np.random.default_rng(4)
    digests = np.unique(rng.integers(1, 2**32, 50_000, dtype=np.uint32))
    held, others = digests[::2], digests[1::2]
    cuckoo = CuckooFilter()
    for part in np.array_split(rng.permutation(held), 7):
        cuckoo.add(part)
    cuckoo.add(held[:1000])
    assert cuckoo.copies(held).tolist() == [2] * 1000 + [1] * (len(held) - 1000)
    assert not cuckoo.copies(others).any()
    cuckoo.remove(np.concatenate([held[:500], held[:500], held[500:1500]]))
    assert cuckoo.copies(held).tolist() == [0] * 500 + [1] * 500 + [0] * 500 + [1] * (len(held) - 1500)
