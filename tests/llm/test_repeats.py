"""Removal of repeated passages against a direct search of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.suffix_array import match_by_suffix_array, maximal_repeats, remove_repeated_bytes
from tidemark.llm.suffix_automaton import SuffixAutomaton, remove_repeated_passages


def direct(texts: dict[int, list], length: int) -> dict[int, list[bool]]:
    """Which symbols a window covers that also starts in a smaller document."""
    first: dict[tuple, int] = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - length + 1):
            first.setdefault(tuple(texts[doc][i : i + length]), doc)
    out = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[tuple(text[i : i + length])] < doc:
                gone[i : i + length] = [True] * length
        out[doc] = gone
    return out


def made_up_texts(seed: int) -> dict[int, str]:
    """Random words made up for the test, with copies, near copies and shared passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(60)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [prose(n) for n in (11, 12, 30, 90)]
    texts = {}
    for doc in range(60):
        words = prose(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)[rng.randint(0, 3) :]
        if doc % 5 == 4:
            words = texts[3 * (doc - rng.randint(1, 4))].split()
            for _ in range(rng.randint(0, 2)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts[doc * 3] = "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words)
    texts[1000] = "x" * 400
    texts[1001] = "x" * 300 + "y"
    texts[1002] = "a " * 200
    texts[1003] = "a " * 90 + "b"
    texts[1004] = ""
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_words(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, repeats string")
    want = direct({i: t.split() for i, t in texts.items()}, 12)
    for row in remove_repeated_passages(docs, 12).collect():
        gone = want[row.doc_id]
        assert row.text.split() == [w for w, g in zip(texts[row.doc_id].split(), gone, strict=True) if not g]
        assert (row.repeats.size, row.repeats.removed) == (len(gone), sum(gone))
        if not any(gone):
            assert row.text == texts[row.doc_id]


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes(spark, seed):
    texts = {i: t.encode() for i, t in made_up_texts(seed).items()}
    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string")
    want = direct(texts, 30)
    rows = remove_repeated_bytes(docs, 30).collect()
    assert len(rows) == len(texts)
    for row in rows:
        gone = want[row.doc_id]
        assert bytes(row.text) == bytes(b for b, g in zip(texts[row.doc_id], gone, strict=True) if not g)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert (row.repeats.size, row.repeats.removed, row.repeats.spans) == (len(gone), sum(gone), runs)


def test_groups_hold_all_occurrences(spark):
    texts = {i: t.encode() for i, t in made_up_texts(3).items() if i < 1000}
    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string")
    groups: dict[int, set] = {}
    covered = {i: [False] * len(t) for i, t in texts.items()}
    for row in maximal_repeats(docs, 30).collect():
        groups.setdefault(row.group_id, set()).add((row.doc_id, row.start, row.length))
        covered[row.doc_id][row.start : row.start + row.length] = [True] * row.length
    assert groups
    for group in groups.values():
        strings = {texts[doc][start : start + length] for doc, start, length in group}
        assert len(strings) == 1
        assert len(group) > 1
    windows: dict[bytes, set] = {}
    for doc, text in texts.items():
        for i in range(len(text) - 29):
            windows.setdefault(text[i : i + 30], set()).add((doc, i))
    for places in windows.values():
        if len({doc for doc, _ in places}) > 1:
            assert all(all(covered[doc][i : i + 30]) for doc, i in places)


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_removed_bytes_come_from_the_groups(letters):
    """Each start is cut by the longest repeat that begins there and that a smaller document has."""
    rng = np.random.default_rng(letters)
    sizes = rng.integers(4, 60, 50)
    docs = np.sort(rng.integers(0, 30, 50))
    bucket = rng.integers(0, letters, sizes.sum()).astype(np.uint8), np.append(0, np.cumsum(sizes)), docs, np.zeros(50, bool)
    longest: dict[tuple, tuple] = {}
    for segment, start, *repeat in zip(*(x.tolist() for x in match_by_suffix_array(4, True)(*bucket)), strict=True):
        if repeat[-1] < docs[segment]:
            longest[segment, start] = max(longest.get((segment, start), (0,)), tuple(repeat))
    removed = list(zip(*(x.tolist() for x in match_by_suffix_array(4, False)(*bucket)), strict=True))
    assert removed
    assert sorted(removed) == sorted((*at, *repeat) for at, repeat in longest.items())


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_odd_rows(spark, remove):
    """Nulls, equal ids, and other columns stay; nothing is removed from equal ids."""
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, None), (None, text, "n"), (None, text, "m"), (3, None, "c"), (4, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string").withColumn("page-url x", F.lit(1))
    got = sorted((str(r.doc_id), str(r._row), len(r.text or ""), r.repeats.removed > 0) for r in remove(docs).collect())
    n = len(text)
    assert got == sorted([("1", "a", n, False), ("1", "a", n, False), ("2", "None", 0, True), ("None", "n", 0, True), ("None", "m", 0, True), ("3", "c", 0, False), ("4", "d", 0, False)])
    assert remove(docs.limit(0)).collect() == []


def test_automaton_matches_direct_search():
    rng = random.Random(5)
    known = [[rng.randint(0, 2) for _ in range(rng.randint(0, 30))] for _ in range(20)]
    automaton = SuffixAutomaton()
    for sequence in known:
        automaton.add(sequence)
    strings = {tuple(s[a:z]) for s in known for a in range(len(s)) for z in range(a + 1, len(s) + 1)}
    probe = [rng.randint(0, 2) for _ in range(200)]
    for at, matched in enumerate(automaton.matching_statistics(probe), 1):
        assert matched == max((n for n in range(1, 31) if n <= at and tuple(probe[at - n : at]) in strings), default=0)
