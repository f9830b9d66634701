"""Quality statistics against plain counting, and learned rules on held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import quality_rules as rules


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + n for i in range(len(words) - 2) for n in range(3) if windows[tuple(words[i : i + 3])] > 1}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


TEXTS = [None, "", " \n ", "a", "a b c a b c", "é ü x\n\né ü x\n", "x\nx\nx", "\nx y\r\nx y\r\n", "#a* |b| <c>\n" * 4, "a a a a", "one two\n one two", "漢字 🙂 " * 30]


def test_statistics(spark):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("ab \n", k=rng.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for row in rules.with_statistics(docs).collect():
        s = row.statistics
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == counted(texts[row.doc_id]), repr(row.text)
        assert row.n_words == "own"


def made_up_document(rng: random.Random, bad: bool) -> str:
    """Made up for the test: bad documents shout or hold symbols."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
    if bad:
        words = [w.upper() for w in words] if rng.random() < 0.5 else [w + "***" for w in words]
    return " ".join(words)


def test_learned_rules_hold_on_other_documents(spark):
    rng = random.Random(1)
    bad = [rng.random() < 0.3 for _ in range(600)]
    docs = spark.createDataFrame([(i, made_up_document(rng, b)) for i, b in enumerate(bad)] + [(None, "x"), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not b)) for i, b in enumerate(bad[:300])] + [(1, None), (None, 0)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in rules.judge(docs, labels).collect()}
    assert all((judged[i].rule is not None) == bad[i] for i in range(300, 600))
    assert judged[900].base_failed
    assert {r.doc_id for r in rules.keep_good_documents(docs, labels).collect()} == {i for i, b in enumerate(bad) if not b}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "word " * 10), (2, " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.doc_id for r in rules.keep_good_documents(docs, labels).collect()] == [2]
    assert rules.judge(docs.limit(0), labels).collect() == []
    assert rules.learn_rules({"n_words": np.ones(9)}, np.arange(9) % 2 == 0) == []
