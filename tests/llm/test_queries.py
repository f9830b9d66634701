"""The corpus queries and the pipeline on small tables made here, against plain versions of what they report."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def made_up_documents() -> list[tuple]:
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    docs = [(0, None, "en", "s1"), (1, "", None, "s1"), (2, " \n\t", "en", None), (3, "éa Ünï  x", "de", "s2"), (4, "# " * 60, "en", "s2")]
    for i in range(5, 90):
        words = rng.choices(vocabulary, k=rng.choice([5, 60, 200]))
        if i % 7 == 0:
            words[2:2] = [passage]
        text = "".join(w + rng.choice([" ", " ", "  ", "\n"]) for w in words) + "All rights reserved, as ever.\n" * (i % 3)
        docs.append((i, text, "de" if i % 2 else "en", rng.choice(["s1", "s1", "s2", "s3", None])))
    return docs + [(90, docs[10][1], "en", "s1"), (91, docs[10][1], "en", "s9")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    docs = made_up_documents()
    rows = [(i, t, lang, source, len(t or ""), "extra") for i, t, lang, source in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `row number` string").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 5 > 0), 0) for i, *_ in docs if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, {i: t for i, t, *_ in docs}, {i: s for i, _, _, s in docs}


def first_windows(units: dict, length: int) -> dict:
    first: dict = {}
    for i in sorted(units):
        for at in range(len(units[i]) - length + 1):
            first.setdefault(tuple(units[i][at : at + length]), i)
    return first


def removed(units: dict, length: int) -> dict:
    first = first_windows(units, length)
    out = {}
    for i, own in units.items():
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - length + 1):
            if first[tuple(own[at : at + length])] < i:
                gone[at : at + length] = True
        out[i] = gone
    return out


def test_repeated_passages(spark, tables):
    root, texts, _ = tables
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    gone = removed(words, 50)
    want = {i: (len(w), int(gone[i].sum()), sha(" ".join(x for x, g in zip(w, gone[i]) if not g))) for i, w in words.items()}
    assert {r[0]: tuple(r)[1:4] for r in queries.repeated_passages(spark, root).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()} == want
    assert any(g.any() for g in gone.values())


def test_repeated_bytes(spark, tables):
    root, texts, _ = tables
    data = {i: (t or "").encode() for i, t in texts.items()}
    want = {}
    for i, gone in removed(data, 50).items():
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
        want[i] = (len(gone), int(gone.sum()), spans, sha(bytes(b for b, g in zip(data[i], gone) if not g)))
    got = queries.repeated_bytes(spark, root).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_repeated_lines(spark, tables):
    root, texts, _ = tables
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    first: dict = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    got = queries.repeated_lines(spark, root).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_judged_documents(spark, tables):
    root, texts, _ = tables
    want = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[n : n + 3]) for n in range(len(words) - 2))
        covered = {n + k for n in range(len(words) - 2) if windows[tuple(words[n : n + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))
    rows = queries.judged_documents(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == want
    assert not any(r.kept and r.base_failed for r in rows)


def test_languages_are_learned_from_the_others(spark, tables):
    root, texts, _ = tables
    rows = {r.doc_id: r for r in queries.document_languages(spark, root).collect()}
    assert {i: r.held_out for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i] or "")) and 0 <= r.score <= 1 for i, r in rows.items())


def test_mixed_sources(spark, tables):
    root, texts, sources = tables
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    total = Counter()
    for i, s in sources.items():
        total[s] += size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(size.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * total[s]}
        for s in full or open_:
            target[s] = 2 * total[s] if full else share * weight[s]
        left -= sum(2 * total[s] for s in full)
        open_ = open_ - full if full else set()
    taken = Counter()
    for r in queries.mixed_sources(spark, root).collect():
        assert (r["size"], r.source_size) == (size[r.doc_id], total[sources[r.doc_id]])
        assert r.target == pytest.approx(target[sources[r.doc_id]]) and r.taken <= 2 * r["size"]
        taken[sources[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 200 for s in order)


def test_pipeline_takes_odd_documents(spark, tables, tmp_path):
    root, texts, _ = tables
    packed = corpus_pipeline.run(spark, root).collect()
    assert packed and {r.doc_id for r in packed} <= set(texts)
    places: dict = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    docs = spark.read.parquet(f"{root}/documents.parquet")
    odd = docs.unionByName(docs.limit(20)).unionByName(docs.limit(3).withColumn("doc_id", docs.doc_id * None))  # repeated rows and ids that are null
    for name, rows in (("odd", odd), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.read.parquet(f"{root}/labels.parquet").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert (corpus_pipeline.run(spark, f"{tmp_path}/{name}").count() > 0) == (name == "odd")
