"""Packing: places without gaps or overlaps, the lower bound, and the tokenizer's ids."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tidemark.llm import packing


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["", "Hello  world's\n\n end ", "été — naïve 漢字 🙂\t x", "a<|endoftext|> b", "x" * 3000, " \n \r\n", "١٢ 12ab"]:
        assert packing.token_ids(text, folder) == tokenizer.encode(text, add_special_tokens=False).ids


def test_bound_and_best_fit():
    rng = np.random.default_rng(3)
    for high in (11, 60, 101):
        lengths = rng.integers(1, high, 500)
        sequence, offset, free = packing.best_fit_decreasing(lengths, 100)
        assert packing.fewest_sequences(lengths, 100) <= len(free)
        assert (np.bincount(sequence, lengths) == 100 - free).all()
        assert (free >= 0).all()
    assert packing.fewest_sequences(np.array([60, 60, 60]), 100) == 3
    assert packing.fewest_sequences(np.array([], int), 100) == 0


@pytest.mark.parametrize("per_partition", [50_000, 30])
def test_every_token_has_one_place(spark, monkeypatch, per_partition):
    monkeypatch.setattr(packing, "PARTITION_PIECES", per_partition)
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["one", "two", "three"], k=rng.choice([0, 3, 20, 60, 150]))) for i in range(200)}
    rows = [(i, t, i) for i, t in texts.items()] + [(7, texts[7], 0), (None, "x", 1), (500, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id long")
    placed = packing.pack_documents(docs, 64).collect()
    folder = os.environ["TOKENIZER_DIR"]
    used: dict[int, list] = {}
    for row in placed:
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
        text = "x" if row.doc_id is None else texts.get(row.doc_id, "")
        ids = np.array([*packing.token_ids(text, folder), 0], "<u4")
        assert zlib.crc32(ids[row.start : row.start + row.length].tobytes()) == row.ids_crc32
        assert row.length == 64 or row.piece == 0
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(len(packing.token_ids(t or "", folder)) + 1 for _, t, _ in rows)
    assert sum(r.length for r in placed) == total
    lengths = np.array([r.length for r in placed])
    assert len(used) <= 1.03 * packing.fewest_sequences(lengths, 64) + 1


def test_empty(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_long_white_space():
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 1_000_000):
        ids = packing.token_ids(text, os.environ["TOKENIZER_DIR"])
        assert len(ids) > 10_000 and ids == packing._patient_tokenizer(os.environ["TOKENIZER_DIR"]).encode(text, add_special_tokens=False).ids
    assert packing.token_ids("x" + " " * 99_000, os.environ["TOKENIZER_DIR"]) == packing._patient_tokenizer(os.environ["TOKENIZER_DIR"]).encode("x" + " " * 99_000).ids
