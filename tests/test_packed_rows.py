"""Packed rows come back as they were, and only equal rows have equal texts and digests."""

from __future__ import annotations

import datetime

from tidemark.operators.packed_rows import packed, unpacked
from tidemark.operators.row_index import row_digest

# Made-up values that a careless text or digest would mix up.
TEXTS = [None, "", " ", "null", '"', '","', "a\\", "a\nb\r\n", "\t\0", "é😀", "[1]"]


def test_rows_survive_packing(spark):
    days = [None, datetime.date(2024, 2, 29)]
    data = [(a, b, n, d) for a in TEXTS for b in TEXTS for n in (None, -1) for d in days]
    rows = spark.createDataFrame(data, "`a.b` string, b string, n int, d date")
    got = unpacked(rows.select(packed(rows.columns)), rows.schema.fields)
    assert got.schema == rows.schema
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.collect()))
    assert rows.select(row_digest(rows.columns)).distinct().count() == len(data)
