"""A withdrawn snapshot leaves the history that loading all others would have left."""

from __future__ import annotations

from collections import Counter

import pytest

from tidemark.operators import history
from tidemark.plans.backfill import backfill
from tidemark.plans.stores import feed_stores
from tidemark.plans.withdrawal import withdraw
from tidemark.sources.feeds import Feed
from tidemark.workspace import scratch_path

FEED = Feed("withdrawn", "w-ingest", "W", "W", "in", "out", "withdrawn_db", "withdrawn_rows", "date_sent", (("Name", "string"), ("Size", "int")))
# Made-up deliveries with repeats, NULLs, rows that go and come back, and one date delivered twice.
FILES = {
    "W-2024-01-01.zip": [("a", 1), ("a", 1), (None, 2), ("b", 3)],
    "W-2024-02-01.zip": [("a", 1), ("c", None), ("c", None), ("d", 4), ("wrong", 0)],
    "W-2024-03-01.zip": [("c", None), ("c", None), ("d", 4), (None, 2), ("e", 5)],
    "W-2024-04-01.zip": [("b", 3), ("f", 6), ("d", 4)],
    "W-2024-04-01_1.zip": [("b", 3), ("f", 7), ("d", 4), ("wrong", 0)],
    "W-2024-05-01.zip": [("f", 6), ("f", 7), ("g", None)],
}


def _rows(spark, files):
    return spark.createDataFrame([(f, *r) for f in files for r in FILES[f]], "source_file string, Name string, Size int")


def _history(spark, files):
    stores = feed_stores(scratch_path(spark, "withdrawn"), FEED)
    backfill(spark, stores, _rows(spark, files))
    return stores


def _stored(spark, stores):
    return Counter(map(tuple, history.read_history(spark, stores.history).collect()))


@pytest.mark.parametrize("wrong", [*FILES])
def test_withdrawal_equals_never_loading(spark, wrong):
    want = _stored(spark, _history(spark, [f for f in FILES if f != wrong]))
    stores = _history(spark, FILES)
    before = {r[:2] for r in _stored(spark, stores) if r[2] == wrong[2:12]}
    placed = {(r[0], r[1]): r[2] for r in withdraw(spark, stores, wrong, _rows(spark, FILES)).collect()}
    assert _stored(spark, stores) == want
    dates = {r[:2]: r[2] for r in want}
    assert placed == {r: dates.get(r) for r in before}
    table = spark.table("withdrawn_db.withdrawn_rows")
    assert Counter(map(tuple, table.collect())) == want
    withdraw(spark, stores, wrong, _rows(spark, FILES))
    assert _stored(spark, stores) == want
