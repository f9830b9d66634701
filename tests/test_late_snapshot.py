"""A late snapshot leaves the history that loading everything in time would have left."""

from __future__ import annotations

from collections import Counter

import pytest

from tidemark.operators import history
from tidemark.plans.backfill import backfill
from tidemark.plans.late import repair_late
from tidemark.plans.stores import feed_stores
from tidemark.sources.feeds import Feed
from tidemark.workspace import scratch_path

FEED = Feed("late", "late-ingest", "L", "L", "in", "out", "late_db", "late_rows", "date_sent", (("Name", "string"), ("Size", "int")))
# Made-up deliveries with repeats, NULLs, and rows that go and come back.
FILES = {
    "L-2024-01-01.zip": [("a", 1), ("a", 1), (None, 2), ("b", 3)],
    "L-2024-02-01.zip": [("a", 1), ("c", None), ("c", None), ("d", 4)],
    "L-2024-03-01.zip": [("c", None), ("d", 4), (None, 2), ("e", 5)],
    "L-2024-04-01.zip": [("b", 3), ("f", 6)],
}


def _history(spark, files):
    rows = [(f, *r) for f in files for r in FILES[f]]
    stores = feed_stores(scratch_path(spark, "late"), FEED)
    backfill(spark, stores, spark.createDataFrame(rows, "source_file string, Name string, Size int"))
    return stores


def _rows(spark, stores):
    return Counter(map(tuple, history.read_history(spark, stores.history).collect()))


@pytest.mark.parametrize("late", [*FILES])
def test_repair_equals_loading_in_time(spark, late):
    want = _rows(spark, _history(spark, FILES))
    stores = _history(spark, [f for f in FILES if f != late])
    before = {r[:2]: r[2] for r in _rows(spark, stores)}
    snapshot = spark.createDataFrame(FILES[late], "Name string, Size int")
    placed = {(r[0], r[1]): (r[2], r[3]) for r in repair_late(spark, stores, late, snapshot).collect()}
    assert _rows(spark, stores) == want
    assert placed == {r[:2]: (r[2], before.get(r[:2])) for r in want if r[:2] in FILES[late]}
    files = {r.object_path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stores.history.root).selectExpr("path AS object_path").collect()}
    repair_late(spark, stores, late, snapshot)
    again = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stores.history.root).selectExpr("path AS object_path")
    assert {r.object_path for r in again.collect()} == files


def test_an_empty_late_snapshot_changes_nothing(spark):
    stores = _history(spark, FILES)
    want = _rows(spark, stores)
    empty = spark.createDataFrame([], "Name string, Size int")
    assert repair_late(spark, stores, "L-2023-12-01.zip", empty).count() == 0
    assert _rows(spark, stores) == want
