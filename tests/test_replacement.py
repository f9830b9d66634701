"""Replaced partitions are whole for every reader of the table, also when the job breaks off half way."""

from __future__ import annotations

from collections import Counter

import pytest

from tidemark.operators import history
from tidemark.plans import replacement
from tidemark.plans.backfill import backfill
from tidemark.plans.late import repair_late
from tidemark.plans.stores import feed_stores
from tidemark.sources.feeds import Feed
from tidemark.workspace import scratch_path

# Made-up deliveries.
FILES = {
    "R-2024-01-01.zip": [("a", 1), ("b", 2)],
    "R-2024-02-01.zip": [("a", 1), ("c", 3), ("d", 4)],
    "R-2024-03-01.zip": [("c", 3), ("e", 5), (None, 6)],
}
COLUMNS = "Name string, Size int"


def _stores(spark, table, files=FILES):
    feed = Feed("replaced", "replaced-ingest", "R", "R", "in", "out", "replaced_db", table, "date_sent", (("Name", "string"), ("Size", "int")))
    stores = feed_stores(scratch_path(spark, "replaced"), feed)
    backfill(spark, stores, spark.createDataFrame([(f, *r) for f in files for r in FILES[f]], f"source_file string, {COLUMNS}"))
    return stores


def _stored(spark, stores):
    return Counter(map(tuple, history.read_history(spark, stores.history).collect()))


def _published(spark, stores):
    return Counter(map(tuple, spark.table(stores.feed.qualified_table).collect()))


class BrokenOff(Exception):
    pass


def _break_off(monkeypatch, stores, seen=lambda: None):
    """Let the overwriting of the stored folders empty them and then fail, as a lost job would."""
    write = history.write_partitions

    def failing(rows, store):
        if store.root != stores.history.root:
            return write(rows, store)
        for (value,) in rows.select("date_sent").distinct().collect():
            history.clear_partition(rows.sparkSession, store, value)
        seen()
        raise BrokenOff

    monkeypatch.setattr(history, "write_partitions", failing)


def test_readers_see_whole_partitions_and_a_later_run_finishes(spark, monkeypatch):
    stores = _stores(spark, "whole")
    rows = spark.createDataFrame([("x", 1, "2024-02-01"), ("y", None, "2024-02-01")], f"{COLUMNS}, date_sent string")
    kept = {r: n for r, n in _stored(spark, stores).items() if r[2] == "2024-01-01"}
    want = Counter(kept) + Counter(map(tuple, rows.collect()))
    with monkeypatch.context() as patched:
        _break_off(patched, stores)
        with pytest.raises(BrokenOff):
            replacement.replace_partitions(spark, stores, rows, ["2024-02-01", "2024-03-01"])
    assert _stored(spark, stores) != want
    assert _published(spark, stores) == want
    assert replacement.finish_replacement(spark, stores)
    assert _stored(spark, stores) == _published(spark, stores) == want
    assert not replacement.finish_replacement(spark, stores)


def test_a_late_repair_that_broke_off_is_finished_by_the_next(spark, monkeypatch):
    want = _stored(spark, _stores(spark, "in_time"))
    late = "R-2024-02-01.zip"
    stores = _stores(spark, "late", [f for f in FILES if f != late])
    snapshot = spark.createDataFrame(FILES[late], COLUMNS)
    with monkeypatch.context() as patched:
        _break_off(patched, stores, lambda: seen.append(_published(spark, stores)))
        seen = []
        with pytest.raises(BrokenOff):
            repair_late(spark, stores, late, snapshot)
    assert seen == [want]
    repair_late(spark, stores, late, snapshot)
    assert _stored(spark, stores) == _published(spark, stores) == want


def test_rows_of_other_partitions_are_refused(spark):
    stores = _stores(spark, "refused")
    before = _stored(spark, stores)
    rows = spark.createDataFrame([("x", 1, "2024-02-01")], f"{COLUMNS}, date_sent string")
    with pytest.raises(ValueError, match="2024-02-01"):
        replacement.replace_partitions(spark, stores, rows, ["2024-03-01"])
    assert _stored(spark, stores) == before
