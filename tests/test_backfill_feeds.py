"""The backfill of many feeds at once."""

from __future__ import annotations

from dataclasses import replace

from tidemark.operators import history, publish
from tidemark.operators.ledger import read_ledger
from tidemark.plans.backfill import backfill_feeds
from tidemark.plans.stores import feed_stores
from tidemark.sources.feeds import Feed
from tidemark.workspace import scratch_path


def _backfilled(spark, names):
    """Stores after a backfill of made-up deliveries, and the number of Spark jobs that it took."""
    root = scratch_path(spark, "many")
    feeds = [Feed(n, f"{n}-ingest", "D", n, f"in/{n}", f"out/{n}", "many_db", n, "date_sent", (("Name", "string"), ("Size", "int"))) for n in names]
    stores = [replace(feed_stores(f"{root}/{i}", f), ledger_path=f"{root}/ledger") for i, f in enumerate(feeds)]
    rows = [(n, f"{n}-2024-0{month}-01.zip", [n, size]) for n in names for month, size in ((1, "1"), (1, "1"), (2, "1"), (2, "2"), (2, "2"))]
    rows = spark.createDataFrame(rows, "feed_name string, source_file string, fields array<string>")
    spark.sparkContext.setJobGroup(root, "backfill")
    backfill_feeds(spark, stores, rows)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))
    spark.sparkContext.setJobGroup("others", "others")
    return stores, jobs


def test_more_feeds_take_no_more_jobs(spark):
    _, few = _backfilled(spark, ["f1", "f2"])
    stores, many = _backfilled(spark, [f"g{i}" for i in range(6)])
    assert few == many
    for store in stores:
        name = store.feed.name
        want = [(name, 1, "2024-01-01"), (name, 1, "2024-01-01"), (name, 2, "2024-02-01")]
        assert sorted(tuple(r) for r in history.read_history(spark, store.history).collect()) == want
        assert sorted(tuple(r) for r in spark.table(store.feed.qualified_table).collect()) == want
        tagged = publish.read_tags(spark, store.tags_root).where("tag_key = 'table'").collect()
        assert {(r["date_sent"], r["tag_value"]) for r in tagged} == {("2024-01-01", name), ("2024-02-01", name)}
    puts = read_ledger(spark, stores[0].ledger_path).where("Correlation_Id = 'g3-ingest'").orderBy("written_at").collect()
    assert [p["Latest_File"] for p in puts] == ["g3-2024-01-01.zip", "g3-2024-02-01.zip"] and puts[0]["size_bytes"] < puts[1]["size_bytes"]
