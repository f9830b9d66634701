"""The load of all feeds in one run, and the report of format events."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.operators.ledger import LEDGER_SCHEMA, read_ledger
from tidemark.plans.all_feeds import load_feeds
from tidemark.plans.archive_jobs import format_report
from tidemark.plans.lease import leased
from tidemark.plans.stores import feed_stores
from tidemark.sources.feeds import load_feed
from tidemark.workspace import read_log, scratch_path

CONFIG = (
    "feed_name string, Correlation_Id string, DataProduct string, filename string, source_prefix string, "
    "destination_prefix string, db_name string, table_name string, partitioning_column string, cols string"
)


def _config(spark, names):
    cols = {"clash": '{"a b": "string", "ab": "int"}'}
    rows = [(n, f"{n}-ingest", n, n, f"in/{n}", f"out/{n}", "feeds_db", n, "date_sent", cols.get(n, '{"Name": "string", "Size": "int"}')) for n in names]
    return spark.createDataFrame(rows, CONFIG)


def _zip(text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.csv", text)
    return buf.getvalue()


def test_each_feed_loads_by_itself(spark):
    config = _config(spark, ["good", "split", "wrong", "lost", "clash", "idle", "busy"])
    root = scratch_path(spark, "feeds")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{root}/ledger")
    # Made-up deliveries: one per feed, in two volumes for "split"; that of "lost" is listed only.
    texts = {
        "good": ["Name,Size\na,1\na,1\nb,\n"], "split": ["Name,Size\na,1\n", "Name,Size\nb,2\n"], "wrong": ["Name,Size\na,x\n"],
        "clash": ["a b,ab\nx,1\n"],
    }
    rows = [(f, f"{f}-2024-01-01.zip", f"in/{f}/{i}.zip", _zip(t)) for f, parts in texts.items() for i, t in enumerate(parts)]
    deliveries = spark.createDataFrame(rows, "feed_name string, file_name string, archive_path string, content binary")
    listed = [f"in/{f}/{f}-2024-01-01.zip" for f in (*texts, "lost", "busy")] + ["in/busy/busy-2024-02-01.zip"]
    listing = spark.createDataFrame([(p, 1, dt.datetime(2024, 1, 1)) for p in listed], "object_path string, size_bytes bigint, modified_at timestamp")
    got = {name: (r.outcome, r.snapshot_rows, r.new_rows) for name, r in load_feeds(spark, config, listing, deliveries, root)}
    assert got == {
        "good": ("loaded", 3, 3), "split": ("loaded", 2, 2), "wrong": ("rejected", None, None), "lost": ("rejected", None, None),
        "clash": ("failed", None, None), "idle": ("no_files", None, None), "busy": ("backlog", None, None),
    }
    stored = history.read_history(spark, feed_stores(root, load_feed(config, "split")).history)
    assert sorted(map(tuple, stored.collect())) == [("a", 1, "2024-01-01"), ("b", 2, "2024-01-01")]
    events = read_log(spark, f"{root}/events").collect()
    assert sorted(e.detail_type for e in events) == ["lost-ingest incorrect file format", "wrong-ingest incorrect file format"]
    again = {name: r.outcome for name, r in load_feeds(spark, config, listing, deliveries, root)}
    assert again["good"] == "up_to_date" and again["wrong"] == "rejected"


def test_feeds_may_share_a_landing_folder(spark):
    config = _config(spark, ["thin", "broad"]).withColumn("source_prefix", F.lit("in/both"))
    config = config.withColumn("cols", F.when(F.col("feed_name") == "broad", '{"Name": "string", "Size": "int", "Place": "string"}').otherwise(F.col("cols")))
    root = scratch_path(spark, "shared")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{root}/ledger")
    texts = {"thin": "Name,Size\na,1\n", "broad": "Name,Size,Place\na,1,x\nb,2,y\n"}  # made up for the test
    rows = [(f, f"{f}-2024-01-01.zip", f"in/both/{f}-2024-01-01.zip", _zip(t)) for f, t in texts.items()]
    deliveries = spark.createDataFrame(rows, "feed_name string, file_name string, archive_path string, content binary")
    listing = deliveries.select(F.col("archive_path").alias("object_path"), F.lit(1).cast("long").alias("size_bytes"), F.current_timestamp().alias("modified_at"))
    got = {name: (r.outcome, r.new_rows) for name, r in load_feeds(spark, config, listing, deliveries, root)}
    assert got == {"thin": ("loaded", 1), "broad": ("loaded", 2)}


def test_format_report_counts_by_feed_and_month(spark):
    config = _config(spark, ["a", "companies"])
    verdicts = [
        ("in/a/x-2024-01-01.zip", "a", "bad_row"), ("in/a/x-2024-01-09.zip", "a", None), ("in/a/x-2024-02-01.zip", "a", None),
        ("in/a/x.zip", "a", "not_zip"), ("elsewhere/x-2024-01-01.zip", None, "bad_header"),
    ]
    # Made-up events; the first one is delivered twice.
    march = dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    events = [("1", "REGISTER incorrect file format", march)] * 2 + [("2", "register incorrect file format", march)]
    report = format_report(
        spark.createDataFrame(verdicts, "archive_path string, feed_name string, reason string"),
        spark.createDataFrame(events, "id string, detail_type string, time timestamp"), config,
    )
    assert {tuple(map(str, r)) for r in report.collect()} == {
        ("a", "2024-01", "2", "1", "['bad_row']", "0"), ("a", "None", "1", "1", "['not_zip']", "0"), ("companies", "2024-03", "0", "0", "[]", "1"),
    }


def test_runs_started_at_once_load_each_feed_once(spark):
    names = [f"feed{i}" for i in range(4)]
    config = _config(spark, names)
    root = scratch_path(spark, "at-once")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{root}/ledger")
    rows = [(f, f"{f}-2024-01-01.zip", f"in/{f}/{f}-2024-01-01.zip", _zip("Name,Size\na,1\n")) for f in names]  # made up for the test
    deliveries = spark.createDataFrame(rows, "feed_name string, file_name string, archive_path string, content binary")
    listing = deliveries.select(F.col("archive_path").alias("object_path"), F.lit(1).cast("long").alias("size_bytes"), F.current_timestamp().alias("modified_at"))
    with ThreadPoolExecutor(2) as pool:
        runs = [r.result() for r in [pool.submit(load_feeds, spark, config, listing, deliveries, root) for _ in range(2)]]
    outcomes = {name: sorted(dict(run)[name].outcome for run in runs) for name in names}
    assert all("loaded" in o and set(o) <= {"loaded", "busy", "up_to_date"} and o.count("loaded") == 1 for o in outcomes.values()), outcomes
    assert read_ledger(spark, f"{root}/ledger").count() == len(names)


def test_an_abandoned_lease_runs_out(spark):
    folder = scratch_path(spark, "lease")
    with leased(spark, folder, 60) as first:
        with leased(spark, folder, 60) as second:
            assert first.held() and second is None
        with leased(spark, folder, -1) as later:  # as if the time were over
            assert later.held() and not first.held()
    with leased(spark, folder, 60) as again:
        assert again.number == 3


def _month(spark, root, config, names, month):
    """Load one made-up delivery for each feed; the outcomes, and the number of Spark jobs that it took."""
    text = "Name,Size\na,1\na,1\n" + (f"b,{month}\n" if month > 1 else "")
    rows = [(f, f"{f}-2024-0{month}-01.zip", f"in/{f}/{f}-2024-0{month}-01.zip", _zip(text)) for f in names]
    deliveries = spark.createDataFrame(rows, "feed_name string, file_name string, archive_path string, content binary")
    listing = deliveries.select(F.col("archive_path").alias("object_path"), F.lit(1).cast("long").alias("size_bytes"), F.current_timestamp().alias("modified_at"))
    group = f"{root}-{month}"
    spark.sparkContext.setJobGroup(group, "load")
    got = {(r.outcome, r.history_rows, r.snapshot_rows, r.new_rows) for _, r in load_feeds(spark, config, listing, deliveries, root)}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("others", "others")
    return got, jobs


def test_more_feeds_take_hardly_more_jobs(spark, caplog):
    jobs = []
    for names in (["few0", "few1"], [f"many{i}" for i in range(5)]):
        root = scratch_path(spark, "jobs")
        spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{root}/ledger")
        config = _config(spark, names)
        got, taken = _month(spark, root, config, names, 1)
        assert got == {("loaded", 0, 2, 2)}
        jobs.append(taken)
    assert jobs[1] < jobs[0] + 6  # Spark may choose a join that takes another job
    assert _month(spark, root, config, names, 2)[0] == {("loaded", 2, 3, 1)}
    assert spark.table("feeds_db.many3").where("date_sent = '2024-02-01'").count() == 1
    assert not caplog.records  # no feed had to be loaded by itself
