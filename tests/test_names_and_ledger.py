"""Name rules, sizes and ledger tie-breaking on made-up listings and puts, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import names
from tidemark.operators import ledger, manifest

PREFIX = "land/in/feed"


def test_archive_names_and_dates(spark):
    rows = [
        ("land/in/feed/Co.Reg-2024-01-01.zip",),
        ("land/in/feed/Co.Reg-2024-01-01.zip.bak",),
        ("land/in/feed/Co.Reg-2024-13-01.zip",),
        ("land/in/feed/Co.Reg-2023-06-01-to-2024-12-01.zip",),
        ("land/in/feed/Co.Reg-latest.zip",),
        ("land/in/feed/co.reg-2024-01-01.zip",),
        ("land/in/feed/Co.Reg-2024-01-01.ZIP",),
        ("land/in/feed/CoXReg-2024-01-01.zip",),
        ("land/in/feed/tmp/Co.Reg-2024-02-01.zip.part",),
        ("land/in/feed/Co.Reg-2024-02-30.zip",),
    ]
    df = spark.createDataFrame(rows, "p string").withColumn("f", F.lit("Co.Reg"))
    out = df.select(
        "p",
        names.snapshot_file_name("p", F.col("f")).alias("name"),
        names.snapshot_date_text(names.snapshot_file_name("p", F.col("f"))).alias("d"),
        names.strict_archive_date(names.last_segment("p"), F.col("f")).alias("strict"),
    )
    got = {r["p"].rsplit("/", 1)[1]: (r["name"], r["d"], r["strict"]) for r in out.collect()}
    assert got["Co.Reg-2024-01-01.zip"] == ("Co.Reg-2024-01-01.zip", "2024-01-01", "2024-01-01")
    assert got["Co.Reg-2024-01-01.zip.bak"] == ("Co.Reg-2024-01-01.zip", "2024-01-01", None)
    assert got["Co.Reg-2024-13-01.zip"] == ("Co.Reg-2024-13-01.zip", "2024-13-01", None)
    assert got["Co.Reg-2023-06-01-to-2024-12-01.zip"][1] == "2024-12-01"
    assert got["Co.Reg-2023-06-01-to-2024-12-01.zip"][2] is None
    assert got["Co.Reg-latest.zip"] == ("Co.Reg-latest.zip", None, None)
    assert got["co.reg-2024-01-01.zip"] == (None, None, None)
    assert got["Co.Reg-2024-01-01.ZIP"] == (None, None, None)
    # the '.' of the prefix is literal, not a regex wildcard
    assert got["CoXReg-2024-01-01.zip"] == (None, None, None)
    assert got["Co.Reg-2024-02-01.zip.part"][0] == "Co.Reg-2024-02-01.zip"
    assert got["Co.Reg-2024-02-30.zip"][2] is None


def test_calendar_check_and_gib(spark):
    df = spark.createDataFrame(
        [("2024-02-29", 2345678), ("2023-02-29", 33554432), (None, 5000000003), ("2024-1-01", 0)], "d string, b bigint"
    )
    got = [tuple(r) for r in df.select(names.is_calendar_date("d"), names.bytes_to_gib("b")).collect()]
    assert got == [(True, 0.0022), (False, 0.0312), (None, 4.6566), (False, 0.0)]


def test_ancestors_turn_prefix_tests_into_equalities(spark):
    df = spark.createDataFrame([("a/b/c.zip",), ("top.zip",), ("a/b/",)], "p string")
    got = [r[0] for r in df.select(names.ancestors("p")).collect()]
    assert got == [["a", "a/b"], [], ["a", "a/b"]]


def test_ledger_latest_breaks_ties_and_separates_products(spark):
    t = dt.datetime(2024, 5, 5, 8, 30)
    puts = spark.createDataFrame(
        [
            ("k", "P", "F-2024-04-01.zip", "0.1", t - dt.timedelta(days=30)),
            ("k", "P", "F-2024-05-01.zip", "0.2", t),
            ("k", "P", "F-2024-05-01.zip", "0.2", t),
            ("k", "P", "F-2024-04-15.zip", None, t),
            ("k", "Q", "F-2024-01-01.zip", None, t + dt.timedelta(days=1)),
        ],
        "Correlation_Id string, DataProduct string, Latest_File string, CumulativeSizeBytes string, written_at timestamp",
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in ledger.ledger_latest(puts).collect()}
    assert got == {("k", "P"): ("F-2024-05-01.zip", "0.2"), ("k", "Q"): ("F-2024-01-01.zip", None)}


def test_next_snapshot_outcomes(spark):
    feeds = spark.createDataFrame(
        [
            ("one", "k1", "P", "F", f"{PREFIX}/one", "pub/one"),
            ("backlog", "k2", "P", "F", f"{PREFIX}/backlog", "pub/backlog"),
            ("fresh", "k3", "P", "F", f"{PREFIX}/fresh", "pub/fresh"),
            ("empty", "k4", "P", "F", f"{PREFIX}/empty", "pub/empty"),
            ("done", "k5", "P", "F", f"{PREFIX}/done", "pub/done"),
        ],
        "feed_name string, Correlation_Id string, DataProduct string, filename string, source_prefix string, "
        "destination_prefix string",
    )
    t = dt.datetime(2024, 1, 1)
    listing = spark.createDataFrame(
        [
            (f"{PREFIX}/one/F-2024-01-01.zip", 1, t),
            (f"{PREFIX}/one/F-2024-03-01.zip", 1, t),
            (f"{PREFIX}/backlog/F-2024-03-01.zip", 1, t),
            (f"{PREFIX}/backlog/F-2024-04-01.zip", 1, t),
            (f"{PREFIX}/fresh/F-2024-01-01.zip", 1, t),
            (f"{PREFIX}/fresh/F-2024-02-01.zip", 1, t),
            (f"{PREFIX}/empty/README.txt", 1, t),
            (f"{PREFIX}/done/F-2024-01-01.zip", 1, t),
        ],
        "object_path string, size_bytes bigint, modified_at timestamp",
    )
    puts = spark.createDataFrame(
        [
            ("k1", "P", "F-2024-02-01.zip", None, t),
            ("k2", "P", "F-2024-02-01.zip", None, t),
            ("k5", "P", "F-2024-01-01.zip", None, t),
        ],
        "Correlation_Id string, DataProduct string, Latest_File string, CumulativeSizeBytes string, written_at timestamp",
    )
    got = {r[0]: (r[2], r[3], r[4]) for r in ledger.next_snapshot(feeds, puts, listing).collect()}
    assert got == {
        "one": (1, "one", "F-2024-03-01.zip"),
        "backlog": (2, "backlog", None),
        "fresh": (2, "backlog", None),
        "empty": (0, "no_files", None),
        "done": (0, "up_to_date", None),
    }
    late = {(r[0], r[1]) for r in ledger.late_file_report(feeds, puts, listing).collect()}
    assert late == {("one", "F-2024-01-01.zip")}
    anomalies = {r[1].rsplit("/", 1)[1] for r in manifest.listing_anomalies(listing, feeds).collect()}
    assert anomalies == {"README.txt"}


def test_committing_twice_changes_nothing(spark):
    from tidemark.workspace import scratch_path

    t = dt.datetime(2024, 1, 1)
    puts = spark.createDataFrame(
        [("k1", "P", "F-2024-01-01.zip", "0.1", t), ("k2", "P", "G-2024-01-01.zip", None, t)],
        "Correlation_Id string, DataProduct string, Latest_File string, CumulativeSizeBytes string, written_at timestamp",
    )
    commit = spark.createDataFrame([("k1", "P", "F-2024-02-01.zip", 33554432)], "Correlation_Id string, DataProduct string, Latest_File string, size_bytes bigint")
    once = sorted(tuple(r) for r in ledger.ledger_after_commits(puts, commit).collect())
    twice = sorted(tuple(r) for r in ledger.ledger_after_commits(puts, commit.unionByName(commit)).collect())
    assert once == twice == [("k1", "P", "F-2024-02-01.zip", 33554432, 0.0312), ("k2", "P", "G-2024-01-01.zip", None, None)]
    path = scratch_path(spark, "ledger")
    ledger.write_ledger_puts(spark, path, commit)
    ledger.write_ledger_puts(spark, path, commit)
    current = ledger.ledger_latest(ledger.read_ledger(spark, path)).collect()
    assert [(r["Latest_File"], r["size_bytes"], r["CumulativeSizeBytes"]) for r in current] == [("F-2024-02-01.zip", 33554432, "0.0312")]
