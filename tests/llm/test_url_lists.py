"""URL lists: entries count only while they are in force."""

from __future__ import annotations

from datetime import datetime

from tidemark.llm.url_lists import judge_captures


def test_entries_in_force(spark):
    day = lambda n: datetime(2024, 1, n)
    log = [
        ("Bad.example.", "spam", "add", day(5)), ("bad.example", "spam", "remove", day(10)), ("bad.example", "spam", "add", day(10)),
        ("bad.example", "malware", "add", day(20)), ("ok.example/ads/", "ads", "add", day(1)), (None, "x", "add", day(1)), ("ok.example", "x", "add", None),
    ]
    cases = [
        ("http://bad.example/", 4, None), ("http://bad.example/", 5, "spam"), ("https://me:pw@www.BAD.example:80/x?q#f", 9, "spam"),
        ("http://bad.example", 10, None), ("http://bad.example", 19, None), ("http://bad.example", 21, "malware"), ("http://notbad.example/", 21, None),
        ("http://ok.example/ads/1/2/3/4", 3, "ads"), ("http://ok.example/adsense", 3, None), ("http://www.ok.example/ads", 3, None), ("nothing", 3, None), (None, 3, None), ("", 3, None),
    ]
    captures = [(i, url, day(n), "x") for i, (url, n, _) in enumerate(cases)] + [(99, "http://bad.example/", None, "x")]
    captures = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, entry string")
    rows = {r.page_id: r for r in judge_captures(captures, spark.createDataFrame(log, "entry string, category string, action string, at timestamp")).collect()}
    assert {i: rows[i].category for i in range(len(cases))} == {i: c for i, (_, _, c) in enumerate(cases)}
    assert all(r.blocked == (r.category is not None) for r in rows.values())
    assert len(rows) == len(cases) + 1
    assert judge_captures(captures.limit(0), spark.createDataFrame([], "entry string, category string, action string, at timestamp")).collect() == []


def test_entries_of_any_depth(spark):
    at = datetime(2024, 1, 1)
    log = spark.createDataFrame([("deep.example/a/b/c/d/e", "x", "add", at)], "entry string, category string, action string, at timestamp")
    urls = ["http://deep.example/a/b/c/d/e", "http://deep.example/a/b/c/d/e/f/g?q", "http://deep.example/a/b/c/d", "http://deep.example/a/b/c/d/else", "http://deep.example"]
    captures = spark.createDataFrame([(i, url, at) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id for r in judge_captures(captures, log).collect() if r.blocked} == {0, 1}


def test_entry_in_two_categories(spark):
    day = lambda n: datetime(2024, 1, n)
    log = [("two.example", "spam", "add", day(1)), ("two.example", "malware", "add", day(3)), ("two.example", "spam", "remove", day(5)), ("two.example", "malware", "remove", day(7))]
    log = spark.createDataFrame(log, "entry string, category string, action string, at timestamp")
    captures = spark.createDataFrame([(n, "http://two.example/", day(n)) for n in (2, 4, 6, 8)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id: r.category for r in judge_captures(captures, log).collect()} == {2: "spam", 4: "malware", 6: "malware", 8: None}


def test_entries_are_read_like_urls(spark):
    at = datetime(2024, 1, 1)
    entries = ["slashes.example/x//y", "[::1]", "port.example:8080", " blank.example/a ", "https://scheme.example/b/?q", "", " ", "/only/path"]
    log = spark.createDataFrame([(e, "x", "add", at) for e in entries], "entry string, category string, action string, at timestamp")
    urls = ["http://slashes.example//x/y/z", "http://[::1]:80/a", "http://port.example/", " http://blank.example/a\n", "http://scheme.example/b", "http://other.example/only/path", "http://blank.example/b"]
    captures = spark.createDataFrame([(i, url, at) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id for r in judge_captures(captures, log).collect() if r.blocked} == {0, 1, 2, 3, 4}
