"""Landing folders of real files: listing, judging and counting them, and large members shared by several tasks."""

from __future__ import annotations

import csv
import io
import random
import zipfile

from tidemark.plans.landing import take_in
from tidemark.sources.csv_scan import csv_records
from tidemark.sources.format_gate import checked_deliveries
from tidemark.sources.listing import list_landing
from tidemark.workspace import read_log, scratch_path

import pytest

COLS = '{"Name": "string", "Size": "int"}'
FEEDS = (
    "feed_name string, Correlation_Id string, DataProduct string, filename string, source_prefix string, "
    "destination_prefix string, db_name string, table_name string, partitioning_column string, cols string"
)


def _feeds(spark, *places):
    return spark.createDataFrame([(n, f"{n}-ingest", n, n, at, f"out/{n}", "landing_db", n, "date_sent", COLS) for n, at in places], FEEDS)


def _zip(text: str | bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.csv", text)
    return buf.getvalue()


@pytest.fixture()
def landing(tmp_path):
    # Made-up deliveries: two good files, one empty, one far too wide, one that no feed owns.
    files = {
        "in/one/one-2024-01-01.zip": _zip('Name,Size\n"a\nb",1\na,1\na,1\n'),
        "in/one/deep/er/one-2024-02-01.zip": _zip("Name,Size\n"),
        "in/one/one-2024-03-01.zip": b"",
        "in/two/two-2024-01-01.zip": _zip("Name,Size\n" + "x," * 50_000 + "\n"),
        "other/notes.txt": b"hello",
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    return tmp_path, files


def test_listing_has_every_file(spark, landing):
    root, files = landing
    got = {r.object_path: r.size_bytes for r in list_landing(spark, str(root)).collect()}
    assert got == {f"{root}/{path}": len(content) for path, content in files.items()}


def test_every_file_is_judged(spark, landing):
    root, files = landing
    feeds = _feeds(spark, ("one", "in/one"), ("two", "in/two"), ("also_two", "in/two"))
    events = scratch_path(spark, "events")
    got = {(r.archive_path, r.feed_name): (r.size_bytes, r.accepted, r.reason, r.data_rows) for r in take_in(spark, str(root), feeds, events).collect()}
    size = {path: len(content) for path, content in files.items()}
    first, second, empty, wide, notes = files
    assert got == {
        (first, "one"): (size[first], True, None, 3),
        (second, "one"): (size[second], True, None, 0),
        (empty, "one"): (0, False, "not_zip", None),
        (wide, "two"): (size[wide], False, "bad_row", None),
        (wide, "also_two"): (size[wide], False, "bad_row", None),
        (notes, None): (5, None, None, None),
    }
    assert sorted(r.detail_type for r in read_log(spark, events).collect()) == [f"{n}-ingest incorrect file format" for n in ("also_two", "one", "two")]


def test_one_member_is_parsed_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.sources.csv_scan._ROW_GROUP_BYTES", 1 << 20)
    rng = random.Random(6)
    want = [("".join(rng.choices('abc ,"\n', k=rng.randint(1, 60))) + "x", rng.randint(0, 10**6)) for _ in range(60_000)]
    text = io.StringIO()
    csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([("Name", "Size"), *want])
    archives = spark.createDataFrame([("in/one/a.zip", _zip(text.getvalue()))], "archive_path string, content binary")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(512 << 10))
    try:
        verdicts, rows = checked_deliveries(archives, _feeds(spark, ("one", "in/one")))
        tasks = rows.selectExpr("spark_partition_id() AS task").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert verdicts.first().data_rows == len(want) and tasks > 1
    assert [(r.fields[0], int(r.fields[1])) for r in rows.orderBy("row_number").collect()] == want


def test_records_end_where_no_quote_is_open():
    text = b'a,"b\r\nc"\r\n\r\n 5" pipe,x\r\n "d"" \r\n,",e\r\n"open'
    assert list(csv_records(io.BytesIO(text))) == [('a,"b\nc"', False), (' 5" pipe,x', False), (' "d"" \n,",e', False), ("", True)]
    assert list(csv_records(io.BytesIO(b""))) == [("", False)]
    assert list(csv_records(io.BytesIO(b"caf\xe9\nb")))[0][1] is True
