"""Archive inspection and the format gate, on archives built here and on the given tables."""

from __future__ import annotations

import io
import os
import warnings
import zipfile

import duckdb
import pytest

from conftest import tables_root
from tidemark.plans import archive_jobs
from tidemark.sources import archives
from tidemark.sources.format_gate import checked_deliveries, format_gate
from tidemark.workspace import scratch_path

COLS = '{"Name": "string", "Number": "int", "Since": "date"}'
PREFIX = "landing/data-ingress/demo"


def _zip(members: dict[str, bytes], dirs: tuple[str, ...] = ()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for d in dirs:
            zf.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


GOOD = b'Name, Number,Since\n"A ""quoted"" name", "12", "2024-01-31"\n"two\nlines", "", ""\n'

# Made-up deliveries covering each rejection reason; contents are invented for the test.
CASES = {
    "good.zip": (_zip({"good.csv": GOOD}), None),
    "crlf_bom_upper.zip": (_zip({"x.csv": b"\xef\xbb\xbfNAME , number,SINCE\r\n a , -7 ,2024-02-29\r\n"}), None),
    "header_only.zip": (_zip({"h.csv": b"Name,Number,Since\n"}), None),
    "zero.zip": (b"", "not_zip"),
    "truncated.zip": (_zip({"good.csv": GOOD * 50})[:-30], "not_zip"),
    "empty_zip.zip": (_zip({}), "not_zip"),
    "escape.zip": (_zip({"../evil.csv": GOOD}), "unsafe_member"),
    "no_csv.zip": (_zip({"readme.txt": b"hello"}), "no_csv"),
    "swapped.zip": (_zip({"s.csv": b"Number,Name,Since\n1,a,2024-01-01\n"}), "bad_header"),
    "short.zip": (_zip({"s.csv": b"Name,Number,Since\na,1\n"}), "bad_row"),
    "long.zip": (_zip({"s.csv": b"Name,Number,Since\na,1,2024-01-01,x\n"}), "bad_row"),
    "unclosed.zip": (_zip({"s.csv": b'Name,Number,Since\na,1,"2024-01-01\nb,2,2024-01-02\n'}), "bad_row"),
    "bad_int.zip": (_zip({"s.csv": b"Name,Number,Since\na,1x,2024-01-01\n"}), "bad_value"),
    "big_int.zip": (_zip({"s.csv": b"Name,Number,Since\na,2147483648,2024-01-01\n"}), "bad_value"),
    "uk_date.zip": (_zip({"s.csv": b"Name,Number,Since\na,1,04/03/2020\n"}), "bad_value"),
    "two_members.zip": (_zip({"a.csv": GOOD, "b.csv": b"Name,Number,Since\na,1,2024-13-01\n"}), "bad_value"),
    "open_name.zip": (_zip({"s.csv": b'Name,Number,Since\n"open,1,2024-01-01\n'}), "bad_row"),
    "open_end.zip": (_zip({"s.csv": b'Name,Number,Since\na,1,2024-01-01\nb,2,"'}), "bad_row"),
    "inch.zip": (_zip({"s.csv": b'Name,Number,Since\na 5" pipe,1,2024-01-01\n'}), None),
    "latin.zip": (_zip({"s.csv": b"Name,Number,Since\ncaf\xe9,1,2024-01-01\n"}), "bad_row"),
    "long_int.zip": (_zip({"s.csv": b"Name,Number,Since\na," + b"9" * 5000 + b",2024-01-01\n"}), "bad_value"),
    "empty_member.zip": (_zip({"s.csv": b""}), "bad_header"),
    "wide.zip": (_zip({"s.csv": b"Name,Number,Since\na,1,2024-01-01\n" + b"x," * 30_000 + b"\n"}), "bad_row"),
    "wide_header.zip": (_zip({"s.csv": b"x," * 30_000 + b"\na,1,2024-01-01\n"}), "bad_header"),
    "commas.zip": (_zip({"s.csv": b'Name,Number,Since\n"' + b"x," * 30_000 + b'",1,2024-01-01\n'}), None),
    "folder.zip": (_zip({"d/a.csv": GOOD}, dirs=("d/",)), None),
}


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(f"{PREFIX}/{name}", data) for name, (data, _) in CASES.items()]
    blobs = spark.createDataFrame(rows, "archive_path string, content binary")
    feeds = spark.createDataFrame([("demo", PREFIX, COLS)], "feed_name string, source_prefix string, cols string")
    return blobs, feeds


def test_records_follow_the_dialect(spark):
    text = b'Name,Number,Since\r\na, "12" ,  2024-01-31  \r\n\r\n"b ""c""","",""\r\n" x\ny",,\n'
    blobs = spark.createDataFrame([(f"{PREFIX}/a.zip", _zip({"a.csv": text}))], "archive_path string, content binary")
    feeds = spark.createDataFrame([("demo", PREFIX, COLS)], "feed_name string, source_prefix string, cols string")
    _, rows = checked_deliveries(blobs, feeds)
    got = [(r.row_number, [v or None for v in r.fields]) for r in rows.orderBy("row_number").collect()]
    assert got == [(1, ["a", "12", "2024-01-31"]), (2, ['b "c"', None, None]), (3, [" x\ny", None, None])]


def test_format_gate_reasons(made_up):
    blobs, feeds = made_up
    got = {r["archive_path"].rsplit("/", 1)[1]: (r["accepted"], r["reason"]) for r in format_gate(blobs, feeds).collect()}
    want = {name: (reason is None, reason) for name, (_, reason) in CASES.items()}
    assert got == want


def test_inventory_and_extract(made_up):
    blobs, _ = made_up
    inv = {r["archive_path"].rsplit("/", 1)[1]: r for r in archives.archive_inventory(blobs).collect()}
    assert inv["zero.zip"]["readable"] is False and inv["zero.zip"]["members"] is None
    assert inv["truncated.zip"]["readable"] is False
    assert inv["two_members.zip"]["members"] == 2 and inv["two_members.zip"]["csv_members"] == 2
    assert inv["escape.zip"]["unsafe_members"] == 1
    assert inv["folder.zip"]["members"] == 1
    assert inv["no_csv.zip"]["csv_members"] == 0 and inv["no_csv.zip"]["unpacked_bytes"] == 5
    members = {(r["archive_path"].rsplit("/", 1)[1], r["member"]) for r in archives.zip_extract(blobs).collect()}
    assert ("escape.zip", "../evil.csv") in members
    assert ("folder.zip", "d/a.csv") in members and ("folder.zip", "d/") not in members
    assert not any(a in {"zero.zip", "truncated.zip", "empty_zip.zip"} for a, _ in members)


def test_staged_bytes_round_trip(spark, made_up):
    from tidemark.workspace import scratch_path

    blobs, _ = made_up
    staged = archives.stage_member_bytes(blobs, scratch_path(spark, "bytes"))
    rows = staged.orderBy("archive_path", "member", "seq").collect()
    rebuilt: dict[tuple, bytes] = {}
    for r in rows:
        key = (r["archive_path"].rsplit("/", 1)[1], r["member"])
        rebuilt[key] = rebuilt.get(key, b"") + bytes(r["chunk"])
    want = {}
    for name, (data, _) in CASES.items():
        zf = archives.open_zip(data)
        if zf is None:
            continue
        for info in zf.infolist():
            if not info.is_dir():
                want[(name, info.filename)] = zf.read(info)
    assert rebuilt == want
    assert all("/" not in r["member_key"] and ".." not in r["member_key"] for r in rows)


def test_header_drift(made_up):
    blobs, feeds = made_up
    got = {r["archive_path"].rsplit("/", 1)[1]: r for r in archives.header_drift(blobs, feeds).collect()}
    assert got["swapped.zip"]["reordered"] is True and got["swapped.zip"]["matches"] is False
    assert got["crlf_bom_upper.zip"]["matches"] is True
    assert "zero.zip" not in got
    stray = blobs.where(blobs.archive_path.endswith("/good.zip")).selectExpr("'elsewhere/good.zip' AS archive_path", "content")
    assert tuple(archives.header_drift(stray, feeds).first())[2:] == (3, 0, 3, False, False)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_given_archives_match_direct_reading(spark, scale):
    d = os.path.join(tables_root(), scale)
    blobs = duckdb.connect().execute(f"SELECT archive_path, content FROM '{d}/archive_blobs.parquet'").fetchall()
    want = set()
    for path, content in blobs:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    want.add((path, info.filename, info.file_size))
    got = {tuple(r) for r in archive_jobs.zip_extract(spark, d).collect()}
    assert got == want
    verdicts = archive_jobs.format_gate(spark, d).collect()
    assert len(verdicts) == len(blobs)
    assert any(r["accepted"] for r in verdicts) and any(not r["accepted"] for r in verdicts)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_inventory_and_drift_match_direct_reading(spark, scale):
    import csv
    import json

    d = os.path.join(tables_root(), scale)
    con = duckdb.connect()
    blobs = con.execute(f"SELECT archive_path, content FROM '{d}/archive_blobs.parquet'").fetchall()
    feeds = con.execute(f"SELECT source_prefix, cols FROM '{d}/feed_config.parquet'").fetchall()
    want_inv, want_drift = set(), set()
    for path, content in blobs:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            files = [i for i in zf.infolist() if not i.is_dir()]
            want_inv.add((
                path, len(content), True, len(files), sum(i.filename.lower().endswith(".csv") for i in files),
                sum(".." in i.filename or i.filename.startswith("/") for i in files), sum(i.file_size for i in files),
            ))
            declared = next((list(json.loads(c)) for p, c in feeds if path.startswith(p + "/")), [])
            for i in files:
                if not i.filename.lower().endswith(".csv"):
                    continue
                text = zf.read(i).decode("utf-8-sig")
                header = [h.strip().lower() for h in next(csv.reader(io.StringIO(text)), [])]
                dec = [n.lower() for n in declared]
                missing = sum(n not in header for n in dec)
                extra = sum(n not in dec for n in header)
                reordered = set(header) == set(dec) and header != dec
                want_drift.add((path, i.filename, len(header), missing, extra, reordered,
                                missing == 0 and extra == 0 and not reordered))
    assert {tuple(r) for r in archive_jobs.archive_inventory(spark, d).collect()} == want_inv
    assert {tuple(r) for r in archive_jobs.header_drift(spark, d).collect()} == want_drift


def test_encrypted_and_same_named_members(spark):
    # Made up for the test: the flag bit that marks a member as encrypted, set in both of its headers.
    locked = bytearray(_zip({"a.csv": GOOD}))
    locked[6] |= 1
    locked[locked.index(b"PK\x01\x02") + 8] |= 1
    twice = io.BytesIO()
    with zipfile.ZipFile(twice, "w") as zf, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        zf.writestr("a.csv", b"123")
        zf.writestr("a.csv", b"12345")
    rows = [("locked.zip", bytes(locked)), ("twice.zip", twice.getvalue())]
    blobs = spark.createDataFrame(rows, "archive_path string, content binary")
    staged = archives.stage_member_bytes(blobs, scratch_path(spark, "staged"))
    want = [("twice.zip", "a.csv", 3), ("twice.zip", "a.csv", 5)]
    assert sorted(map(tuple, archives.staged_sizes(staged).collect())) == want
    assert sorted(map(tuple, archives.zip_extract(blobs).collect())) == want
    feeds = spark.createDataFrame([("demo", "in", COLS)], "feed_name string, source_prefix string, cols string")
    reasons = {r.archive_path: r.reason for r in format_gate(blobs, feeds).collect()}
    assert reasons == {"locked.zip": "not_zip", "twice.zip": "bad_header"}


def test_every_rejected_archive_raises_an_event(spark):
    rows = [(f"{PREFIX}/a.zip", _zip({"a.csv": GOOD})), (f"{PREFIX}/b.zip", b""), ("elsewhere/c.zip", b"x")]
    blobs = spark.createDataFrame(rows, "archive_path string, content binary")
    feeds = spark.createDataFrame([("demo", "ingest-demo", PREFIX, COLS)], "feed_name string, Correlation_Id string, source_prefix string, cols string")
    path = scratch_path(spark, "events")
    verdicts = {r.archive_path: (r.feed_name, r.accepted) for r in archive_jobs.gate_with_events(blobs, feeds, path).collect()}
    assert verdicts == {rows[0][0]: ("demo", True), rows[1][0]: ("demo", False), rows[2][0]: (None, False)}
    events = [r.detail_type for r in spark.read.parquet(path).collect()]
    assert sorted(events) == ["ingest-demo incorrect file format", "unknown feed incorrect file format"]
