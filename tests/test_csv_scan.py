"""Staging archive members and reading them with Spark's strict CSV reader."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import types as T

from tidemark.sources import csv_scan
from tidemark.sources.feeds import Feed
from tidemark.sources.format_gate import checked_deliveries

SCHEMA = T.StructType(
    [
        T.StructField("Company Name", T.StringType()),
        T.StructField("Number", T.IntegerType()),
        T.StructField("Reg.CareOf", T.StringType()),
    ]
)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


# Made-up deliveries: quoting, a quoted newline, CRLF line ends, a byte-order mark and padding.
GOOD = (
    b'\xef\xbb\xbfCompany Name, Number,Reg.CareOf\r\n'
    b'"A ""B"" LTD", "007", "x"\r\n'
    b'"MULTI\r\nLINE LTD", "12", ""\r\n'
)
SECOND = b'Company Name,Number,Reg.CareOf\n"C LTD",3,"back\\slash"\n'
BAD_INT = b'Company Name,Number,Reg.CareOf\n"D LTD","1x","y"\n'


COLS = '{"Company Name": "string", "Number": "int", "Reg.CareOf": "string"}'
FEED = Feed("demo", "", "", "", "in", "", "", "", "date_sent", (("Company Name", "string"), ("Number", "int"), ("Reg.CareOf", "string")))


def _checked(spark, members):
    blobs = spark.createDataFrame([("in/a.zip", _zip(members))], "archive_path string, content binary")
    feeds = spark.createDataFrame([("demo", "in", COLS)], "feed_name string, source_prefix string, cols string")
    verdicts, rows = checked_deliveries(blobs, feeds)
    return verdicts.first()["reason"], csv_scan.typed_rows(rows.select("fields"), FEED)


def test_members_parse_to_declared_types(spark):
    reason, df = _checked(spark, {"a.csv": GOOD, "b.CSV": SECOND, "notes.txt": b"x"})
    assert reason is None
    assert df.columns == ["CompanyName", "Number", "Reg_CareOf"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [('A "B" LTD', 7, "x"), ("C LTD", 3, "back\\slash"), ("MULTI\nLINE LTD", 12, None)]


def test_rejected_archives_leave_no_rows(spark):
    for members, reason in (({"a.csv": GOOD, "../evil.csv": SECOND}, "unsafe_member"), ({"a.csv": GOOD, "bad.csv": BAD_INT}, "bad_value")):
        found, df = _checked(spark, members)
        assert found == reason and df.count() == 0


def test_bad_value_fails_the_forced_parse(spark, tmp_path):
    (tmp_path / "bad.csv").write_bytes(BAD_INT)
    df = csv_scan.csv_strict_scan(spark, [str(tmp_path / "bad.csv")], SCHEMA)
    assert df.count() == 1
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST|FAILED_READ"):
        csv_scan.force_parse(df)


def test_collisions_are_rejected(spark):
    df = spark.createDataFrame([("a", "b")], "`a b` string, `ab` string")
    with pytest.raises(ValueError):
        csv_scan.normalize_columns(df)


def test_list_objects_reads_metadata_only(spark, tmp_path):
    from tidemark.sources.listing import list_objects

    os.makedirs(tmp_path / "feed" / "sub")
    (tmp_path / "feed" / "A-2024-01-01.zip").write_bytes(b"12345")
    (tmp_path / "feed" / "sub" / "x.txt").write_bytes(b"1")
    got = sorted((r["object_path"].rsplit("/", 1)[1], r["size_bytes"]) for r in list_objects(spark, str(tmp_path / "feed")).collect())
    assert got == [("A-2024-01-01.zip", 5), ("x.txt", 1)]


def test_single_line_feeds_can_split_files(spark, tmp_path):
    # Made-up single-line delivery: no value holds a newline.
    lines = ["Company Name,Number,Reg.CareOf"] + [f'"C{i} LTD",{i},"x"' for i in range(2000)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n")
    df = csv_scan.csv_strict_scan(spark, [str(tmp_path / "big.csv")], SCHEMA, multiline=False)
    csv_scan.force_parse(df)
    assert df.count() == 2000
