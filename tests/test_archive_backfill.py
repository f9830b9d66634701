"""The archive backfill against a plain replay over the same accepted deliveries."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile
from collections import Counter

import duckdb
import pytest

from conftest import tables_root
from tidemark.plans import archive_jobs
from tidemark.sources.feeds import parse_declared_columns_text


def _typed(value, kind):
    if value is None:
        return None
    if kind == "int":
        return int(value)
    if kind == "date":
        return dt.date.fromisoformat(value)
    return value


def parsed_rows(tables_dir: str) -> dict[str, dict[str, list[tuple]]]:
    """For each feed the rows of each acceptable delivery, parsed and typed in plain Python."""
    con = duckdb.connect()
    feeds = con.execute(f"SELECT feed_name, cols, source_prefix FROM '{tables_dir}/feed_config.parquet'").fetchall()
    blobs = con.execute(f"SELECT archive_path, content FROM '{tables_dir}/archive_blobs.parquet'").fetchall()
    found: dict[str, dict[str, list[tuple]]] = {}
    for feed, cols, prefix in feeds:
        declared = [(n, t) for _, n, t in parse_declared_columns_text(cols)]
        for path, content in blobs:
            if not path.startswith(prefix + "/"):
                continue
            rows = []
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.filename.lower().endswith(".csv"):
                            text = io.StringIO(zf.read(info).decode("utf-8-sig"), newline="")
                            header, *records = csv.reader(text, skipinitialspace=True, strict=True)
                            assert [h.strip().lower() for h in header] == [n.lower() for n, _ in declared]
                            rows += [tuple(_typed(v or None, k) for v, (_, k) in zip(r, declared, strict=True)) for r in records]
            except (AssertionError, ValueError, csv.Error):
                continue
            found.setdefault(feed, {})[path.rsplit("/", 1)[1]] = rows
    return found


def replay(by_file: dict[str, list[tuple]]) -> Counter:
    parts: dict[str, list[tuple]] = {}
    for f in sorted(by_file):
        d = re.match(r"^.*-([0-9]{4}-[0-9]{2}-[0-9]{2}).*\.zip", f).group(1)
        hist = [r for dd, rs in parts.items() if dd < d for r in rs]
        parts[d] = list(by_file[f]) if not hist else list(set(by_file[f]) - set(hist))
    return Counter(r + (d,) for d, rs in parts.items() for r in rs)


def _text(values) -> tuple:
    return tuple(None if v is None else str(v) for v in values)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_archive_backfill_equals_replay(spark, scale):
    d = os.path.join(tables_root(), scale)
    got = Counter((r.feed_name, *(f.value for f in r.fields), r.date_sent) for r in archive_jobs.archive_backfill(spark, d).collect())
    want = Counter()
    for feed, by_file in parsed_rows(d).items():
        want.update({(feed, *_text(row)): n for row, n in replay(by_file).items()})
    assert got == want and got


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_strict_scan_equals_plain_reading(spark, scale):
    d = os.path.join(tables_root(), scale)
    rows = archive_jobs.csv_strict_scan(spark, d).collect()
    got = Counter((r.feed_name, r.archive_path.rsplit("/", 1)[1], *(f.value or None for f in r.fields)) for r in rows)
    want = Counter((feed, f, *_text(r)) for feed, files in parsed_rows(d).items() for f, rows in files.items() for r in rows)
    assert got == want and got
