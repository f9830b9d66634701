"""The one-pass backfill and its statistics against a plain replay of the loads, file by file."""

from __future__ import annotations

import re
from collections import Counter

import duckdb

from tidemark.operators import delta
from tidemark.workspace import read_table


def replay(tables_dir: str):
    """Load every file in name order the slow way: diff against strictly earlier dates, replace
    the file's own date; the first load keeps its repeats."""
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/register_rows.parquet')")
    rows = cur.fetchall()
    by_file: dict[str, list[tuple]] = {}
    for r in rows:
        by_file.setdefault(r[0], []).append(tuple(r[1:]))
    parts: dict[str, list[tuple]] = {}
    stats = []
    for f in sorted(by_file):
        d = re.match(r"^.*-([0-9]{4}-[0-9]{2}-[0-9]{2}).*\.zip", f).group(1)
        history = [r for dd, rs in parts.items() if dd < d for r in rs]
        snap = by_file[f]
        new = list(snap) if not history else list(set(snap) - set(history))
        stats.append((f, d, len(history), len(snap), len(new), len(new) == 0, len(snap) < len(history)))
        parts[d] = new
    stored = Counter(r + (d,) for d, rs in parts.items() for r in rs)
    return stats, stored


def test_first_seen_rows_equal_replay(spark, tables_dir):
    _, stored = replay(tables_dir)
    got = Counter(tuple(r) for r in delta.first_seen_rows(read_table(spark, tables_dir, "register_rows")).collect())
    assert got == stored


def test_delta_stats_equal_replay(spark, tables_dir):
    stats, _ = replay(tables_dir)
    got = sorted(tuple(r) for r in delta.delta_stats(read_table(spark, tables_dir, "register_rows")).collect())
    assert got == sorted(stats)
