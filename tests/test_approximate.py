"""The approximate register queries against exact counts, within their stated error bounds."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import tables_root
from oracle import duckdb_rows
from tidemark.operators.presence import add_summaries, companies_in_period
from tidemark.operators.register import heavy_hitters
from tidemark.plans import register_jobs
from tidemark.workspace import scratch_path


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_distinct_companies_within_three_percent(spark, scale):
    d = os.path.join(tables_root(), scale)
    exact = dict(
        duckdb.connect()
        .execute(f"SELECT source_file, count(DISTINCT CompanyNumber) FROM '{d}/register_rows.parquet' GROUP BY 1")
        .fetchall()
    )
    got = {r[0]: r[1] for r in register_jobs.distinct_companies_approx(spark, d).collect()}
    assert got.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.03 * n, (f, got[f], n)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_postcode_heavy_hitters_bounds(spark, scale):
    d = os.path.join(tables_root(), scale)
    con = duckdb.connect()
    total = con.execute(f"SELECT count(*) FROM '{d}/register_rows.parquet'").fetchone()[0]
    exact = dict(
        con.execute(
            rf"""SELECT nullif(upper(regexp_replace(RegAddress_PostCode, '\s', '', 'g')), '') AS k, count(*)
                FROM '{d}/register_rows.parquet' GROUP BY 1 HAVING k IS NOT NULL"""
        ).fetchall()
    )
    got = {r[0]: r[1] for r in register_jobs.postcode_heavy_hitters_approx(spark, d).collect()}
    for k, n in exact.items():
        share = n / total
        if share >= 0.01:
            assert k in got, k
        if share < 0.005:
            assert k not in got, k
        if k in got:
            assert abs(got[k] - share) <= 0.0025
    assert "XQ11ZZ" in got


def test_heavy_hitters_on_skewed_input(spark):
    # Made-up keys: one key holds a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)]
    rows += [(None,)] * 1000
    df = spark.createDataFrame(rows, "k string").repartition(8)
    assert {r[0]: r[1] for r in heavy_hitters(df, "k", 0.01).collect()} == {"hot": 0.3}


def test_companies_in_every_period(spark, tables_dir):
    got = {(r.from_date, r.to_date): r.companies_approx for r in register_jobs.companies_in_period(spark, tables_dir).collect()}
    sql = "WITH" + register_jobs._KEPT_SQL + """
    SELECT a.date_sent, b.date_sent, (SELECT count(DISTINCT CompanyNumber) FROM snap WHERE date_sent BETWEEN a.date_sent AND b.date_sent)
    FROM kept a JOIN kept b ON a.date_sent <= b.date_sent"""
    want = {(a, b): n for a, b, n in duckdb_rows(tables_dir, sql)[1]}
    assert got.keys() == want.keys()
    assert all(abs(got[period] - n) <= 0.03 * n for period, n in want.items())


def test_a_new_snapshot_only_adds_its_summary(spark):
    path = scratch_path(spark, "summaries")
    month = lambda date, *companies: spark.createDataFrame([(date, c) for c in companies], "date_sent string, CompanyNumber string")
    add_summaries(month("2024-01-01", "A", "B", "B"), path)
    add_summaries(month("2024-02-01", "C"), path)
    add_summaries(month("2024-02-01", "A", "D"), path)  # a redelivery
    got = {(r.from_date, r.to_date, round(r.companies_approx)) for r in companies_in_period(spark, path).collect()}
    assert got == {("2024-01-01", "2024-01-01", 2), ("2024-02-01", "2024-02-01", 2), ("2024-01-01", "2024-02-01", 3)}
