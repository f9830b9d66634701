"""Declared-column checks on configurations built for the test, including malformed ones."""

from __future__ import annotations

from tidemark.operators import schema_checks
from tidemark.plans import control_jobs
from tidemark.sources.feeds import parse_declared_columns_text

COLS = ["feed_name", "partitioning_column", "cols"]


def _feeds(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_parse_keeps_order_and_repeats():
    assert parse_declared_columns_text('{"b": "int", "a": "string", "b": "date"}') == [
        (1, "b", "int"),
        (2, "a", "string"),
        (3, "b", "date"),
    ]
    assert parse_declared_columns_text('{"a": 1}') is None
    assert parse_declared_columns_text("[1, 2]") is None
    assert parse_declared_columns_text('{"a": "string"') is None
    assert parse_declared_columns_text(None) is None


def test_normalize_columns_flags_collisions(spark):
    feeds = _feeds(
        spark,
        [
            ("f1", "date_sent", '{"Reg Address.Care Of": "string", "RegAddress_CareOf": "string", "URI": "string"}'),
            ("f2", "date_sent", "not json"),
        ],
    )
    got = sorted(tuple(r) for r in schema_checks.normalize_columns(feeds).collect())
    assert got == [
        ("f1", 1, "Reg Address.Care Of", "string", "RegAddress_CareOf", True),
        ("f1", 2, "RegAddress_CareOf", "string", "RegAddress_CareOf", True),
        ("f1", 3, "URI", "string", "URI", False),
    ]


def test_declared_schema_check_reports_first_problem(spark):
    feeds = _feeds(
        spark,
        [
            ("ok", "date_sent", '{"a": "string", "b": "int", "c": "date"}'),
            ("json", "date_sent", '{"a": "string",'),
            ("type", "date_sent", '{"a": "decimal", "a.": "string", "a_": "string"}'),
            ("collide", "date_sent", '{"a b": "string", "ab": "string"}'),
            ("clash", "date_sent", '{"date sent": "string", "x": "string"}'),
            ("clash2", "date_sent", '{"date_sent": "string"}'),
        ],
    )
    got = {r["feed_name"]: (r["columns"], r["valid"], r["problem"]) for r in schema_checks.declared_schema_check(feeds).collect()}
    assert got == {
        "ok": (3, True, None),
        "json": (None, False, "bad_json"),
        "type": (3, False, "bad_type"),
        "collide": (2, False, "name_collision"),
        "clash": (2, True, None),
        "clash2": (1, False, "partition_clash"),
    }


def test_jobs_on_given_tables(spark, tables_dir):
    norm = control_jobs.normalize_columns(spark, tables_dir)
    assert norm.columns == ["feed_name", "position", "declared_name", "declared_type", "normalized_name", "collides"]
    rows = norm.where("feed_name = 'companies'").orderBy("position").collect()
    assert len(rows) == 55
    assert rows[2]["declared_name"] == "RegAddress.CareOf" and rows[2]["normalized_name"] == "RegAddress_CareOf"
    check = control_jobs.declared_schema_check(spark, tables_dir).collect()
    assert all(r["valid"] for r in check)
