"""The monthly load from a landing folder of ZIP deliveries, end to end."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

import pytest

from tidemark.operators import history, ledger, publish
from tidemark.plans.monthly import run_monthly_load
from tidemark.plans.stores import feed_stores
from tidemark.sources.feeds import load_feed
from tidemark.workspace import scratch_path

COLS = '{"Company Name": "string", "CompanyNumber": "int", "RegAddress.PostCode": "string"}'


def _zip(text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("member.csv", text.encode())
    return buf.getvalue()


HEADER = "Company Name, CompanyNumber,RegAddress.PostCode\n"
# Made-up deliveries: an update, a removal, a revert, a new company and a repeat in the first file.
DELIVERIES = {
    "Demo-2024-01-01.zip": HEADER + '"ONE LTD", "1", "AB1 2CD"\n"TWO LTD", "2", ""\n"TWO LTD", "2", ""\n',
    "Demo-2024-02-01.zip": HEADER + '"ONE LTD", "1", "ZZ9 9ZZ"\n"TWO LTD", "2", ""\n"THREE LTD", "3", "XY1 1XY"\n',
    "Demo-2024-03-01.zip": HEADER + '"ONE LTD", "1", "AB1 2CD"\n"THREE LTD", "3", "XY1 1XY"\n"FOUR, LTD", "4", "Q1"\n',
}


@pytest.fixture()
def setup(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    feeds = spark.createDataFrame(
        [("demo", "demo-ingest", "DM", "Demo", "unused", "published/demo", "demo_db", "demo_table", "date_sent", COLS)],
        "feed_name string, Correlation_Id string, DataProduct string, filename string, source_prefix string, "
        "destination_prefix string, db_name string, table_name string, partitioning_column string, cols string",
    )
    return landing, feeds, scratch_path(spark, "monthly")


def test_loads_month_by_month(spark, setup):
    landing, feeds, work = setup
    outcomes = []
    for name, text in DELIVERIES.items():
        (landing / name).write_bytes(_zip(text))
        outcomes += [r.outcome for r in run_monthly_load(spark, feeds, "demo", str(landing), work)]
    outcomes += [r.outcome for r in run_monthly_load(spark, feeds, "demo", str(landing), work)]
    assert outcomes == ["loaded", "loaded", "loaded", "up_to_date"]
    stores = feed_stores(work, load_feed(feeds, "demo"))
    got = Counter(tuple(r) for r in history.read_history(spark, stores.history).collect())
    assert got == Counter(
        {
            ("ONE LTD", 1, "AB1 2CD", "2024-01-01"): 1,
            ("TWO LTD", 2, None, "2024-01-01"): 2,
            ("ONE LTD", 1, "ZZ9 9ZZ", "2024-02-01"): 1,
            ("THREE LTD", 3, "XY1 1XY", "2024-02-01"): 1,
            ("FOUR, LTD", 4, "Q1", "2024-03-01"): 1,
        }
    )
    assert spark.table("demo_db.demo_table").count() == 6
    assert ledger.ledger_latest(ledger.read_ledger(spark, stores.ledger_path)).first()["Latest_File"] == "Demo-2024-03-01.zip"
    assert publish.read_tags(spark, stores.tags_root).select("date_sent").distinct().count() == 3
