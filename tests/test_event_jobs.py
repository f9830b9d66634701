"""Event rules, alarm windows and run reports against their SQL statements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables_root
from oracle import assert_same
from tidemark.operators import events
from tidemark.plans import event_jobs as jobs

CASES = [
    ("match_event_rules", jobs.MATCH_EVENT_RULES_SQL),
    ("windowed_alarms", jobs.WINDOWED_ALARMS_SQL),
    ("event_quarantine", jobs.EVENT_QUARANTINE_SQL),
    ("late_event_report", jobs.LATE_EVENT_REPORT_SQL),
    ("duplicate_event_report", jobs.DUPLICATE_EVENT_REPORT_SQL),
    ("run_outcomes", jobs.RUN_OUTCOMES_SQL),
    ("step_outcomes", jobs.STEP_OUTCOMES_SQL),
    ("monthly_run_report", jobs.MONTHLY_RUN_REPORT_SQL),
    ("landed_partitions", jobs.LANDED_PARTITIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    d = os.path.join(tables_root(), scale)
    assert_same(getattr(jobs, name)(spark, d), d, sql)


def test_only_one_complete_json_object_is_valid(spark):
    good = ['{"a": 1}', '{"a": "it\'s"}\n', ' {} ', '{"a": {"b": "}"}, "c": "\\\""}']
    bad = [None, "", "{", '{"a": 1} x}', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', "[1]", "1", "{'a': 1}", '{"a": 1']
    rows = spark.createDataFrame([(t,) for t in good + bad], "detail string").select("detail", events.valid_detail(F.col("detail"))).collect()
    assert {r[0]: r[1] for r in rows} == {t: t in good for t in good + bad}
