"""Listing, ledger and configuration jobs against their SQL statements."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tidemark.plans import control_jobs as jobs

CASES = [
    ("file_manifest", jobs.FILE_MANIFEST_SQL),
    ("filter_feed_files", jobs.FILTER_FEED_FILES_SQL),
    ("snapshot_file_name", jobs.SNAPSHOT_FILE_NAME_SQL),
    ("snapshot_date", jobs.SNAPSHOT_DATE_SQL),
    ("bytes_to_gib", jobs.BYTES_TO_GIB_SQL),
    ("dataset_size", jobs.DATASET_SIZE_SQL),
    ("listing_anomalies", jobs.LISTING_ANOMALIES_SQL),
    ("partition_file_tags", jobs.PARTITION_FILE_TAGS_SQL),
    ("partition_inventory", jobs.PARTITION_INVENTORY_SQL),
    ("ledger_latest", jobs.LEDGER_LATEST_SQL),
    ("next_snapshot", jobs.NEXT_SNAPSHOT_SQL),
    ("ledger_commit", jobs.LEDGER_COMMIT_SQL),
    ("ledger_audit", jobs.LEDGER_AUDIT_SQL),
    ("late_file_report", jobs.LATE_FILE_REPORT_SQL),
    ("load_latency", jobs.LOAD_LATENCY_SQL),
    ("normalize_columns", jobs.NORMALIZE_COLUMNS_SQL),
    ("declared_schema_check", jobs.DECLARED_SCHEMA_CHECK_SQL),
    ("feed_status", jobs.FEED_STATUS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_larger_tables(spark, name, sql):
    import os

    from conftest import tables_root

    d = os.path.join(tables_root(), "sf0.1")
    assert_same(getattr(jobs, name)(spark, d), d, sql)
