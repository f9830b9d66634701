"""Register reports and deltas against their SQL statements, on the smallest tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tidemark.plans import register_jobs as jobs

CASES = [
    ("snapshot_delta", jobs.SNAPSHOT_DELTA_SQL),
    ("stamp_partition", jobs.STAMP_PARTITION_SQL),
    ("union_snapshots", jobs.UNION_SNAPSHOTS_SQL),
    ("delta_stats", jobs.DELTA_STATS_SQL),
    ("company_current_state", jobs.COMPANY_CURRENT_STATE_SQL),
    ("company_change_log", jobs.COMPANY_CHANGE_LOG_SQL),
    ("cosmetic_changes", jobs.COSMETIC_CHANGES_SQL),
    ("removed_companies", jobs.REMOVED_COMPANIES_SQL),
    ("new_companies_per_snapshot", jobs.NEW_COMPANIES_PER_SNAPSHOT_SQL),
    ("status_transitions", jobs.STATUS_TRANSITIONS_SQL),
    ("reverted_rows", jobs.REVERTED_ROWS_SQL),
    ("company_timeline", jobs.COMPANY_TIMELINE_SQL),
    ("company_validity", jobs.COMPANY_VALIDITY_SQL),
    ("snapshot_profile", jobs.SNAPSHOT_PROFILE_SQL),
    ("company_name_history", jobs.COMPANY_NAME_HISTORY_SQL),
    ("snapshot_duplicates", jobs.SNAPSHOT_DUPLICATES_SQL),
    ("address_concentration", jobs.ADDRESS_CONCENTRATION_SQL),
    ("redelivery_diff", jobs.REDELIVERY_DIFF_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)
