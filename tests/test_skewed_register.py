"""Register jobs on a made-up register where one row and one postcode hold a third of the rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from tidemark.plans import register_jobs as jobs

COLUMNS = ["source_file", "CompanyName", "CompanyNumber", "RegAddress_PostCode", "CompanyStatus", "URI"]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    # Invented companies: every value here is made up for the test.
    rnd = random.Random(7)
    rows = []
    files = ["Reg-2024-01-01.zip", "Reg-2024-02-01.zip", "Reg-2024-02-01_1.zip", "Reg-2024-03-01.zip"]
    for f_i, f in enumerate(files):
        for c in range(600):
            if f_i == 3 and c % 50 == 0:
                continue
            status = "Active" if (c + f_i) % 7 else "Active - Proposal to Strike off"
            postcode = "XQ1 1ZZ" if c % 3 == 0 else rnd.choice(["ab1 2cd", "AB12CD", None, "", f"ZZ{c % 40} 9AA"])
            name = f"CO {c}" if (c + f_i) % 11 else f"co {c}"
            rows.append((f, name, f"{c:08d}", postcode, status, None if c % 5 else f"http://x/{c}"))
    hot = ("Reg-2024-01-01.zip", "HOT LTD", "99999999", "XQ1 1ZZ", "Active", None)
    rows += [hot] * (len(rows) // 2)
    table = pa.table({name: [r[i] for r in rows] for i, name in enumerate(COLUMNS)})
    d = tmp_path_factory.mktemp("skewed")
    pq.write_table(table, d / "register_rows.parquet")
    return str(d)


CASES = [
    ("snapshot_delta", jobs.SNAPSHOT_DELTA_SQL),
    ("delta_stats", jobs.DELTA_STATS_SQL),
    ("company_change_log", jobs.COMPANY_CHANGE_LOG_SQL),
    ("cosmetic_changes", jobs.COSMETIC_CHANGES_SQL),
    ("removed_companies", jobs.REMOVED_COMPANIES_SQL),
    ("new_companies_per_snapshot", jobs.NEW_COMPANIES_PER_SNAPSHOT_SQL),
    ("status_transitions", jobs.STATUS_TRANSITIONS_SQL),
    ("reverted_rows", jobs.REVERTED_ROWS_SQL),
    ("company_timeline", jobs.COMPANY_TIMELINE_SQL),
    ("snapshot_duplicates", jobs.SNAPSHOT_DUPLICATES_SQL),
    ("address_concentration", jobs.ADDRESS_CONCENTRATION_SQL),
    ("redelivery_diff", jobs.REDELIVERY_DIFF_SQL),
    ("company_current_state", jobs.COMPANY_CURRENT_STATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_skewed_register_matches_sql(spark, skewed_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, skewed_dir), skewed_dir, sql)


def test_hot_postcode_found_by_sketch(spark, skewed_dir):
    got = {r[0]: r[1] for r in jobs.postcode_heavy_hitters_approx(spark, skewed_dir).collect()}
    assert "XQ11ZZ" in got and got["XQ11ZZ"] > 0.3
