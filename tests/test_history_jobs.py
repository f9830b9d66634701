"""The backfilled store and the jobs that read or change it, against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidemark.operators import history, publish
from tidemark.operators.ledger import read_ledger
from tidemark.plans import history_jobs as jobs

CASES = [
    ("backfill_history", jobs.BACKFILL_HISTORY_SQL),
    ("history_scan", jobs.HISTORY_SCAN_SQL),
    ("history_as_of", jobs.HISTORY_AS_OF_SQL),
    ("partition_overwrite", jobs.PARTITION_OVERWRITE_SQL),
    ("publish_table", jobs.PUBLISH_TABLE_SQL),
    ("partition_row_count", jobs.PARTITION_ROW_COUNT_SQL),
    ("table_shape_check", jobs.TABLE_SHAPE_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, sql)


def test_backfill_side_effects(spark, tables_dir):
    stores, table = jobs.backfilled(spark, tables_dir, "effects")
    hist = history.read_history(spark, stores.history)
    dates = sorted(r[0] for r in hist.select("date_sent").distinct().collect())
    # one partition per date, all registered in the catalog
    parts = sorted(r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    assert parts == dates
    # a query for one date reads only that partition
    plan = spark.table(table).where(F.col("date_sent") == dates[1])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_sent" in plan and dates[1] in plan
    # one ledger put per delivered file, the last one current
    puts = read_ledger(spark, stores.ledger_path)
    files = spark.read.parquet(f"{tables_dir}/register_rows.parquet").select("source_file").distinct().count()
    assert puts.count() == files
    latest = puts.orderBy(F.desc("written_at")).first()
    assert latest["Latest_File"] == max(r[0] for r in puts.select("Latest_File").collect())
    # every data file tagged three times
    tags = publish.read_tags(spark, stores.tags_root)
    assert tags.groupBy("object_path").count().where("count != 3").count() == 0
