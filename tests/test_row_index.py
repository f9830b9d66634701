"""The index of stored rows gives the same new rows as the history, without shuffling it."""

from __future__ import annotations

import random
import re

from tidemark.operators import delta, history
from tidemark.operators.row_index import RowIndex, row_digest
from tidemark.plans.stores import feed_stores
from tidemark.sources.feeds import Feed
from tidemark.workspace import scratch_path

FEED = Feed("indexed", "i-ingest", "I", "I", "in", "out", "index_db", "indexed_rows", "date_sent", (("Name", "string"), ("Other name", "string"), ("Size", "int")), pii=True)
ROWS = "Name string, `Othername` string, Size int"


def _snapshot(spark, seed):
    rng = random.Random(seed)
    words = [None, "", "a", "a1:b", "1:a", "b", "-", " a"]  # texts that a careless digest would mix up
    return spark.createDataFrame([(rng.choice(words), rng.choice(words), rng.choice([None, 1, 2, 11])) for _ in range(60)], ROWS)


def test_the_history_side_is_not_shuffled(spark):
    stores = feed_stores(scratch_path(spark, "index-plan"), FEED)
    history.write_partitions(delta.stamp_partition(_snapshot(spark, 1), "2024-01-01"), stores.history)
    spark.sql("CREATE DATABASE IF NOT EXISTS index_db")
    index = RowIndex(spark, stores.history, "index_db.planned_digests", scratch_path(spark, "index"), 16)
    index.sync()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a history of real size
    try:
        new = index.new_rows(_snapshot(spark, 2), "2024-02-01")
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, new.collect())) == sorted(map(str, delta.subtract_history(_snapshot(spark, 2), history.history_scan(spark, stores.history)).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The snapshot's side comes first in the plan. Nothing is exchanged from there on.
    assert plan.rindex("Exchange") < plan.index("ExistingRDD") < plan.index("planned_digests"), plan


def test_digests_of_wide_rows_are_compiled(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/register_rows.parquet")
    digests = rows.select(row_digest(rows.columns).alias("digest"))
    code = digests._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # Java runs longer methods uncompiled
