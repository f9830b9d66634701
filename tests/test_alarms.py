"""Alarm rules from a table and the episodes of alarms, in batch and as a stream with a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.operators.alarms import alarm_episodes, feed_alarm_rules, match_rule_table
from tidemark.streaming import alarms
from tidemark.streaming.events import start_versioned
from tidemark.workspace import read_table, scratch_path

EVENT = "id string, time timestamp, detail_type string, source string, region string, detail string"


def _register_rules(spark, tables_dir):
    config = read_table(spark, tables_dir, "feed_config").where("feed_name = 'companies'")
    return feed_alarm_rules(config)


def test_the_registers_rules_match_as_the_fixed_ones(spark, tables_dir):
    events = read_table(spark, tables_dir, "pipeline_events")
    rules = _register_rules(spark, tables_dir)
    fixed = {tuple(r) for r in ev.match_event_rules(events).collect()}
    found = match_rule_table(events, rules).where("rule != 'step_failed' OR subject = 'etl'")
    assert fixed and {tuple(r) for r in found.select("id", "rule", "time").distinct().collect()} == fixed


def test_thousands_of_rules_need_no_cross_join(spark, tables_dir):
    config = read_table(spark, tables_dir, "feed_config").limit(1)
    many = spark.range(2000).crossJoin(config).withColumn("feed_name", F.concat(F.lit("f"), "id")).withColumn("Correlation_Id", F.concat(F.lit("run"), "id"))
    many = many.withColumn("destination_prefix", F.concat(F.lit("store/data/"), "id"))
    # Made-up events, one for each of some feeds.
    at = dt.datetime(2024, 1, 5, 8, 30)
    made = [(f"r{i}", at, ev.CLUSTER_CHANGE, ev.CLUSTER_SOURCE, "x", json.dumps({"name": f"run{i}", "state": "STARTING"})) for i in range(0, 2000, 97)]
    made += [(f"o{i}", at, ev.OBJECT_CREATED, ev.STORE_SOURCE, "x", json.dumps({"bucket": {"name": "store"}, "object": {"key": f"data/{i}/date_sent=2024-01-01/x"}})) for i in (1, 19, 190)]
    found = match_rule_table(spark.createDataFrame(made, EVENT), feed_alarm_rules(many))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    want = {(f"r{i}", "run_started", f"f{i}") for i in range(0, 2000, 97)} | {(f"o{i}", "file_landed", f"f{i}") for i in (1, 19, 190)}
    assert {(r.id, r.rule, r.subject) for r in found.collect()} == want


def test_episodes_are_the_same_in_batch_and_stream(spark, tables_dir):
    rng = random.Random(9)
    start = dt.datetime(2024, 1, 5, 8, 30, tzinfo=dt.timezone.utc)
    # Made-up failures of three steps, in any order, some of them delivered twice.
    made = [(str(i), start + dt.timedelta(seconds=rng.randint(0, 6000)), ev.STEP_CHANGE, ev.CLUSTER_SOURCE, "x", json.dumps({"name": f"step{i % 3}", "state": "FAILED"})) for i in range(150)]
    made += rng.sample(made, 20)
    rng.shuffle(made)
    rules = _register_rules(spark, tables_dir)
    want = set()
    for step in range(3):
        minutes = sorted({int(t.timestamp()) // 60 for i, t, *_ in made if int(i) % 3 == step})
        runs = [[minutes[0]]]
        for a, b in zip(minutes, minutes[1:]):
            runs[-1].append(b) if b == a + 1 else runs.append([b])
        for run in runs:
            matches = len({i for i, t, *_ in made if int(i) % 3 == step and run[0] <= int(t.timestamp()) // 60 <= run[-1]})
            want.add((f"step{step}", run[0] * 60, (run[-1] + 1) * 60, matches, "Error"))
    read = lambda df: {(r.subject, int(r.a), int(r.b), r.matches, r.notification) for r in df.selectExpr("*", "unix_seconds(on_from) AS a", "unix_seconds(on_until) AS b").collect()}
    assert read(alarm_episodes(match_rule_table(spark.createDataFrame(made, EVENT), rules))) == want
    root = scratch_path(spark, "episodes")
    for part in range(3):
        spark.createDataFrame(made[part::3], EVENT).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(EVENT).parquet(f"{root}/in")
        start_versioned(alarms.alarm_runs(stream, rules), f"{root}/out", f"{root}/state").awaitTermination()
    assert read(alarms.alarm_episodes(spark, f"{root}/out")) == want
    first = spark.read.parquet(os.path.join(root, "out", "batch_id=0"))
    assert first.where("went_on").count() == first.count() > 0
    again = spark.read.parquet(os.path.join(root, "out", "batch_id=2"))
    assert 0 < again.where("NOT went_on").count()


def test_control_characters_in_strings_are_not_json(spark):
    texts = ['{"a": "x\ty"}', '{"a": "x\\ty"}', '{\n"a": "x"\t}', '{"a": "x\ny", "b": 1}', "{'a': 1}", '{"a": "it\'s"}', '{"a": "\\""}', '{"a": "x}']
    df = spark.createDataFrame([(t,) for t in texts], "detail string")
    assert [r[0] for r in df.select(ev.valid_detail(F.col("detail"))).collect()] == [False, True, True, False, False, True, True, False]
