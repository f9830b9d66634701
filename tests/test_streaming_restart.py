"""Streaming jobs keep exactly-once results when a copy of an event arrives after a restart."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import types as T

from tidemark.operators import events as ev
from tidemark.streaming import events as sev
from tidemark.workspace import scratch_path

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("resources", T.ArrayType(T.StringType())),
        T.StructField("detail", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
T0 = dt.datetime(2024, 5, 5, 8, 30)


def _event(i: int, kind: str, minute: int, received_delay_s: int = 2):
    # Made-up operational events for the test.
    t = T0 + dt.timedelta(minutes=minute, seconds=i)
    if kind == "failed":
        return (f"e{i}", t, "EMR Cluster State Change", "aws.emr", "r", [],
                '{"name":"register-ingest","clusterId":"j-1","state":"TERMINATED_WITH_ERRORS"}',
                t + dt.timedelta(seconds=received_delay_s))
    if kind == "landed":
        return (f"e{i}", t, "Object Created", "aws.s3", "r", [],
                '{"bucket":{"name":"published-store"},"object":{"key":"data/companies/date_sent=2024-05-01/p%d.parquet","size":%d}}' % (i, 10 * i),
                t + dt.timedelta(seconds=received_delay_s))
    return (f"e{i}", t, "REGISTER incorrect file format", "filechecks", "r", [], '{"file":"checks"}',
            t + dt.timedelta(seconds=received_delay_s))


def test_copies_across_a_restart_count_once(spark):
    first = [_event(1, "failed", 0), _event(2, "landed", 0), _event(3, "landed", 1), _event(4, "format", 1)]
    # the second part repeats e2 and e4 exactly (redeliveries) and adds late events, one of them
    # two hours after events that came later
    second = [first[1], first[3], _event(5, "landed", 0, received_delay_s=3000), _event(6, "failed", 2), _event(7, "failed", -125)]
    root = scratch_path(spark, "restart")
    source = f"{root}/source"
    starts = {
        "rules": lambda s, out, cp: sev.start_append(sev.rule_matches(s), out, cp),
        "alarms": lambda s, out, cp: sev.start_versioned(sev.alarm_counts(s), out, cp),
        "landed": lambda s, out, cp: sev.start_versioned(sev.landed_counts(s), out, cp),
    }
    for part in (first, second):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for name, start in starts.items():
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
            start(stream, f"{root}/{name}/sink", f"{root}/{name}/checkpoint").awaitTermination()

    everything = spark.createDataFrame(first + second, SCHEMA)
    rules = Counter(tuple(r) for r in spark.read.parquet(f"{root}/rules/sink").select("id", "rule", "time").collect())
    assert rules == Counter(tuple(r) for r in ev.match_event_rules(everything).collect())
    assert max(rules.values()) == 1
    alarms = sev.alarm_windows(sev.latest_rows(spark, f"{root}/alarms/sink", ["rule", "w"]))
    assert Counter(tuple(r) for r in alarms.collect()) == Counter(tuple(r) for r in ev.windowed_alarms(everything).collect())
    landed = sev.latest_rows(spark, f"{root}/landed/sink", ["bucket", "feed", "date_sent"]).collect()
    assert [(r["objects"], r["total_bytes"]) for r in landed] == [(3, 100)]
