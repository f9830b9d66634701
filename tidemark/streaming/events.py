"""Streaming versions of the event rules, alarm windows and landed partitions.

Events arrive as a stream, in any order, from any source producing the event table's columns. Only
the few events that match a rule or name a landed object are kept, and redelivered copies of these
are dropped by their id. That state has no watermark: an event counts however late it comes, at the
cost of one remembered id per kept event. Counts are kept in the checkpointed state store, so a query restarted from its checkpoint
neither loses nor repeats anything.

Aggregations run in update mode with no watermark on event time, since a late event must still
count in its own window. Each micro-batch's updated rows are written to the sink under their batch
id, replacing what an earlier attempt of the same batch wrote; the current result is the latest
row per key (:func:`latest_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import events as ev

def rule_matches(stream: DataFrame, rules: ev.AlarmRules = ev.AlarmRules()) -> DataFrame:
    """Each distinct event labelled by every rule it matches: ``(id, rule, time)``."""
    return ev.label(stream, rules).select("id", "rule", "time").dropDuplicates(["id", "rule"])


def alarm_counts(stream: DataFrame, rules: ev.AlarmRules = ev.AlarmRules()) -> DataFrame:
    """Running match counts per rule and one-minute window of event time."""
    matches = rule_matches(stream, rules)
    return matches.groupBy("rule", F.window("time", "1 minute").alias("w")).agg(F.count("*").alias("matches"))


def landed_counts(stream: DataFrame) -> DataFrame:
    """Running object counts, bytes and arrival times per bucket, feed and date partition."""
    return ev.summarize_landed(ev.landed_objects(stream).dropDuplicates(["id"]))


def start_append(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of new rows to a Parquet sink; the file sink commits each batch once."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).outputMode("append").start()


def start_versioned(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's updated aggregate rows under ``batch_id=<n>`` of the sink.

    A replayed batch overwrites its own folder, so the sink never holds a batch twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest version of every key written by :func:`start_versioned`."""
    rows = spark.read.parquet(sink)
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest", "batch_id")


def alarm_windows(counts: DataFrame, threshold: int = 1) -> DataFrame:
    """Alarm rows from the current counts: windows at or above the threshold, with notification."""
    return counts.where(F.col("matches") >= threshold).select(
        "rule",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("matches").cast("bigint").alias("matches"),
        ev.notification(F.col("rule")).alias("notification"),
    )
