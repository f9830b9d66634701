"""Operational events: alarm rules, alarm windows and run reports.

An event is a row ``(id, time, detail_type, source, region, resources, detail, received_at)`` whose
``detail`` is JSON text. The event bus may deliver an event more than once; all deliveries of one id
are copies. Aggregates that copies would inflate (counts, sums) run on events made distinct after
filtering, so only the rows that matter are shuffled; ``min``/``max`` reports need no deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of the event detail the rules and reports read; other fields are ignored.
DETAIL_SCHEMA = (
    "name string, clusterId string, state string, stateChangeReason string, stepId string, "
    "bucket struct<name: string>, object struct<key: string, size: string>"
)

CLUSTER_CHANGE = "EMR Cluster State Change"
STEP_CHANGE = "EMR Step Status Change"
OBJECT_CREATED = "Object Created"
CLUSTER_SOURCE = "aws.emr"
STORE_SOURCE = "aws.s3"
TERMINAL_STATES = ("TERMINATED", "TERMINATED_WITH_ERRORS")


@dataclass(frozen=True)
class AlarmRules:
    """Parameters of the six alarm rules of one ingest job.

    The defaults are those of the register's monthly ingest: its cluster and step names, the
    published store and table path, its format-failure event type, and the state-change reason of
    a run whose steps all completed.
    """

    cluster_name: str = "register-ingest"
    step_name: str = "etl"
    bucket: str = "published-store"
    key_prefix: str = "data/companies/date_sent="
    format_event: str = "REGISTER incorrect file format"
    success_reason: str = '{"code":"ALL_STEPS_COMPLETED","message":"Steps completed"}'

    def predicates(self, d: Column) -> dict[str, Column]:
        """Rule name to match condition; every named field must match exactly."""
        cluster = (
            (F.col("source") == CLUSTER_SOURCE)
            & (F.col("detail_type") == CLUSTER_CHANGE)
            & (d["name"] == self.cluster_name)
        )
        return {
            "run_failed": cluster & (d["state"] == "TERMINATED_WITH_ERRORS"),
            "run_succeeded": cluster & (d["state"] == "TERMINATED") & (d["stateChangeReason"] == self.success_reason),
            "run_started": cluster & (d["state"] == "STARTING"),
            "step_failed": (F.col("detail_type") == STEP_CHANGE)
            & (F.col("source") == CLUSTER_SOURCE)
            & (d["state"] == "FAILED")
            & (d["name"] == self.step_name),
            "file_landed": (F.col("source") == STORE_SOURCE)
            & (F.col("detail_type") == OBJECT_CREATED)
            & (d["bucket"]["name"] == self.bucket)
            & d["object"]["key"].startswith(self.key_prefix),
            "bad_format": F.col("detail_type") == self.format_event,
        }


# How each alarm notifies.
NOTIFICATIONS = {
    "run_failed": "Error",
    "step_failed": "Error",
    "bad_format": "Error",
    "run_succeeded": "Information",
    "run_started": "Information",
    "file_landed": "Information",
}


def valid_detail(detail: Column) -> Column:
    """True when the detail text is one complete JSON object, and false for NULL.

    Spark's JSON functions stop reading at the end of the first value. Inside an array and an object
    of its own the text must be exactly one value. They also read names and values in single quotes,
    which JSON does not have, and raw control characters inside strings, which it forbids. Once all proper
    strings are taken out, no quote of either kind may be left.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), detail, F.lit("]"))) == 1
    one_member = F.json_object_keys(F.concat(F.lit('{"k":'), detail, F.lit("}"))) == F.array(F.lit("k"))
    outside = F.regexp_replace(detail, r'"(?:[^"\\\x00-\x1F]|\\.)*+"', "")
    valid = one_value & one_member & F.json_object_keys(detail).isNotNull() & ~outside.rlike("['\"]")
    return F.coalesce(valid, F.lit(False))


def parsed(events: DataFrame) -> DataFrame:
    """Events with their detail parsed into ``d`` (NULL for a missing or malformed detail)."""
    d = F.when(valid_detail(F.col("detail")), F.from_json(F.col("detail"), DETAIL_SCHEMA))
    return events.withColumn("d", d)


def label(events: DataFrame, rules: AlarmRules = AlarmRules()) -> DataFrame:
    """One row per delivery and matching rule, with a column ``rule``; copies are not removed."""
    preds = rules.predicates(F.col("d"))
    names = F.array(*[F.when(p, F.lit(name)) for name, p in preds.items()])
    labelled = parsed(events).select("*", F.explode(F.array_compact(names)).alias("rule"))
    return labelled.drop("d")


def match_event_rules(events: DataFrame, rules: AlarmRules = AlarmRules()) -> DataFrame:
    """One row per event and matching rule: ``(id, rule, time)``."""
    return label(events, rules).select("id", "rule", "time").distinct()


def notification(rule: Column) -> Column:
    """Notification level of a rule."""
    expr = None
    for name, level in NOTIFICATIONS.items():
        expr = F.when(rule == name, F.lit(level)) if expr is None else expr.when(rule == name, F.lit(level))
    return expr


def windowed_counts(matches: DataFrame, threshold: int = 1, period: str = "1 minute") -> DataFrame:
    """Matches per rule and tumbling window of event time, keeping windows at the threshold."""
    counts = matches.groupBy("rule", F.window("time", period).alias("w")).agg(F.count("*").alias("matches"))
    return counts.where(F.col("matches") >= threshold).select(
        "rule",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("matches").cast("bigint").alias("matches"),
        notification(F.col("rule")).alias("notification"),
    )


def windowed_alarms(events: DataFrame, rules: AlarmRules = AlarmRules(), threshold: int = 1) -> DataFrame:
    """Alarm windows: each rule's matches per minute of event time, where they reach the threshold."""
    return windowed_counts(match_event_rules(events, rules), threshold)


def event_quarantine(events: DataFrame) -> DataFrame:
    """Events whose detail is missing or not one JSON object, with the reason."""
    bad = events.where(~F.coalesce(valid_detail(F.col("detail")), F.lit(False)))
    reason = F.when(F.col("detail").isNull(), F.lit("null_detail")).otherwise(F.lit("bad_json"))
    return bad.select("id", "time", "detail_type", "source", reason.alias("reason")).dropDuplicates(["id"])


def late_event_report(events: DataFrame, delay_minutes: int = 10, rules: AlarmRules = AlarmRules()) -> DataFrame:
    """Rule matches first received after their alarm window closed plus the allowed delay."""
    firsts = label(events, rules).groupBy("id", "rule", "time").agg(F.min("received_at").alias("received_at"))
    end = F.window("time", "1 minute").end
    out = firsts.select("*", end.alias("_end"))
    delay = (F.unix_micros("received_at") - F.unix_micros("_end")) / F.lit(1e6)
    late = out.where(F.col("received_at") > F.col("_end") + F.expr(f"INTERVAL {int(delay_minutes)} MINUTES"))
    return late.select("id", "rule", "time", "received_at", delay.cast("double").alias("delay_seconds"))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Deliveries, distinct events and redelivered events per detail type and source."""
    per_id = events.groupBy("detail_type", "source", "id").agg(F.count("*").alias("_n"))
    return per_id.groupBy("detail_type", "source").agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count("*").cast("bigint").alias("events"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("redelivered_events"),
    )


def _of_type(events: DataFrame, detail_type: str, source: str) -> DataFrame:
    kept = events.where((F.col("detail_type") == detail_type) & (F.col("source") == source))
    return parsed(kept).where(F.col("d").isNotNull())


def run_outcomes(events: DataFrame) -> DataFrame:
    """Each cluster run rebuilt from its state changes: start, end, final state, reason, duration.

    Only minima and maxima are taken, so redelivered copies need no deduplication.
    """
    runs = _of_type(events, CLUSTER_CHANGE, CLUSTER_SOURCE)
    terminal = F.when(
        F.col("d.state").isin(*TERMINAL_STATES),
        F.struct(F.col("time"), F.col("d.state").alias("state"), F.col("d.stateChangeReason").alias("reason")),
    )
    per = runs.groupBy(F.col("d.clusterId").alias("cluster_id")).agg(
        F.max("d.name").alias("cluster_name"),
        F.min(F.when(F.col("d.state") == "STARTING", F.col("time"))).alias("started_at"),
        F.min(terminal).alias("_end"),
    )
    duration = (F.unix_micros("_end.time") - F.unix_micros("started_at")) / F.lit(1e6)
    return per.select(
        "cluster_id",
        "cluster_name",
        "started_at",
        F.col("_end.time").alias("ended_at"),
        F.col("_end.state").alias("final_state"),
        F.get_json_object(F.col("_end.reason"), "$.code").alias("reason_code"),
        duration.cast("double").alias("duration_seconds"),
    )


def step_outcomes(events: DataFrame) -> DataFrame:
    """Each step's first and last status change, final state and whether it ever failed."""
    steps = _of_type(events, STEP_CHANGE, CLUSTER_SOURCE)
    per = steps.groupBy(F.col("d.stepId").alias("step_id")).agg(
        F.max("d.clusterId").alias("cluster_id"),
        F.max("d.name").alias("step_name"),
        F.min("time").alias("first_at"),
        F.max(F.struct(F.col("time"), F.col("d.state").alias("state"))).alias("_last"),
        F.bool_or(F.col("d.state") == "FAILED").alias("_failed"),
    )
    return per.select(
        "step_id",
        "cluster_id",
        "step_name",
        "first_at",
        F.col("_last.time").alias("last_at"),
        F.col("_last.state").alias("final_state"),
        F.coalesce("_failed", F.lit(False)).alias("failed"),
    )


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def monthly_run_report(events: DataFrame) -> DataFrame:
    """Runs, successes, failures, unfinished runs and the longest run per cluster name and month."""
    runs = run_outcomes(events).where(F.col("started_at").isNotNull())
    return runs.groupBy("cluster_name", utc_month(F.col("started_at")).alias("month")).agg(
        F.count("*").cast("bigint").alias("runs"),
        F.count_if((F.col("final_state") == "TERMINATED") & (F.col("reason_code") == "ALL_STEPS_COMPLETED"))
        .cast("bigint")
        .alias("succeeded"),
        F.count_if(F.col("final_state") == "TERMINATED_WITH_ERRORS").cast("bigint").alias("failed"),
        F.count_if(F.col("final_state").isNull()).cast("bigint").alias("unfinished"),
        F.max("duration_seconds").alias("max_duration_seconds"),
    )


# Published object keys: data/<feed>/date_sent=<date>/<file>.
PARTITION_KEY = r"^data/([^/]+)/date_sent=([^/]+)/(.+)$"


def landed_objects(events: DataFrame) -> DataFrame:
    """Distinct object-created events inside a feed's date partition: bucket, feed, date, size."""
    objs = _of_type(events, OBJECT_CREATED, STORE_SOURCE)
    key = F.col("d.object.key")
    objs = objs.where(key.rlike(PARTITION_KEY))
    return objs.select(
        "id",
        "time",
        F.col("d.bucket.name").alias("bucket"),
        F.regexp_extract(key, PARTITION_KEY, 1).alias("feed"),
        F.regexp_extract(key, PARTITION_KEY, 2).alias("date_sent"),
        F.col("d.object.size").try_cast("bigint").alias("size"),
    )


def summarize_landed(objs: DataFrame) -> DataFrame:
    """Objects, bytes and first and last arrival per (bucket, feed, date_sent)."""
    return objs.groupBy("bucket", "feed", "date_sent").agg(
        F.count("*").cast("bigint").alias("objects"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.min("time").alias("first_at"),
        F.max("time").alias("last_at"),
    )


def landed_partitions(events: DataFrame) -> DataFrame:
    """Which feed partitions landed in each store, counted once per event."""
    return summarize_landed(landed_objects(events).distinct())
