"""Alarm rules kept in a table, and the stretches of time in which an alarm was on.

A rule is a row ``(rule, subject, conditions, notification)``. Every condition names a field of an event and the value
that it must have, or begin with. There may be thousands of rules, so events aren't tried against all of
them. Each rule is filed under the condition that it shares with the fewest others. An event is joined, by
equality, to the rules filed under its own values, and only these are checked in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.sources.feeds import format_event_type
from tidemark.workspace import written

_CONDITIONS = "array<struct<field:string,value:string,begins:boolean>>"


def _conditions(**fields: Column | str) -> Column:
    """Conditions by field; a name ending in ``_begins`` asks for the start of the value only."""
    one = lambda name, value: F.struct(
        F.lit(name.removesuffix("_begins")).alias("field"), (F.lit(value) if isinstance(value, str) else value).alias("value"), F.lit(name.endswith("_begins")).alias("begins")
    )
    return F.array(*(one(name, value) for name, value in fields.items())).cast(_CONDITIONS)


def feed_alarm_rules(feeds: DataFrame, rules: ev.AlarmRules = ev.AlarmRules()) -> DataFrame:
    """The rules of every configured feed, and one for failed steps, whose subject is the step's name.

    A feed's runs carry its ``Correlation_Id`` as their name, its files land below its published prefix, and its
    format events have its own type.
    """
    run = dict(source=ev.CLUSTER_SOURCE, detail_type=ev.CLUSTER_CHANGE, name=F.col("Correlation_Id"))
    landed = F.concat("destination_prefix", F.lit("/"), "partitioning_column", F.lit("="))
    of_feed = {
        "run_failed": _conditions(**run, state="TERMINATED_WITH_ERRORS"),
        "run_succeeded": _conditions(**run, state="TERMINATED", reason=rules.success_reason),
        "run_started": _conditions(**run, state="STARTING"),
        "file_landed": _conditions(source=ev.STORE_SOURCE, detail_type=ev.OBJECT_CREATED, object_path_begins=landed),
        "bad_format": _conditions(detail_type=format_event_type(F.col("feed_name"), F.col("Correlation_Id"))),
    }
    named = F.array(*(F.struct(F.lit(name).alias("rule"), conditions.alias("conditions")) for name, conditions in of_feed.items()))
    table = feeds.select(F.col("feed_name").alias("subject"), F.inline(named)).select("rule", "subject", "conditions")
    step = _conditions(source=ev.CLUSTER_SOURCE, detail_type=ev.STEP_CHANGE, state="FAILED")
    steps = feeds.sparkSession.range(1).select(F.lit("step_failed").alias("rule"), F.lit(None).cast("string").alias("subject"), step.alias("conditions"))
    return table.unionByName(steps).withColumn("notification", ev.notification(F.col("rule")))


def _fields() -> Column:
    """The fields of an event that conditions may name."""
    d = F.col("d")
    values = {
        "source": F.col("source"), "detail_type": F.col("detail_type"), "region": F.col("region"), "name": d["name"], "state": d["state"],
        "reason": d["stateChangeReason"], "object_path": F.concat(d["bucket"]["name"], F.lit("/"), d["object"]["key"]),
    }
    return F.create_map(*(x for name, value in values.items() for x in (F.lit(name), value)))


def match_rule_table(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Each event with each rule whose conditions it meets: ``id``, ``time``, ``rule``, ``subject``, ``notification``.

    ``events`` may be a stream; copies of an event are not removed. A rule without a subject takes the event's
    ``name`` for it, and doesn't match an event without one. A missing or malformed detail has no fields.
    """
    rules = rules.withColumn("_rule", F.monotonically_increasing_id())
    filed = rules.select("*", F.explode("conditions").alias("key"))
    shared = F.count("*").over(Window.partitionBy("key"))
    first = F.row_number().over(Window.partitionBy("_rule").orderBy("_shared", "key"))
    filed = filed.withColumn("_shared", shared).withColumn("_first", first).where("_first = 1").drop("_shared", "_first", "_rule")
    filed = written(filed.withColumn("size", F.when(F.col("key")["begins"], F.length(F.col("key")["value"]))), "rules")
    # Where rules are filed: a field's whole value, or its first so many characters. A few at most, whatever the rules.
    places = [tuple(r) for r in filed.select(F.col("key")["field"], "size").distinct().collect()]
    part = lambda name, size: F.col("fields")[name] if size is None else F.substring(F.col("fields")[name], 1, size)
    keys = [F.struct(F.lit(name).alias("_field"), F.lit(size).cast("int").alias("_size"), part(name, size).alias("_value")) for name, size in places]
    keys = F.array(*keys) if keys else F.lit(None).cast("array<struct<_field:string,_size:int,_value:string>>")
    keyed = ev.parsed(events).withColumn("fields", _fields()).select("id", "time", "fields", F.inline(keys))
    filed = filed.select("rule", "subject", "conditions", "notification", F.col("key")["field"].alias("_field"), F.coalesce("size", F.lit(-1)).alias("_size"), F.col("key")["value"].alias("_value"))
    pairs = keyed.withColumn("_size", F.coalesce("_size", F.lit(-1))).join(filed, ["_field", "_size", "_value"])
    holds = lambda c: F.when(c["begins"], F.col("fields")[c["field"]].startswith(c["value"])).otherwise(F.col("fields")[c["field"]] == c["value"])
    met = pairs.where(F.forall("conditions", lambda c: F.coalesce(holds(c), F.lit(False))))
    subject = F.coalesce("subject", F.col("fields")["name"])
    return met.select("id", "time", "rule", subject.alias("subject"), "notification").where("subject IS NOT NULL")


def alarm_episodes(matches: DataFrame) -> DataFrame:
    """One row for each time an alarm was on: an unbroken run of minutes with a match each.

    ``matches`` is as :func:`match_rule_table` gives it. Columns: ``rule``, ``subject``, ``on_from``, ``on_until``,
    ``matches`` and ``notification``. An event counts once.
    """
    keys = ["rule", "subject", "notification"]
    minute = F.floor(F.unix_seconds("time") / 60).alias("minute")
    minutes = matches.select("id", *keys, minute).distinct().groupBy(*keys, "minute").agg(F.count("*").alias("matches"))
    # Minutes of one run differ from their rank by the same number.
    run = F.col("minute") - F.row_number().over(Window.partitionBy("rule", "subject").orderBy("minute"))
    runs = minutes.withColumn("_run", run).groupBy(*keys, "_run").agg(F.min("minute").alias("first"), F.max("minute").alias("last"), F.sum("matches").alias("matches"))
    return episode_rows(runs)


def episode_rows(runs: DataFrame) -> DataFrame:
    """Runs of minutes ``first`` to ``last`` as rows of :func:`alarm_episodes`."""
    at = lambda minute: F.timestamp_seconds(minute * 60)
    return runs.select("rule", "subject", at(F.col("first")).alias("on_from"), at(F.col("last") + 1).alias("on_until"), F.col("matches").cast("bigint").alias("matches"), "notification")
