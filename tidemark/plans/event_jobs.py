"""Jobs over the operational events (table ``pipeline_events``).

Each job takes ``(spark, tables_dir)``. Beside each job whose result plain SQL can state sits that
SQL (DuckDB dialect, tables registered as views under their names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import events as ev
from tidemark.workspace import read_table

EVENTS = "pipeline_events"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENTS)


# Events with their detail kept only when it is one complete JSON object.
_PARSED_SQL = """
e AS (
  SELECT *, CASE WHEN detail IS NOT NULL AND json_valid(detail) AND json_type(detail) = 'OBJECT' THEN detail END AS dj
  FROM pipeline_events
)
"""

_MATCHES_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
m AS (
  SELECT id, 'run_failed' AS rule, time, received_at FROM e
  WHERE source = 'aws.emr' AND detail_type = 'EMR Cluster State Change'
    AND dj->>'$.name' = 'register-ingest' AND dj->>'$.state' = 'TERMINATED_WITH_ERRORS'
  UNION ALL
  SELECT id, 'run_succeeded', time, received_at FROM e
  WHERE source = 'aws.emr' AND detail_type = 'EMR Cluster State Change'
    AND dj->>'$.name' = 'register-ingest' AND dj->>'$.state' = 'TERMINATED'
    AND dj->>'$.stateChangeReason' = '{"code":"ALL_STEPS_COMPLETED","message":"Steps completed"}'
  UNION ALL
  SELECT id, 'run_started', time, received_at FROM e
  WHERE source = 'aws.emr' AND detail_type = 'EMR Cluster State Change'
    AND dj->>'$.name' = 'register-ingest' AND dj->>'$.state' = 'STARTING'
  UNION ALL
  SELECT id, 'step_failed', time, received_at FROM e
  WHERE source = 'aws.emr' AND detail_type = 'EMR Step Status Change'
    AND dj->>'$.name' = 'etl' AND dj->>'$.state' = 'FAILED'
  UNION ALL
  SELECT id, 'file_landed', time, received_at FROM e
  WHERE source = 'aws.s3' AND detail_type = 'Object Created'
    AND dj->>'$.bucket.name' = 'published-store' AND starts_with(dj->>'$.object.key', 'data/companies/date_sent=')
  UNION ALL
  SELECT id, 'bad_format', time, received_at FROM e WHERE detail_type = 'REGISTER incorrect file format'
)
"""
)


def match_event_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operational event labelled with every alarm rule it matches."""
    return ev.match_event_rules(_events(spark, tables_dir))


MATCH_EVENT_RULES_SQL = _MATCHES_SQL + "SELECT DISTINCT id, rule, time FROM m"


def windowed_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm windows: per rule and minute of event time, the windows with at least one match."""
    return ev.windowed_alarms(_events(spark, tables_dir))


WINDOWED_ALARMS_SQL = (
    _MATCHES_SQL
    + """
SELECT rule, date_trunc('minute', time) AS window_start, date_trunc('minute', time) + INTERVAL 60 SECOND AS window_end,
       CAST(count(*) AS BIGINT) AS matches,
       CASE WHEN rule IN ('run_failed', 'step_failed', 'bad_format') THEN 'Error' ELSE 'Information' END AS notification
FROM (SELECT DISTINCT id, rule, time FROM m) GROUP BY ALL
"""
)


def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events set aside because their detail is missing or not a JSON object."""
    return ev.event_quarantine(_events(spark, tables_dir))


EVENT_QUARANTINE_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT DISTINCT id, time, detail_type, source, CASE WHEN detail IS NULL THEN 'null_detail' ELSE 'bad_json' END AS reason
FROM e WHERE dj IS NULL
"""
)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule matches that reached the bus more than 10 minutes after their alarm window closed."""
    return ev.late_event_report(_events(spark, tables_dir), delay_minutes=10)


LATE_EVENT_REPORT_SQL = (
    _MATCHES_SQL
    + """,
f AS (SELECT id, rule, time, min(received_at) AS received_at, date_trunc('minute', time) + INTERVAL 60 SECOND AS w_end
      FROM m GROUP BY id, rule, time)
SELECT id, rule, time, received_at, (epoch_us(received_at) - epoch_us(w_end)) / 1e6 AS delay_seconds
FROM f WHERE received_at > w_end + INTERVAL 10 MINUTE
"""
)


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, events and redelivered events per detail type and source."""
    return ev.duplicate_event_report(_events(spark, tables_dir))


DUPLICATE_EVENT_REPORT_SQL = """
SELECT detail_type, source, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS redelivered_events
FROM (SELECT detail_type, source, id, count(*) AS n FROM pipeline_events GROUP BY ALL) GROUP BY ALL
"""


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster run rebuilt from its state-change events."""
    return ev.run_outcomes(_events(spark, tables_dir))


_RUNS_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
c AS (
  SELECT DISTINCT id, time, dj->>'$.clusterId' AS cluster_id, dj->>'$.name' AS name, dj->>'$.state' AS state,
         dj->>'$.stateChangeReason' AS reason
  FROM e WHERE detail_type = 'EMR Cluster State Change' AND source = 'aws.emr' AND dj IS NOT NULL
),
ends AS (
  SELECT cluster_id, min({'t': time, 's': state, 'r': reason}) AS x FROM c
  WHERE state IN ('TERMINATED', 'TERMINATED_WITH_ERRORS') GROUP BY cluster_id
),
runs AS (
  SELECT c.cluster_id, max(name) AS cluster_name, min(time) FILTER (WHERE state = 'STARTING') AS started_at,
         any_value(ends.x) AS x
  FROM c LEFT JOIN ends USING (cluster_id) GROUP BY c.cluster_id
)
"""
)

RUN_OUTCOMES_SQL = (
    _RUNS_SQL
    + """, outcomes AS (
SELECT cluster_id, cluster_name, started_at, x.t AS ended_at, x.s AS final_state,
       CASE WHEN json_valid(x.r) THEN x.r->>'$.code' END AS reason_code,
       (epoch_us(x.t) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM runs)
SELECT * FROM outcomes
"""
)


def step_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ingest step's final status and timing."""
    return ev.step_outcomes(_events(spark, tables_dir))


STEP_OUTCOMES_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
s AS (
  SELECT DISTINCT id, time, dj->>'$.stepId' AS step_id, dj->>'$.clusterId' AS cluster_id, dj->>'$.name' AS name,
         dj->>'$.state' AS state
  FROM e WHERE detail_type = 'EMR Step Status Change' AND source = 'aws.emr' AND dj IS NOT NULL
)
SELECT step_id, max(cluster_id) AS cluster_id, max(name) AS step_name, min(time) AS first_at,
       max({'t': time, 's': state}).t AS last_at, max({'t': time, 's': state}).s AS final_state,
       coalesce(bool_or(state = 'FAILED'), false) AS failed
FROM s GROUP BY step_id
"""
)


def monthly_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, successes, failures and the longest run per cluster name and month."""
    return ev.monthly_run_report(_events(spark, tables_dir))


MONTHLY_RUN_REPORT_SQL = (
    RUN_OUTCOMES_SQL.replace("SELECT * FROM outcomes", "")
    + """
SELECT cluster_name, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE final_state = 'TERMINATED' AND reason_code = 'ALL_STEPS_COMPLETED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE final_state = 'TERMINATED_WITH_ERRORS') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE final_state IS NULL) AS BIGINT) AS unfinished,
       max(duration_seconds) AS max_duration_seconds
FROM outcomes WHERE started_at IS NOT NULL GROUP BY ALL
"""
)


def landed_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed partitions landed per store, from object-created events."""
    return ev.landed_partitions(_events(spark, tables_dir))


LANDED_PARTITIONS_SQL = (
    "WITH"
    + _PARSED_SQL
    + r""",
o AS (
  SELECT DISTINCT id, time, dj->>'$.bucket.name' AS bucket, dj->>'$.object.key' AS k,
         CAST(dj->>'$.object.size' AS BIGINT) AS size
  FROM e WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND dj IS NOT NULL
)
SELECT bucket, regexp_extract(k, '^data/([^/]+)/date_sent=([^/]+)/(.+)$', 1) AS feed,
       regexp_extract(k, '^data/([^/]+)/date_sent=([^/]+)/(.+)$', 2) AS date_sent,
       CAST(count(*) AS BIGINT) AS objects, CAST(sum(size) AS BIGINT) AS total_bytes, min(time) AS first_at, max(time) AS last_at
FROM o WHERE regexp_matches(k, '^data/([^/]+)/date_sent=([^/]+)/(.+)$') GROUP BY ALL
"""
)
