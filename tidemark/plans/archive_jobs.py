"""Jobs over the delivered archives of the smaller feeds (table ``archive_blobs``).

Each job takes ``(spark, tables_dir)``. Unpacking is done inside Spark tasks, so plain SQL cannot
state these results; the tests compare them with archives opened directly, with archives built for
the tests, and with a plain replay of the loads.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import last_segment
from tidemark.operators import delta, history
from tidemark.operators.events import utc_month
from tidemark.plans.backfill import backfill_feeds, with_same_columns
from tidemark.plans.stores import feed_stores
from tidemark.sources import archives
from tidemark.sources.feeds import Feed, declared_columns, format_event_type
from tidemark.sources.format_gate import checked_deliveries
from tidemark.workspace import read_table, scratch_path, written


def _blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_blobs")


def zip_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every file member of every readable archive into a fresh staging folder under the
    shared root (never at a path taken from a member name) and list each with its unpacked size."""
    staged = archives.stage_member_bytes(_blobs(spark, tables_dir), scratch_path(spark, "unpacked"))
    return archives.staged_sizes(staged)


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive: readability, members, CSV members, unsafe names and unpacked bytes."""
    return archives.archive_inventory(_blobs(spark, tables_dir))


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable CSV member: how its header differs from the feed's declared columns."""
    return archives.header_drift(_blobs(spark, tables_dir), read_table(spark, tables_dir, "feed_config"))


def format_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every delivered archive against its feed's declared columns and types.

    Every rejected archive raises one format event, named for its feed, in a folder of this run.
    """
    feeds = read_table(spark, tables_dir, "feed_config")
    return gate_with_events(_blobs(spark, tables_dir), feeds, scratch_path(spark, "format-events"))


def gate_with_events(blobs: DataFrame, feeds: DataFrame, events_path: str) -> DataFrame:
    """The format gate's verdicts, after writing one format event per rejected archive to ``events_path``."""
    verdicts, _ = checked_deliveries(blobs, feeds)
    rejected = verdicts.where("NOT accepted").join(feeds.select("feed_name", "Correlation_Id"), "feed_name", "left")
    archives.format_events(rejected, format_event_type(F.col("feed_name"), F.col("Correlation_Id"))).write.parquet(events_path)
    return verdicts.select("archive_path", "feed_name", "accepted", "reason")


def format_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month, its rejected deliveries with the reasons, and the format events raised for it.

    Counts every archive that lies under a feed's prefix, resent ones and the register's volumes included.
    Months without a rejection or an event are left out.
    """
    feeds = read_table(spark, tables_dir, "feed_config")
    tables = [read_table(spark, tables_dir, t).select("archive_path", "content") for t in ("archive_blobs", "resent_archives", "register_volumes")]
    # Each table goes through the gate by itself, as an archive may lie in several under one path.
    verdicts = reduce(DataFrame.unionByName, [checked_deliveries(t, feeds)[0] for t in tables])
    return format_report(verdicts, read_table(spark, tables_dir, "pipeline_events"), feeds)


def format_report(verdicts: DataFrame, events: DataFrame, feeds: DataFrame) -> DataFrame:
    """The report of :func:`format_event_report` from the gate's verdicts and the operational events."""
    month = F.nullif(F.regexp_extract("archive_path", r"(?s)^.*-([0-9]{4}-[0-9]{2})-[0-9]{2}.*\.zip", 1), F.lit(""))
    one, none = F.lit(1).alias("deliveries"), F.lit(0).alias("deliveries")
    delivered = verdicts.where("feed_name IS NOT NULL").select("feed_name", month.alias("month"), one, "reason", F.lit(0).alias("events"))
    types = feeds.select("feed_name", format_event_type(F.col("feed_name"), F.col("Correlation_Id")).alias("detail_type"))
    raised = events.join(types, "detail_type").dropDuplicates(["feed_name", "id"])
    raised = raised.select("feed_name", utc_month(F.col("time")).alias("month"), none, F.lit(None).cast("string").alias("reason"), F.lit(1).alias("events"))
    report = delivered.unionByName(raised).groupBy("feed_name", "month").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("reason").alias("rejected"),
        F.sort_array(F.collect_set("reason")).alias("reasons"),
        F.sum("events").alias("format_events"),
    )
    return report.where("rejected > 0 OR format_events > 0")


def csv_strict_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every feed's accepted deliveries, parsed by Spark's CSV reader.

    Feeds differ in columns, so a row's values come as ``fields``, pairs of declared name and text.
    """
    feeds = read_table(spark, tables_dir, "feed_config")
    _, rows = checked_deliveries(_blobs(spark, tables_dir), feeds)
    names = feeds.select("feed_name", declared_columns("cols")["declared_name"].alias("names"))
    fields = F.zip_with("names", "fields", lambda name, value: F.struct(name.alias("name"), value.alias("value")))
    return rows.join(names, "feed_name").select("feed_name", "archive_path", "member_key", "row_number", fields.alias("fields"))


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-seen history of every smaller feed, built from its accepted ZIP deliveries.

    The format gate picks and parses the deliveries. Each feed's history is written, published, tagged and
    recorded in the ledger, feeds with the same columns together, and the stored histories are read back: ``feed_name``, ``date_sent`` and
    ``fields``, pairs of stored column name and value as text.
    """
    root = scratch_path(spark, "archive-backfill")
    config = read_table(spark, tables_dir, "feed_config")
    rows = written(checked_deliveries(_blobs(spark, tables_dir), config)[1], "accepted")
    rows = rows.select("feed_name", last_segment("archive_path").alias(delta.FILE), "fields")
    feeds = rows.select("feed_name").distinct().join(config, "feed_name").collect()  # settings, one row per feed
    stores = [replace(feed_stores(f"{root}/{n}", Feed.from_row(feed)), ledger_path=f"{root}/ledger") for n, feed in enumerate(feeds)]
    stored = spark.createDataFrame([], "feed_name string, date_sent string, fields array<struct<name:string,value:string>>")
    for group in with_same_columns(stores):
        backfill_feeds(spark, group, rows)
        names = spark.createDataFrame([(n, s.feed.name) for n, s in enumerate(group)], f"{history.STORE} int, feed_name string")
        kept = history.read_histories(spark, [s.history for s in group]).join(F.broadcast(names), history.STORE)
        fields = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in group[0].history.columns))
        stored = stored.unionByName(kept.select("feed_name", F.col(group[0].history.partition_column).alias("date_sent"), fields.alias("fields")))
    return stored
