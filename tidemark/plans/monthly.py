"""The monthly load of one feed from its landing folder, as a scheduled job would run it.

The landing folder is listed first, empty files included. The ledger chooses
the next archive. The format gate opens it where it lies, parses its CSV members once with Spark's CSV
reader and checks them against the feed's declared columns; a rejected archive appends one format
event and stops the load before anything is written. The load itself then diffs against earlier partitions, writes, publishes,
tags and commits.

Run as ``python -m tidemark.plans.monthly --feed-config PATH --feed NAME --landing ROOT --work ROOT``
with ``--catch-up`` to load a backlog in name order.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.events import AlarmRules
from tidemark.plans.ingest import FormatError, LoadResult, ingest_next
from tidemark.plans.stores import FeedStores, feed_stores
from tidemark.sources import archives, csv_scan
from tidemark.sources.feeds import format_event_type, load_feed
from tidemark.sources.format_gate import checked_deliveries
from tidemark.sources.listing import list_landing
from tidemark.workspace import append_rows


def archive_loader(
    spark: SparkSession, stores: FeedStores, landing: DataFrame, feed_row: DataFrame
) -> Callable[[str], DataFrame]:
    """A function from an archive name to its strictly parsed snapshot, for :func:`ingest_next`.

    ``landing`` is the listing of the landing folder. The archive is found there by name
    and goes through the format gate; a rejection raises :class:`FormatError` after
    appending a format event.
    """
    feed = stores.feed

    def snapshot_for(name: str) -> DataFrame:
        delivered = landing.where(F.col("object_path").endswith("/" + name)).select(F.col("object_path").alias("archive_path"))
        verdicts, rows = checked_deliveries(delivered, feed_row)
        verdict = verdicts.collect()
        if len(verdict) != 1 or not verdict[0]["accepted"]:
            event = format_event_type(F.col("feed_name"), F.col("Correlation_Id"))
            append_rows(archives.format_events(feed_row, event), stores.events_path)
            reason = verdict[0]["reason"] if verdict else "not_listed"
            raise FormatError(f"{name} was rejected by the format gate: {reason}")
        return csv_scan.typed_rows(rows.select("fields"), feed)

    return snapshot_for


def run_monthly_load(
    spark: SparkSession,
    feed_config: DataFrame,
    feed_name: str,
    landing_root: str,
    work_root: str,
    catch_up: bool = False,
    rules: AlarmRules = AlarmRules(),
) -> list[LoadResult]:
    """Advance one feed from the archives under ``landing_root``; outputs go under ``work_root``.

    The feed's ``source_prefix`` is taken to be ``landing_root`` itself, so archives directly in
    it (or in its subfolders) belong to the feed.
    """
    feed = load_feed(feed_config, feed_name)
    stores = feed_stores(work_root, feed)
    landing = list_landing(spark, landing_root)
    feed_row = feed_config.where(F.col("feed_name") == feed_name).withColumn("source_prefix", F.lit(landing_root.rstrip("/")))
    snapshot_for = archive_loader(spark, stores, landing, feed_row)
    return ingest_next(
        spark, stores, landing, snapshot_for, catch_up=catch_up, validate=csv_scan.force_parse, rules=rules,
        feeds=feed_row,
    )


def main() -> None:
    parser = argparse.ArgumentParser(description="Load a feed's next delivered snapshot.")
    parser.add_argument("--feed-config", required=True, help="Parquet table of feed settings")
    parser.add_argument("--feed", required=True, help="feed_name to load")
    parser.add_argument("--landing", required=True, help="folder the feed's archives land in")
    parser.add_argument("--work", required=True, help="root for history, ledger, tags, events and catalog")
    parser.add_argument("--catch-up", action="store_true", help="load a backlog in name order")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"monthly-load-{args.feed}").config("spark.ui.enabled", "false").getOrCreate()
    results = run_monthly_load(
        spark, spark.read.parquet(args.feed_config), args.feed, args.landing, args.work, args.catch_up
    )
    print(json.dumps([r.__dict__ | {"smaller_than_history": r.smaller_than_history} for r in results]))


if __name__ == "__main__":
    main()
