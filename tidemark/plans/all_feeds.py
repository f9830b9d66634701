"""The monthly load of every configured feed in one run."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ledger
from tidemark.plans.backfill import with_same_columns
from tidemark.plans.ingest import LoadResult, load_one
from tidemark.plans.lease import Lease, leased
from tidemark.plans.stores import FeedStores, feed_stores
from tidemark.plans.together import load_together
from tidemark.sources import csv_scan
from tidemark.sources.archives import format_events
from tidemark.sources.feeds import Feed, format_event_type
from tidemark.sources.format_gate import checked_deliveries
from tidemark.workspace import append_rows, written


#: Feeds loaded side by side where they can't share jobs. Each load is a series of small jobs that leave most of a cluster idle.
FEEDS_AT_ONCE = 4
#: After this time a load counts as dead, and another run may load its feed.
LEASE_SECONDS = 12 * 3600


def _latest_files(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    """The last loaded file of each ledger key, one for each feed."""
    latest = ledger.ledger_latest(ledger.read_ledger(spark, f"{root}/ledger"))
    return {(r["Correlation_Id"], r["DataProduct"]): r["Latest_File"] for r in latest.collect()}


def _still_ours(lease: Lease) -> None:
    if not lease.held():
        raise RuntimeError("the load outlasted its lease, and another run has taken over")


def load_feeds(spark: SparkSession, config: DataFrame, listing: DataFrame, deliveries: DataFrame, root: str, lease_seconds: float = LEASE_SECONDS) -> list[tuple[str, LoadResult]]:
    """Load the next delivery of every feed into its store under ``root``; one result per feed.

    ``deliveries`` holds the archives: ``feed_name``, ``file_name``, ``archive_path`` and, unless they are to
    be read at their paths, ``content``. Several archives of one ``file_name`` are one delivery. Only a feed
    with exactly one archive waiting loads. Its delivery is ``rejected``, with one format event and nothing
    else written, if it is missing or the format gate rejects any of its archives. A feed whose load
    fails is logged and reported as ``failed``, and the others go on. Feeds may share a landing folder: an
    archive is judged only for the feed that it is given for.

    Several runs may go on at once. A feed that another run is loading is ``busy``, and one that it has just
    loaded is ``up_to_date``. A run that dies holds up its feed for ``lease_seconds``.
    """
    puts = ledger.read_ledger(spark, f"{root}/ledger")
    waiting = written(ledger.next_snapshot(config, puts, listing), "waiting")
    due = waiting.where("next_file IS NOT NULL").select("feed_name", F.col("next_file").alias("file_name"))
    parts = deliveries.join(due, ["feed_name", "file_name"], "left_semi")
    verdicts, rows = checked_deliveries(parts.drop("file_name"), config)
    rows = written(rows, "delivered")
    accepted = verdicts.groupBy("feed_name").agg(F.bool_and("accepted").alias("accepted"))
    # Settings and verdict, one row per feed.
    feeds = waiting.join(accepted, "feed_name", "left").join(config, "feed_name").orderBy("feed_name").collect()

    results = {row["feed_name"]: LoadResult(row["outcome"]) for row in feeds}
    due = {row["feed_name"]: row["next_file"] for row in feeds if row["outcome"] == "one"}

    def failed(name: str) -> None:
        logging.getLogger(__name__).exception("the load of feed %s failed", name)
        results[name] = LoadResult("failed", due[name])

    refused = [row["feed_name"] for row in feeds if row["feed_name"] in due and not row["accepted"]]
    if refused:
        event = format_event_type(F.col("feed_name"), F.col("Correlation_Id"))
        append_rows(format_events(config.where(F.col("feed_name").isin(refused)), event), f"{root}/events")
        results |= {name: LoadResult("rejected", due[name]) for name in refused}
    ready = []
    for row in feeds:
        if row["feed_name"] in due and row["accepted"]:
            try:
                ready.append(feed_stores(root, Feed.from_row(row)))
            except Exception:
                failed(row["feed_name"])

    def load(stores: FeedStores, lease: Lease) -> None:
        name = stores.feed.name
        try:
            snapshot = csv_scan.typed_rows(rows.where(F.col("feed_name") == name).select("fields"), stores.feed)
            results[name] = load_one(spark, stores, due[name], snapshot, on_step=lambda _: _still_ours(lease))
        except Exception:
            failed(name)

    for group in with_same_columns(ready):
        with ExitStack() as held:
            leases = {}
            for stores in group:
                name = stores.feed.name
                try:
                    leases[name] = held.enter_context(leased(spark, f"{root}/leases/{name}", lease_seconds))
                except Exception:
                    failed(name)
            results |= {name: LoadResult("busy", due[name]) for name, lease in leases.items() if lease is None}
            mine = [s for s in group if leases.get(s.feed.name)]
            latest = _latest_files(spark, root)  # another run may have loaded a feed since this one chose its file
            done = [s for s in mine if latest.get((s.feed.correlation_id, s.feed.data_product), "") >= due[s.feed.name]]
            results |= {s.feed.name: LoadResult("up_to_date") for s in done}
            mine = [s for s in mine if s not in done]
            loaded = {}
            try:
                if mine:
                    loaded = load_together(spark, mine, due, rows, lambda: [_still_ours(leases[s.feed.name]) for s in mine])
            except Exception:  # one feed can't stop the others
                logging.getLogger(__name__).exception("loading %s feeds together failed, so they are loaded one by one", len(mine))
            results |= loaded
            with ThreadPoolExecutor(FEEDS_AT_ONCE) as pool:
                list(pool.map(lambda s: load(s, leases[s.feed.name]), [s for s in mine if s.feed.name not in loaded]))
    return list(results.items())
