"""Taking in a whole landing folder: every file in it is judged, and every rejected one raises an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.archives import format_events
from tidemark.sources.feeds import format_event_type
from tidemark.sources.format_gate import checked_deliveries
from tidemark.sources.listing import list_landing, objects_under
from tidemark.workspace import append_rows, written


def take_in(spark: SparkSession, landing_root: str, feeds: DataFrame, events_path: str) -> DataFrame:
    """The format gate's verdict on every file under ``landing_root``, for every feed that it belongs to.

    A feed's ``source_prefix`` is a folder under the root. Columns: ``archive_path`` (below the root), ``feed_name``,
    ``size_bytes``, ``accepted``, ``reason`` and ``data_rows``, which is NULL unless the file is accepted. A file of no
    feed comes with its path and size alone. Each rejected file appends one format event to ``events_path`` for
    each of its feeds. An empty or broken file is a rejected one and leaves the others as they are.
    """
    root = landing_root.rstrip("/")
    listing = written(list_landing(spark, root), "landing")
    below = F.substring(F.col("archive_path"), F.lit(len(root) + 2), F.length("archive_path"))
    placed = feeds.withColumn("source_prefix", F.concat(F.lit(f"{root}/"), "source_prefix"))
    owned = objects_under(listing, placed, "source_prefix", ["feed_name"]).select(F.col("object_path").alias("archive_path"), "feed_name")
    verdicts, _ = checked_deliveries(owned, placed)
    rejected = verdicts.where("NOT accepted").join(feeds.select("feed_name", "Correlation_Id"), "feed_name")
    append_rows(format_events(rejected, format_event_type(F.col("feed_name"), F.col("Correlation_Id"))), events_path)
    others = listing.withColumnRenamed("object_path", "archive_path").join(owned, "archive_path", "left_anti")
    return verdicts.unionByName(others.select("archive_path", "size_bytes"), allowMissingColumns=True).select(
        below.alias("archive_path"), "feed_name", "size_bytes", "accepted", "reason", "data_rows"
    )
