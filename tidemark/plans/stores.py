"""Where one feed's outputs live inside a working root: history, ledger, tags, events, catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.operators.history import HistoryStore
from tidemark.sources.feeds import Feed


@dataclass(frozen=True)
class FeedStores:
    """Output locations of one feed. Ledger, tags and events sit outside the history root."""

    feed: Feed
    history: HistoryStore
    ledger_path: str
    tags_root: str
    events_path: str
    db_location: str


def feed_stores(root: str, feed: Feed, schema: T.StructType | None = None) -> FeedStores:
    """Locations under ``root``; the history schema defaults to the feed's declared columns."""
    if schema is None:
        declared = feed.declared_schema
        schema = T.StructType(
            [T.StructField(n, f.dataType, True) for n, f in zip(feed.stored_columns, declared.fields)]
        )
    root = root.rstrip("/")
    return FeedStores(
        feed=feed,
        history=HistoryStore(f"{root}/published/{feed.destination_prefix}", schema, feed.partition_column),
        ledger_path=f"{root}/ledger",
        tags_root=f"{root}/tags/{feed.name}",
        events_path=f"{root}/events",
        db_location=f"{root}/catalog/{feed.db_name}.db",
    )


def aligned(rows: DataFrame, feed: Feed, keep: list[str] | None = None) -> DataFrame:
    """The rows' columns in the feed's stored order, matched by name; missing names are an error."""
    want = feed.stored_columns
    missing = [c for c in want if c not in rows.columns]
    if missing:
        raise ValueError(f"feed {feed.name}: rows lack columns {missing}")
    return rows.select(*(keep or []), *want)
