"""URL filtering by dated lists: each capture is judged by the entries in force when it was fetched.

A list's log of added and removed entries becomes intervals of validity. An entry names a host, which
covers its subdomains, or a host and the start of a path. Every capture is looked up under each entry
that could cover it, an equality join, and the interval that holds its fetch time decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(log: DataFrame) -> DataFrame:
    """``entry``, ``category``, ``valid_from`` and ``valid_to`` from a log of ``entry``, ``category``, ``action``, ``at``.

    ``action`` is ``add`` or ``remove``. An entry is in force in a ``category`` from an ``add`` until the next
    ``remove`` from that category, and can be in several at a time; ``valid_to`` is null while it lasts. Of rows
    with one time the ``remove`` counts last. Rows without a host or time, or with another action, have no effect.
    """
    log = log.where("at IS NOT NULL AND action IN ('add', 'remove')").select(normal_entry(F.col("entry")).alias("entry"), "category", "action", "at")
    log = log.where("entry IS NOT NULL").distinct()
    order = Window.partitionBy("entry", "category").orderBy("at", "action")
    steps = log.withColumn("valid_to", F.lead("at").over(order))
    return steps.where("action = 'add' AND (valid_to IS NULL OR valid_to > at)").select("entry", "category", F.col("at").alias("valid_from"), "valid_to")


_BEFORE_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, in lower case and without user, port or closing dots, and the array of its path's segments."""
    url = F.regexp_replace(url, r"^\s+|\s+$", "")
    host = F.lower(F.regexp_extract(url, _BEFORE_HOST + r"(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1))
    path = F.split(F.regexp_extract(url, _BEFORE_HOST + r"[^/?#]*/([^?#]*)", 1), "/")
    return F.regexp_replace(host, r"[.\s]+$", ""), F.filter(path, lambda segment: segment != "")


def normal_entry(entry: Column) -> Column:
    """An entry's host and path, read as those of URLs are; null if it has no host."""
    entry = F.regexp_replace(entry, r"^\s+", "")
    host, path = _host_and_path(F.when(entry.rlike(_BEFORE_HOST), entry).otherwise(F.concat(F.lit("//"), entry)))
    return F.when(host != "", F.array_join(F.concat(F.array(host), path), "/"))


def covering_entries(url: Column, depth: Column) -> Column:
    """All entries that would cover ``url``: its host, the domains above it, and its host with each start of its path.

    ``depth`` is the most path segments that an entry names; longer starts are left out.
    """
    host, path = _host_and_path(url)
    labels = F.split(host, r"\.")
    count = F.size(labels)
    domains = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(labels, i, count), "."))
    path = F.slice(path, 1, depth)
    starts = F.transform(path, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, starts)))


def judge_captures(captures: DataFrame, log: DataFrame) -> DataFrame:
    """The captures with ``blocked``, and the ``entry``, ``category`` and ``valid_from`` that block them.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. The longest entry in force counts, then the
    latest. A capture without a readable host or a fetch time is not blocked. Rows with the same three
    values come as one. Lookups run once per host, path start and time, however often they occur.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    depth = log.agg(F.max(F.regexp_count(normal_entry(F.col("entry")), F.lit("/"))).alias("depth"))
    keys = captures.select("url", "fetched_at").distinct().crossJoin(depth)
    keys = keys.select("url", "fetched_at", F.explode(covering_entries(F.col("url"), F.col("depth"))).alias("covering"))
    intervals = validity(log)
    inside = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = keys.join(intervals, (keys["covering"] == intervals["entry"]) & inside)
    found = F.struct(F.length("entry"), "valid_from", "entry", "category")
    verdicts = hits.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).agg(F.max(found).alias("hit"))
    judged = captures.distinct().join(verdicts, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
    return judged.select("page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"), *(F.col("hit")[n].alias(n) for n in ("entry", "category", "valid_from")))
