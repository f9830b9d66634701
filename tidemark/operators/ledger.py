"""The progress ledger: one current item per (Correlation_Id, DataProduct) key.

The ledger is kept as an append-only log of puts; a later put replaces the key's item. The current
item is the put with the greatest ``written_at``, ties going to the greatest ``Latest_File``, and
repeated puts count once. It is found with one grouped ``max`` over a struct, which aggregates
partially before the shuffle instead of sorting every key's puts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.names import bytes_to_gib
from tidemark.operators.manifest import dataset_size, filter_feed_files, strictly_named
from tidemark.workspace import append_rows, read_log

KEYS = ["Correlation_Id", "DataProduct"]

# Columns of the ledger log this library writes. CumulativeSizeBytes holds GiB as text, as the
# existing ledger does; size_bytes keeps the exact byte count beside it.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("Correlation_Id", T.StringType()),
        T.StructField("DataProduct", T.StringType()),
        T.StructField("Latest_File", T.StringType()),
        T.StructField("CumulativeSizeBytes", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def ledger_latest(ledger: DataFrame) -> DataFrame:
    """The current item of every ledger key."""
    extra = ["size_bytes"] if "size_bytes" in ledger.columns else []
    best = F.max(F.struct("written_at", "Latest_File", "CumulativeSizeBytes", *extra)).alias("_m")
    cur = ledger.groupBy(*KEYS).agg(best)
    return cur.select(*KEYS, "_m.Latest_File", "_m.CumulativeSizeBytes", *[f"_m.{c}" for c in extra], "_m.written_at")


def listed_names(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Distinct strictly named archives per feed, with the latest modification of each name."""
    named = strictly_named(listing, feeds)
    return named.groupBy("feed_name", "file_name").agg(F.max("modified_at").alias("modified_at"))


def feed_positions(feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each feed with the last loaded archive of its ledger key (NULL when it has no item)."""
    cur = ledger_latest(ledger).select(*KEYS, F.col("Latest_File").alias("latest_file"))
    return feeds.join(cur, KEYS, "left")


def next_snapshot(feeds: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Per feed: archives named after the last loaded one, and whether exactly one can load next."""
    pos = feed_positions(feeds, ledger).select("feed_name", "latest_file")
    names = listed_names(listing, feeds).join(pos, "feed_name")
    newer = F.col("latest_file").isNull() | (F.col("file_name") > F.col("latest_file"))
    per = names.groupBy("feed_name").agg(
        F.count("*").alias("_listed"),
        F.count_if(newer).alias("pending"),
        F.max(F.when(newer, F.col("file_name"))).alias("_newest"),
    )
    out = pos.join(per, "feed_name", "left")
    pending = F.coalesce(F.col("pending"), F.lit(0)).cast("bigint")
    outcome = (
        F.when(F.coalesce(F.col("_listed"), F.lit(0)) == 0, F.lit("no_files"))
        .when(pending == 0, F.lit("up_to_date"))
        .when(pending == 1, F.lit("one"))
        .otherwise(F.lit("backlog"))
    )
    return out.select(
        "feed_name", "latest_file", pending.alias("pending"), outcome.alias("outcome"),
        F.when(pending == 1, F.col("_newest")).alias("next_file"),
    )


def published_bytes(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Bytes under each feed's published prefix (0 when empty)."""
    return dataset_size(listing, feeds).select("feed_name", "size_bytes")


def pending_commits(feeds: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """The new item of every feed with exactly one archive to load: key, archive and size."""
    nxt = next_snapshot(feeds, ledger, listing).where(F.col("outcome") == "one")
    sized = nxt.join(published_bytes(listing, feeds), "feed_name").join(feeds.select("feed_name", *KEYS), "feed_name")
    return sized.select(*KEYS, F.col("next_file").alias("Latest_File"), "size_bytes")


def ledger_after_commits(ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """The ledger view once ``commits`` (key, Latest_File, size_bytes) are put.

    Committed keys carry their commit; other keys keep their current item with ``size_bytes`` NULL.
    Putting the same commit again gives the same view.
    """
    commits = commits.dropDuplicates(KEYS)
    kept = ledger_latest(ledger).join(commits.select(*KEYS), KEYS, "left_anti")
    kept = kept.select(*KEYS, "Latest_File", F.lit(None).cast("bigint").alias("size_bytes"))
    out = kept.unionByName(commits.select(*KEYS, "Latest_File", F.col("size_bytes").cast("bigint")))
    return out.withColumn("size_gib", bytes_to_gib("size_bytes"))


def ledger_audit(ledger: DataFrame, feeds: DataFrame, listing: DataFrame) -> DataFrame:
    """Per ledger key: puts, distinct puts, whether a feed uses it, its current file and whether
    that file is still listed for the feed."""
    puts = ledger.groupBy(*ledger.columns).agg(F.count("*").alias("_n"))
    counts = puts.groupBy(*KEYS).agg(F.sum("_n").cast("bigint").alias("puts"), F.count("*").cast("bigint").alias("distinct_puts"))
    cur = ledger_latest(ledger).select(*KEYS, F.col("Latest_File").alias("latest_file"))
    feed_keys = feeds.select("feed_name", *KEYS)
    listed = filter_feed_files(listing, feeds).select("feed_name", F.col("file_name").alias("latest_file")).distinct()
    listed = listed.join(feed_keys, "feed_name").select(*KEYS, "latest_file", F.lit(True).alias("_listed")).distinct()
    out = (
        counts.join(cur, KEYS)
        .join(feed_keys.select(*KEYS, F.lit(True).alias("_feed")).distinct(), KEYS, "left")
        .join(listed, KEYS + ["latest_file"], "left")
    )
    return out.select(
        *KEYS,
        "puts",
        "distinct_puts",
        F.coalesce("_feed", F.lit(False)).alias("has_feed"),
        "latest_file",
        F.coalesce("_listed", F.lit(False)).alias("latest_listed"),
    )


def late_file_report(feeds: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed archives sorting before the feed's last loaded one that no put ever named."""
    pos = feed_positions(feeds, ledger).where(F.col("latest_file").isNotNull()).select("feed_name", *KEYS, "latest_file")
    names = listed_names(listing, feeds).join(pos, "feed_name")
    early = names.where(F.col("file_name") < F.col("latest_file"))
    named = ledger.select(*KEYS, F.col("Latest_File").alias("file_name")).distinct()
    late = early.join(named, KEYS + ["file_name"], "left_anti")
    return late.select("feed_name", "file_name", "latest_file", "modified_at")


def load_latency(feeds: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Per loaded archive: when it landed, when a put first named it, and the hours in between.

    An archive counts as landed at the latest modification of its strictly named landing objects;
    it counts as loaded at the earliest put of the feed's key that names it.
    """
    landed = listed_names(listing, feeds).select("feed_name", "file_name", F.col("modified_at").alias("landed_at"))
    keys = feeds.select("feed_name", *KEYS)
    puts = ledger.groupBy(*KEYS, F.col("Latest_File").alias("file_name")).agg(F.min("written_at").alias("loaded_at"))
    loads = puts.join(keys, KEYS).select("feed_name", "file_name", "loaded_at")
    both = landed.join(loads, ["feed_name", "file_name"])
    hours = (F.unix_micros("loaded_at") - F.unix_micros("landed_at")) / F.lit(3.6e9)
    return both.select("feed_name", "file_name", "landed_at", "loaded_at", hours.cast("double").alias("latency_hours"))


def write_ledger_puts(spark: SparkSession, ledger_path: str, puts: DataFrame, order: str | None = None) -> None:
    """Append puts ``(Correlation_Id, DataProduct, Latest_File, size_bytes)`` to a ledger log.

    Each put is stamped with the commit time, and its size is also stored in GiB as text. When
    several puts are written at once, ``order`` names an integer column that spaces their stamps
    one microsecond apart, so the last in that order becomes the key's current item.
    """
    stamp = F.current_timestamp()
    if order is not None:
        stamp = F.timestamp_micros(F.unix_micros(stamp) + F.col(order).cast("bigint"))
    rows = puts.select(
        *KEYS,
        "Latest_File",
        bytes_to_gib("size_bytes").cast("string").alias("CumulativeSizeBytes"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        stamp.alias("written_at"),
    )
    append_rows(rows, ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger log written by :func:`write_ledger_puts` (empty if nothing was written yet)."""
    try:
        return read_log(spark, ledger_path, LEDGER_SCHEMA)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise
