"""Working a snapshot that arrived late into a history that already holds later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history, publish
from tidemark.plans.ingest import date_of
from tidemark.plans.replacement import finish_replacement, replace_partitions
from tidemark.plans.stores import FeedStores, aligned
from tidemark.workspace import written


def repair_late(spark: SparkSession, stores: FeedStores, file_name: str, snapshot: DataFrame) -> DataFrame:
    """Give every row of a late snapshot the date it was first seen, as if it had been loaded in time.

    Rows that the history holds under later dates, or not at all, move to the partition of the
    snapshot's own date; partitions without changes stay as they are. The oldest partition keeps repeated
    rows, so a snapshot older than all others takes over that role. The ledger isn't touched, since
    its latest file stays the newest one. Running it again changes nothing. The history must not hold
    another delivery of the same date.

    Returns each distinct row of the snapshot with the date it is stored under now, and
    ``previous_date_sent``, the one before, NULL if it wasn't stored.
    """
    store, feed = stores.history, stores.feed
    date, cols, own = store.partition_column, store.columns, date_of(file_name)
    snapshot = aligned(snapshot, feed)
    finish_replacement(spark, stores)
    stored = history.read_history(spark, store)
    if stored is None:
        stored = spark.createDataFrame([], store.stored_schema)
    late = snapshot.select(*cols, F.lit(None).cast("string").alias(date), F.lit(True).alias("late"))
    both = late.unionByName(stored.select(*cols, date, F.lit(False).alias("late")))
    # Grouping compares all columns at once, and NULL equals NULL in it.
    rows = both.groupBy(*cols).agg(F.bool_or("late").alias("late"), F.min(date).alias("first"), F.max(date).alias("last"))
    seen = written(rows.where("late").drop("late"), "late-rows")
    result = seen.select(*cols, F.least("first", F.lit(own)).alias(date), F.col("first").alias(f"previous_{date}"))
    moving = F.col("first").isNull() | (F.col("last") > own)
    if not seen.where(moving).head(1):
        return result
    dates = [r[0] for r in stored.select(date).distinct().orderBy(date).collect()]  # one per delivery
    changed = {r[0] for r in seen.where(F.col("last") > own).select("last").distinct().collect()}
    if not dates or own <= dates[0]:
        changed |= set([d for d in dates if d > own][:1])  # no longer the oldest, so its repeats go
        arrived = snapshot.withColumn(date, F.lit(own))
    else:
        arrived = seen.where(F.col("first").isNull() | (F.col("first") >= own)).select(*cols, F.lit(own).alias(date))
    left = both.where(F.col("late") | F.col(date).isin(sorted(changed))).groupBy(*cols).agg(F.max(date).alias(date), F.bool_or("late").alias("late"))
    partitions = arrived.unionByName(left.where("NOT late").drop("late"))
    replace_partitions(spark, stores, partitions, [own, *sorted(changed - {own})])  # rows move to the snapshot's own date
    publish.write_partition_tags(spark, store, stores.tags_root, feed.db_name, feed.table_name, pii=feed.pii)
    return result
