"""Taking a wrongly delivered snapshot back out of a history that already holds later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history, publish
from tidemark.operators.delta import DATE, FILE, delivery_files
from tidemark.operators.row_index import row_digest
from tidemark.plans.ingest import date_of
from tidemark.plans.late import repair_late
from tidemark.plans.replacement import finish_replacement, replace_partitions
from tidemark.plans.stores import FeedStores, aligned
from tidemark.workspace import written


def withdraw(spark: SparkSession, stores: FeedStores, file_name: str, deliveries: DataFrame) -> DataFrame:
    """Leave the history as if ``file_name`` had never been delivered.

    ``deliveries`` has the rows of the other deliveries, with ``source_file``; the history alone can't tell which of them
    hold a row too. Rows of the withdrawn snapshot that a later delivery holds move to the partition of the
    first such date, and the others go. If another delivery of the same date is left, it takes the
    snapshot's place, and if the oldest partition is withdrawn, the next one takes over its role of keeping
    repeated rows. Partitions without changes stay as they are. The ledger isn't touched. A second run
    changes nothing, also after one that broke off.

    Returns each distinct row that was stored under the snapshot's date, with the date it is stored under now,
    NULL if it is no longer stored.
    """
    store, feed = stores.history, stores.feed
    date, cols, own = store.partition_column, store.columns, date_of(file_name)
    finish_replacement(spark, stores)
    stored = history.read_history(spark, store)
    if stored is None:
        stored = spark.createDataFrame([], store.stored_schema)
    mine = written(stored.where(F.col(date) == own).select(*cols).distinct(), "withdrawn")
    others = deliveries.where(F.col(FILE) != file_name)
    files = delivery_files(others).where("kept")
    same_date = files.where(F.col(DATE) == own).select(FILE).first()
    if not mine.head(1) or (same_date and same_date[0] > file_name):  # nothing of this file is stored
        return mine.withColumn(date, F.lit(own))
    later = aligned(others.join(files.where(F.col(DATE) > own).select(FILE, F.col(DATE).alias("_date")), FILE), feed, keep=["_date"])
    placed = written(_first_dates(mine, later, "_date", date), "placed")
    moved = placed.where(F.col(date).isNotNull())
    dates = sorted(r[0] for r in stored.select(date).distinct().collect())  # one for each delivery
    changed = {r[0] for r in moved.select(date).distinct().collect()}
    parts = stored.where(F.col(date).isin(sorted(changed))).unionByName(moved).distinct()
    following = files.where(F.col(DATE) > own).orderBy(DATE).select(FILE, DATE).first()
    if own == dates[0] and following and not same_date:  # the next delivery is now the oldest, stored as delivered
        whole = aligned(others.where(F.col(FILE) == following[0]), feed).withColumn(date, F.lit(following[1]))
        parts = parts.where(F.col(date) != following[1]).unionByName(whole)
        changed.add(following[1])
    replace_partitions(spark, stores, parts, [*sorted(changed), own])  # rows leave the snapshot's date last
    spark.sql(f"ALTER TABLE {feed.qualified_table} DROP IF EXISTS PARTITION (`{date}` = '{own}')")
    for value in sorted(changed | {own}):
        publish.write_partition_tags(spark, store, stores.tags_root, feed.db_name, feed.table_name, value, feed.pii)
    if same_date:
        repair_late(spark, stores, same_date[0], aligned(others.where(F.col(FILE) == same_date[0]), feed))
        placed = written(_first_dates(mine, history.read_history(spark, store), date, date), "placed")
    return placed.select(*cols, date)


def _first_dates(mine: DataFrame, held: DataFrame, held_date: str, date: str) -> DataFrame:
    """Each row of ``mine`` with the first date at which ``held`` has it, in the column ``date``; NULL if it hasn't.

    The rows of ``held``, which may be many, are shuffled and grouped as digests. In these NULL equals NULL. Dates
    are compared as numbers such as 20240301, which Spark can aggregate without sorting.
    """
    cols = mine.columns
    number = F.translate(held_date, "-", "").cast("int").alias("_number")
    firsts = held.select(row_digest(cols).alias("_digest"), number).repartition("_digest").groupBy("_digest").agg(F.min("_number").alias("_number"))
    found = mine.withColumn("_digest", row_digest(cols)).join(firsts, "_digest", "left")
    text = F.regexp_replace(F.lpad(F.col("_number").cast("string"), 8, "0"), "^(....)(..)(..)$", "$1-$2-$3")
    return found.select(*cols, text.alias(date))
