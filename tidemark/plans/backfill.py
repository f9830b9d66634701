"""Building a feed's whole first-seen history from every delivered snapshot at once.

Loading N deliveries one after another diffs each against all earlier history, which shuffles the
history N times. The backfill computes the same end state with one aggregation over all delivered
rows (see :func:`tidemark.operators.delta.first_seen_rows`), writes every date partition in one
job, publishes and tags the table, and then puts one ledger item per delivery in name order, so the
ledger reads as if each delivery had been loaded in turn.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.names import snapshot_date_text
from tidemark.operators import delta, ledger, publish
from tidemark.operators.history import STORE, write_histories, write_partitions
from tidemark.plans.stores import FeedStores, aligned
from tidemark.sources.csv_scan import typed_rows
from tidemark.workspace import move_folder, scratch_path, written

#: Tables that are published side by side; each takes a few catalog commands and no Spark job.
TABLES_AT_ONCE = 8


def ledger_puts_for(spark: SparkSession, stores: FeedStores, files: DataFrame) -> DataFrame:
    """One put per delivered file: the stored bytes of all partitions up to its date, in name order."""
    feed = stores.feed
    sizes = publish.stored_files(spark, stores.history).groupBy("date_sent").agg(F.sum("size_bytes").alias("b"))
    dates = files.select("date_sent", F.lit(0).alias("b")).unionByName(sizes).groupBy("date_sent").agg(F.sum("b").alias("b"))
    upto = Window.orderBy("date_sent").rowsBetween(Window.unboundedPreceding, 0)
    dates = dates.select("date_sent", F.sum("b").over(upto).alias("size_bytes"))
    order = Window.orderBy(delta.FILE)
    return files.join(dates, "date_sent").select(
        F.lit(feed.correlation_id).alias("Correlation_Id"),
        F.lit(feed.data_product).alias("DataProduct"),
        F.col(delta.FILE).alias("Latest_File"),
        F.col("size_bytes").cast("bigint"),
        F.row_number().over(order).alias("_order"),
    )


def backfill(spark: SparkSession, stores: FeedStores, rows: DataFrame) -> str:
    """Load every delivered file of ``rows`` (``source_file`` plus the feed's columns) into an empty
    store; returns the published table name."""
    feed = stores.feed
    rows = aligned(rows, feed, keep=[delta.FILE])
    history = delta.first_seen_rows(rows)
    write_partitions(history, stores.history)
    table = publish.publish_table(spark, stores.history, feed.db_name, feed.table_name, stores.db_location)
    publish.write_partition_tags(spark, stores.history, stores.tags_root, feed.db_name, feed.table_name, pii=feed.pii)
    files = delta.delivery_files(rows).select(delta.FILE, "date_sent")
    ledger.write_ledger_puts(spark, stores.ledger_path, ledger_puts_for(spark, stores, files), order="_order")
    return table


def with_same_columns(stores: list[FeedStores]) -> list[list[FeedStores]]:
    """The stores in groups of feeds whose stored columns have the same names and types."""
    groups: dict[tuple, list[FeedStores]] = {}
    for store in stores:
        kinds = tuple((f.name, f.dataType.simpleString()) for f in store.history.stored_schema)
        groups.setdefault(kinds, []).append(store)
    return list(groups.values())


def rows_by_store(rows: DataFrame, stores: list[FeedStores]) -> DataFrame:
    """Typed rows of feeds with the same columns, from rows with ``feed_name`` and ``fields`` as text.

    ``_store`` is the feed's place in ``stores``. Columns besides those two stay.
    """
    places = rows.sparkSession.createDataFrame([(s.feed.name, n) for n, s in enumerate(stores)], f"feed_name string, {STORE} int")
    return typed_rows(rows.join(F.broadcast(places), "feed_name").drop("feed_name"), stores[0].feed)


def settings_of(spark: SparkSession, stores: list[FeedStores]) -> DataFrame:
    """The stores' feeds, one row each, with ``_store``, the place in the list."""
    rows = [(n, s.feed.name, s.feed.db_name, s.feed.table_name, s.feed.pii, s.feed.correlation_id, s.feed.data_product) for n, s in enumerate(stores)]
    return F.broadcast(spark.createDataFrame(rows, f"{STORE} int, feed_name string, db string, table string, pii boolean, Correlation_Id string, DataProduct string"))


def write_tags_of_all(spark: SparkSession, stores: list[FeedStores], files: DataFrame, folders: dict[int, str]) -> None:
    """Tag files of several stores in one job.

    ``folders`` has the number of each store in ``files`` and the folder of its tags that is new: that of one partition, or all.
    """
    staged = scratch_path(spark, "tags")
    tags = publish.tag_rows(files.join(settings_of(spark, stores), STORE), F.col("db"), F.col("table"), F.col("pii"), STORE)
    tags.hint("rebalance", STORE).write.partitionBy(STORE, "date_sent").parquet(staged)
    for number, folder in folders.items():
        move_folder(spark, f"{staged}/{STORE}={number}/{folder}", f"{stores[number].tags_root}/{folder}")


def backfill_feeds(spark: SparkSession, stores: list[FeedStores], rows: DataFrame) -> None:
    """:func:`backfill` for several feeds with the same columns and ledger, each into its own empty store.

    ``rows`` has ``feed_name``, ``source_file`` and ``fields``, the values as text, and every feed has some. All feeds
    share the same few jobs, so their number doesn't multiply the work; only catalog commands come once for each table.
    """
    histories = [s.history for s in stores]
    write_histories(delta.first_seen_by_feed(rows_by_store(rows, stores), STORE), histories)
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(lambda s: publish.publish_table(spark, s.history, s.feed.db_name, s.feed.table_name, s.db_location), stores))
    files = written(publish.files_of_all(spark, dict(enumerate(histories))), "stored-files")
    write_tags_of_all(spark, stores, files, {n: "" for n in range(len(stores))})
    ledger.write_ledger_puts(spark, stores[0].ledger_path, _puts_of_all(rows, files, settings_of(spark, stores)), order="_order")


def _puts_of_all(rows: DataFrame, files: DataFrame, feeds: DataFrame) -> DataFrame:
    """What :func:`ledger_puts_for` gives, for all feeds."""
    delivered = rows.select("feed_name", delta.FILE).distinct().join(feeds, "feed_name").withColumn("date_sent", snapshot_date_text(delta.FILE))
    sizes = files.groupBy(STORE, "date_sent").agg(F.sum("size_bytes").alias("b"))
    dates = delivered.select(STORE, "date_sent").distinct().join(sizes, [STORE, "date_sent"], "left")
    upto = Window.partitionBy(STORE).orderBy("date_sent").rowsBetween(Window.unboundedPreceding, 0)
    dates = dates.select(STORE, "date_sent", F.coalesce(F.sum("b").over(upto), F.lit(0)).alias("size_bytes"))
    order = F.row_number().over(Window.partitionBy(STORE).orderBy(delta.FILE)).alias("_order")
    return delivered.join(dates, [STORE, "date_sent"]).select("Correlation_Id", "DataProduct", F.col(delta.FILE).alias("Latest_File"), "size_bytes", order)
