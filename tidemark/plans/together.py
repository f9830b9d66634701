"""Loading the next deliveries of many feeds in jobs that they share.

A load of one feed is a series of small jobs, so the time of a run would grow with the number of feeds. Here, all feeds
with the same columns are compared with their histories, written, tagged and put in the ledger at once. The
steps and their order are those of :func:`tidemark.plans.ingest.load_one`.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import delta, history, ledger, publish
from tidemark.operators.history import STORE
from tidemark.plans.backfill import TABLES_AT_ONCE, rows_by_store, settings_of, write_tags_of_all
from tidemark.plans.ingest import LoadResult, date_of
from tidemark.plans.replacement import finish_replacement
from tidemark.plans.stores import FeedStores
from tidemark.workspace import move_folder, qualified, scratch_path, written


def _exists(spark: SparkSession, path: str) -> bool:
    at, system = qualified(spark, path)
    return system.exists(at)


def load_together(
    spark: SparkSession, stores: list[FeedStores], file_names: dict[str, str], rows: DataFrame, on_step: Callable[[], None]
) -> dict[str, LoadResult]:
    """Load one delivery for each of several feeds with the same columns and ledger; the results by feed name.

    ``rows`` has ``feed_name`` and ``fields``, the delivered values as text, and ``file_names`` the name of each feed's
    delivery. Feeds that hold a partition of their delivery's date already aren't loaded and have no result: such a
    partition has to be replaced. ``on_step`` is called between the steps and may raise an error to stop.
    """
    for store in stores:
        finish_replacement(spark, store)
    date = stores[0].history.partition_column
    part = {s.feed.name: f"{date}={date_of(file_names[s.feed.name])}" for s in stores}
    stores = [s for s in stores if not _exists(spark, f"{s.history.root}/{part[s.feed.name]}")]
    known = [s for s in stores if _exists(spark, s.history.root)]
    stores = known + [s for s in stores if s not in known]  # a store's place is the same in both lists
    if not stores:
        return {}
    names = [s.feed.name for s in stores]
    loads = F.broadcast(spark.createDataFrame([(n, date_of(file_names[f]), file_names[f]) for n, f in enumerate(names)], f"{STORE} int, _date string, Latest_File string"))
    snapshot = rows_by_store(rows.select("feed_name", "fields"), stores)
    delivered = dict(snapshot.groupBy(STORE).count().collect())
    stored, new = {}, snapshot
    if known:
        earlier = history.read_histories(spark, [s.history for s in known]).join(loads, STORE).where(F.col(date) < F.col("_date"))
        stored = dict(earlier.groupBy(STORE).count().collect())
        compared = F.col(STORE).isin(list(stored))
        # A feed without earlier rows keeps its delivery as it is, repeats included.
        new = delta.subtract_history(snapshot.where(compared), earlier.select(snapshot.columns)).unionByName(snapshot.where(~compared))
    staged = scratch_path(spark, "loads")
    new = new.join(loads, STORE).withColumn(date, F.col("_date")).drop("_date", "Latest_File")
    new.hint("rebalance", STORE, date).write.partitionBy(STORE, date).parquet(staged)
    found = dict(spark.read.schema(new.schema).parquet(staged).groupBy(STORE).count().collect())
    on_step()

    def show(place: int) -> None:
        store, partition = stores[place], part[names[place]]
        move_folder(spark, f"{staged}/{STORE}={place}/{partition}", f"{store.history.root}/{partition}")
        feed, value = store.feed, partition.partition("=")[2]
        publish.publish_table(spark, store.history, feed.db_name, feed.table_name, store.db_location, new_partition=value)

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(show, found))
    on_step()
    filled = {n: s.history for n, s in enumerate(stores) if s in known or n in found}
    sizes = spark.createDataFrame([], f"{STORE} int, size_bytes long")
    if filled:
        files = written(publish.files_of_all(spark, filled), "stored-files")
        sizes = files.groupBy(STORE).agg(F.sum("size_bytes").alias("size_bytes"))
        fresh = files.join(loads, STORE).where(F.col("date_sent") == F.col("_date")).select(files.columns)
        write_tags_of_all(spark, stores, fresh, {n: f"date_sent={date_of(file_names[names[n]])}" for n in found})
    on_step()
    puts = settings_of(spark, stores).join(loads, STORE).join(sizes, STORE, "left")
    ledger.write_ledger_puts(spark, stores[0].ledger_path, puts.select(*ledger.KEYS, "Latest_File", F.coalesce("size_bytes", F.lit(0)).alias("size_bytes")))
    return {
        f: LoadResult("loaded" if n in found else "no_new_rows", file_names[f], date_of(file_names[f]), found.get(n, 0), stored.get(n, 0), delivered.get(n, 0))
        for n, f in enumerate(names)
    }
