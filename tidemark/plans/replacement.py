"""Replacing stored partitions so that readers of the published table never miss one.

Overwriting a partition in place deletes its files before the new ones appear, and a job that breaks off in
between leaves a hole in the history. So the new rows are first written whole to a folder of their own, and
the table notes that folder. From then on the replacement can be finished by any later run:

1. The partitions' locations in the catalog switch to the new folder.
2. The stored partitions are overwritten while nobody who asks the catalog reads them.
3. The locations switch back, and the note goes.

The new folder stays under the shared folder, as queries that started meanwhile may still read it. A query that was
already reading a replaced partition fails for want of its files and has to be started again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history, publish
from tidemark.plans.stores import FeedStores
from tidemark.workspace import scratch_path

FOLDER, PARTITIONS = "tidemark.replacement.folder", "tidemark.replacement.partitions"


def replace_partitions(spark: SparkSession, stores: FeedStores, rows: DataFrame, values: list[str]) -> None:
    """Leave each partition in ``values`` holding exactly its rows of ``rows``, and publish the table.

    The partitions switch one after another in the given order. With those that gain rows first, a reader may
    meet a moved row twice for a moment, but never misses it. A partition without rows is left empty.
    """
    store, feed = stores.history, stores.feed
    if history.read_history(spark, store) is None:  # nobody reads it yet
        history.write_partitions(rows, store)
        publish.publish_table(spark, store, feed.db_name, feed.table_name, stores.db_location)
        return
    staged = replace(store, root=scratch_path(spark, "replacement"))
    history.write_partitions(rows, staged)
    date = store.partition_column
    filled = {r[0] for r in history.read_history(spark, staged).select(date).distinct().collect()}  # one for each delivery
    if not filled <= set(values):
        raise ValueError(f"rows of partitions that aren't to be replaced: {sorted(filled - set(values))}")
    for value in set(values) - filled:
        history.clear_partition(spark, staged, value)
    publish.publish_table(spark, store, feed.db_name, feed.table_name, stores.db_location)
    note = f"'{FOLDER}' = '{staged.root}', '{PARTITIONS}' = '{','.join(values)}'"
    spark.sql(f"ALTER TABLE {feed.qualified_table} SET TBLPROPERTIES ({note})")
    finish_replacement(spark, stores)


def finish_replacement(spark: SparkSession, stores: FeedStores) -> bool:
    """Carry out the replacement that the table notes, if there is one; tells whether there was.

    Everything that reads the stored folders to change them calls this first, so that it never builds on
    a replacement that broke off.
    """
    store, table = stores.history, stores.feed.qualified_table
    if not spark.catalog.tableExists(table):
        return False
    noted = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if FOLDER not in noted:
        return False
    staged, values = replace(store, root=noted[FOLDER]), noted[PARTITIONS].split(",")
    _switch(spark, table, staged, values)
    rows = history.read_history(spark, staged)
    filled = {r[0] for r in rows.select(store.partition_column).distinct().collect()}
    history.write_partitions(rows, store)
    for value in set(values) - filled:
        history.clear_partition(spark, store, value)
    _switch(spark, table, store, values)
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{FOLDER}', '{PARTITIONS}')")
    return True


def _switch(spark: SparkSession, table: str, store: history.HistoryStore, values: list[str]) -> None:
    for value in values:
        partition = f"PARTITION (`{store.partition_column}` = '{value}')"
        location = f"LOCATION '{store.root}/{store.partition_column}={value}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} {location}")
        spark.sql(f"ALTER TABLE {table} {partition} SET {location}")
