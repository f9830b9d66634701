"""The stored history: one Parquet folder ``<partition column>=<date>`` per load, under one root.

Partition values stay text: the history is always read with an explicit schema in which the
partition column is a string, so Spark never infers it as a date. Writes replace only the
partitions present in the written rows (dynamic partition overwrite, set per write).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidemark.workspace import move_folder, qualified, scratch_path


@dataclass(frozen=True)
class HistoryStore:
    """Where a feed's history lives and what its rows look like."""

    root: str
    schema: T.StructType
    partition_column: str = "date_sent"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(self.partition_column, T.StringType())])


def read_history(spark: SparkSession, store: HistoryStore) -> DataFrame | None:
    """All stored rows with the partition column, or None when nothing has been stored yet."""
    try:
        return spark.read.schema(store.stored_schema).option("basePath", store.root).parquet(store.root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def history_scan(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """Every stored row of every partition, without the partition column."""
    hist = read_history(spark, store)
    if hist is None:
        return spark.createDataFrame([], store.schema)
    return hist.drop(store.partition_column)


def history_before(spark: SparkSession, store: HistoryStore, date: str) -> DataFrame | None:
    """Rows of partitions strictly before ``date`` (pruned at the scan); None if there are none."""
    hist = read_history(spark, store)
    if hist is None:
        return None
    earlier = hist.where(F.col(store.partition_column) < F.lit(date))
    if earlier.select(store.partition_column).limit(1).count() == 0:
        return None
    return earlier.drop(store.partition_column)


def history_as_of(spark: SparkSession, store: HistoryStore, date: str) -> DataFrame:
    """The history as it stood after the load of ``date``: partitions at or before it."""
    hist = read_history(spark, store)
    if hist is None:
        return spark.createDataFrame([], store.stored_schema)
    return hist.where(F.col(store.partition_column) <= F.lit(date))


def write_partitions(rows: DataFrame, store: HistoryStore) -> None:
    """Write stamped rows, replacing exactly the partitions present in them.

    A rebalance on the partition column lets adaptive execution split a large partition (the first
    load holds almost everything) across tasks and merge small ones, instead of hashing each date
    to a single task or leaving one small file per task and date.
    """
    cols = store.columns + [store.partition_column]
    out = rows.select(*cols).hint("rebalance", store.partition_column)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(store.partition_column)
        .parquet(store.root)
    )


#: The column that says which of several histories a row belongs to, by its place in the list.
STORE = "_store"


def write_histories(rows: DataFrame, stores: list[HistoryStore]) -> None:
    """Write the first partitions of several histories with the same columns in one job.

    Each row's ``_store`` is the place of its history in ``stores``, and every one of them has rows. None may be stored yet.
    """
    spark, date = rows.sparkSession, stores[0].partition_column
    staged = scratch_path(spark, "histories")
    out = rows.select(STORE, *stores[0].columns, date).hint("rebalance", STORE, date)
    out.write.partitionBy(STORE, date).parquet(staged)
    for number, store in enumerate(stores):
        move_folder(spark, f"{staged}/{STORE}={number}", store.root)


def read_histories(spark: SparkSession, stores: list[HistoryStore]) -> DataFrame:
    """All rows of several stored histories with the same columns, with ``_store`` and the partition column."""
    rows = spark.read.schema(stores[0].schema).option("recursiveFileLookup", "true").parquet(*(s.root for s in stores))
    root, date = (F.regexp_extract("_metadata.file_path", "^(.*)/[^/=]*=([^/]*)/[^/]*$", n) for n in (1, 2))
    roots = [(qualified(spark, s.root)[0].toUri().toString(), n) for n, s in enumerate(stores)]
    rows = rows.withColumns({"_root": root, stores[0].partition_column: date})
    return rows.join(F.broadcast(spark.createDataFrame(roots, f"_root string, {STORE} int")), "_root").drop("_root")


def clear_partition(spark: SparkSession, store: HistoryStore, value: str) -> None:
    """Leave the partition ``value`` holding no rows (a redelivery whose delta is empty).

    An empty dynamic overwrite removes nothing, so the partition folder is overwritten with an
    empty frame instead.
    """
    empty = spark.createDataFrame([], store.schema)
    empty.write.mode("overwrite").parquet(f"{store.root}/{store.partition_column}={value}")


def partition_exists(spark: SparkSession, store: HistoryStore, value: str) -> bool:
    hist = read_history(spark, store)
    if hist is None:
        return False
    return hist.where(F.col(store.partition_column) == value).select(store.partition_column).limit(1).count() > 0
