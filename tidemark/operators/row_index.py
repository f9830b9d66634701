"""An index of the rows a history holds, so that a load needn't read or shuffle the history itself.

The index is a catalog table with one digest of 16 bytes for each stored row, in buckets by digest. A new snapshot is
shuffled to the same buckets and compared there; the index stays where it is. Before each use it is brought
up to date: a partition whose files aren't those that were indexed, for whatever reason, is indexed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.history import HistoryStore, read_history
from tidemark.operators.packed_rows import packed
from tidemark.operators.publish import stored_files
from tidemark.workspace import append_rows, read_log

#: The log's name changes with the digest, so that partitions indexed by another one are indexed again.
_LOG_NAME = "log-2"
_LOG = T.StructType([T.StructField("date", T.StringType()), T.StructField("files", T.StringType()), T.StructField("at", T.TimestampType())])


def row_digest(columns: list[str]) -> Column:
    """A digest of all columns. NULL equals NULL and nothing else, and no texts can pose as others.

    Packing the row keeps the expression short. Java doesn't compile very long methods, and those are slow.
    """
    return F.unhex(F.md5(packed(columns).cast("binary")))


@dataclass(frozen=True)
class RowIndex:
    """The index ``table`` of a history, stored under ``location``. Its number of ``buckets`` can't change later."""

    spark: SparkSession
    store: HistoryStore
    table: str
    location: str
    buckets: int = 200

    def sync(self) -> list[str]:
        """Index the partitions that are new or were rewritten; returns their dates. Only these are read."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, date STRING) USING parquet "
            f"PARTITIONED BY (date) CLUSTERED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.location}/rows'"
        )
        stored = stored_files(self.spark, self.store).groupBy(F.col(self.store.partition_column).alias("date"))
        stored = stored.agg(F.md5(F.array_join(F.array_sort(F.collect_list("object_path")), "\n").cast("binary")).alias("files"))
        known = self._log().groupBy("date").agg(F.max_by("files", "at").alias("known"))
        stale = [r["date"] for r in stored.join(known, "date", "left").where("known IS NULL OR known != files").select("date").collect()]
        for date in stale:
            rows = read_history(self.spark, self.store).where(F.col(self.store.partition_column) == date)
            rows.select(row_digest(self.store.columns).alias("digest")).repartition(self.buckets, "digest").createOrReplaceTempView("_indexed_rows")
            self.spark.sql(f"INSERT OVERWRITE {self.table} PARTITION (date = '{date}') SELECT digest FROM _indexed_rows")
        if stale:
            append_rows(stored.where(F.col("date").isin(stale)).withColumn("at", F.current_timestamp()), f"{self.location}/{_LOG_NAME}")
        return sorted(stale)

    def _log(self) -> DataFrame:
        append_rows(self.spark.createDataFrame([], _LOG), f"{self.location}/{_LOG_NAME}")
        return read_log(self.spark, f"{self.location}/{_LOG_NAME}", _LOG)

    def new_rows(self, snapshot: DataFrame, before: str) -> DataFrame:
        """The distinct rows of ``snapshot`` that no partition of an earlier date than ``before`` holds."""
        held = self.spark.table(self.table).where(F.col("date") < before).select("digest")
        rows = snapshot.select(*self.store.columns).withColumn("digest", row_digest(self.store.columns))
        return rows.join(held, "digest", "left_anti").drop("digest").distinct()
