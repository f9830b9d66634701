"""Publishing the history as a catalog table, tagging its files and checking its shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import STORE, HistoryStore
from tidemark.sources.listing import list_objects
from tidemark.workspace import qualified


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p[len("file:"):] if p.startswith("file:") else p
        return "/" + p.strip("/")

    return norm(a) == norm(b)


def publish_table(
    spark: SparkSession,
    store: HistoryStore,
    db_name: str,
    table_name: str,
    db_location: str | None = None,
    new_partition: str | None = None,
) -> str:
    """Expose the history as an external Parquet table partitioned by the (text) partition column.

    The database is created if absent. The table is created if absent and otherwise kept, so it is
    never missing while being republished; if it pointed elsewhere it is moved to this store. Every
    stored partition is then registered by scanning the partition folders, except when the table
    already pointed here and ``new_partition`` names the one partition a load just wrote: then only
    that partition is added. Identifiers are quoted. Returns the qualified name.
    """
    name = f"{_q(db_name)}.{_q(table_name)}"
    loc = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db_name)}{loc}")
    existed = spark.catalog.tableExists(f"{db_name}.{table_name}")
    cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in store.stored_schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({_q(store.partition_column)}) LOCATION '{store.root}'"
    )
    current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    moved = bool(current) and not _same_location(current[0]["data_type"], store.root)
    if moved:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{store.root}'")
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
            spec = row[0]
            key, value = spec.split("=", 1)
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({_q(key)} = '{value}')")
    if existed and not moved and new_partition is not None:
        value = new_partition.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({_q(store.partition_column)} = '{value}')")
    else:
        spark.catalog.recoverPartitions(f"{db_name}.{table_name}")
    return name


def partition_row_count(table: DataFrame, partition_column: str = "date_sent", value: str | None = None) -> DataFrame:
    """Rows per stored partition; with ``value``, only that partition is read."""
    rows = table if value is None else table.where(F.col(partition_column) == value)
    return rows.groupBy(partition_column).agg(F.count("*").cast("bigint").alias("row_count"))


def table_shape_check(
    table: DataFrame, expected_rows: DataFrame, expected_columns: int, partition_column: str = "date_sent"
) -> DataFrame:
    """Rows ``(check, date_sent, expected, actual, passed)`` for the column count and each partition's
    row count. ``expected_rows`` has columns ``(date_sent, expected)``."""
    actual = partition_row_count(table, partition_column).withColumnRenamed("row_count", "actual")
    both = expected_rows.join(actual, partition_column, "full")
    check = lambda name, expected, actual: F.struct(F.lit(name).alias("check"), expected.cast("bigint").alias("expected"), actual.cast("bigint").alias("actual"))
    checks = F.array(
        check("column_count", F.lit(expected_columns), F.lit(len(table.columns))),
        check("row_count", F.col("expected"), F.coalesce("actual", F.lit(0))),
    )
    out = both.select(F.col(partition_column).alias("date_sent"), F.inline(checks)).select("check", "date_sent", "expected", "actual")
    return out.withColumn("passed", F.col("expected").eqNullSafe(F.col("actual")))


def stored_files(spark: SparkSession, store: HistoryStore, value: str | None = None) -> DataFrame:
    """Data files with their partition value: ``(object_path, date_sent, size_bytes, modified_at)``.

    With ``value`` only the folder of that partition is listed.
    """
    files = list_objects(spark, store.root if value is None else f"{store.root}/{store.partition_column}={value}")
    marker = f"/{store.partition_column}="
    part = F.regexp_extract("object_path", f"{marker}([^/]*)/", 1)
    return files.where(F.col("object_path").contains(marker) & F.col("object_path").endswith(".parquet")).select(
        "object_path", part.alias(store.partition_column), "size_bytes", "modified_at"
    )


def files_of_all(spark: SparkSession, stores: dict[int, HistoryStore]) -> DataFrame:
    """The data files of several histories in one listing, as :func:`stored_files` gives them, with ``_store``, the history's number."""
    files = list_objects(spark, [s.root for s in stores.values()])
    root, date = (F.regexp_extract("object_path", "^(.*)/[^/=]*=([^/]*)/[^/]*[.]parquet$", n) for n in (1, 2))
    roots = [(qualified(spark, s.root)[0].toString(), n) for n, s in stores.items()]
    files = files.select("object_path", date.alias("date_sent"), "size_bytes", "modified_at", root.alias("_root"))
    return files.join(F.broadcast(spark.createDataFrame(roots, f"_root string, {STORE} int")), "_root").drop("_root")


def tag_rows(files: DataFrame, db_name: str | Column, table_name: str | Column, pii: bool | Column = False, *others: str) -> DataFrame:
    """Tag rows ``(object_path, date_sent, tag_key, tag_value)`` for each file, and ``others`` of its columns."""
    text = lambda value: value if isinstance(value, Column) else F.lit(value)
    values = {"pii": text(pii).cast("string"), "db": text(db_name), "table": text(table_name)}
    tags = F.array(*(F.struct(F.lit(key).alias("tag_key"), value.alias("tag_value")) for key, value in values.items()))
    return files.select("object_path", "date_sent", *others, F.inline(tags))


def write_partition_tags(
    spark: SparkSession, store: HistoryStore, tags_root: str, db_name: str, table_name: str, value: str | None = None, pii: bool = False
) -> None:
    """Tag every file of one partition (or of all partitions); only the tagged partitions' tag rows
    are replaced, so tagging again changes nothing."""
    tags = tag_rows(stored_files(spark, store, value), db_name, table_name, pii)
    (
        tags.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_sent")
        .parquet(tags_root)
    )


TAGS_SCHEMA = "object_path string, tag_key string, tag_value string, date_sent string"


def read_tags(spark: SparkSession, tags_root: str) -> DataFrame:
    """The tag rows written by :func:`write_partition_tags`, with the partition value kept as text."""
    return spark.read.schema(TAGS_SCHEMA).parquet(tags_root).select("object_path", "date_sent", "tag_key", "tag_value")
