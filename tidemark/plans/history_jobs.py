"""Jobs over the stored register history: backfill, scans, partition overwrite and publishing.

Each job takes ``(spark, tables_dir)``, builds the register's history from ``register_rows`` in a
fresh folder under the session's shared root, and reads or changes it. Beside each job whose
result plain SQL can state sits that SQL (DuckDB dialect, tables registered as views).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import delta, history, publish
from tidemark.plans.backfill import backfill
from tidemark.plans.register_jobs import DELTA_STATS_SQL, _KEPT_SQL
from tidemark.plans.stores import FeedStores, aligned, feed_stores
from tidemark.sources.feeds import load_feed
from tidemark.workspace import read_table, scratch_path

REGISTER_FEED = "companies"
AS_OF_DATE = "2024-03-01"


def register_stores(spark: SparkSession, tables_dir: str, label: str) -> tuple[FeedStores, DataFrame]:
    """The register feed's output locations in a fresh folder, and its delivered rows."""
    feed = load_feed(read_table(spark, tables_dir, "feed_config"), REGISTER_FEED)
    rows = read_table(spark, tables_dir, "register_rows")
    return feed_stores(scratch_path(spark, label), feed), rows


def backfilled(spark: SparkSession, tables_dir: str, label: str) -> tuple[FeedStores, str]:
    """A fresh store holding the register's whole first-seen history, published and tagged."""
    stores, rows = register_stores(spark, tables_dir, label)
    table = backfill(spark, stores, rows)
    return stores, table


def stored(spark: SparkSession, tables_dir: str, label: str) -> FeedStores:
    """A fresh store holding the same history, with no table published over it."""
    stores, rows = register_stores(spark, tables_dir, label)
    rows = aligned(rows, stores.feed, keep=[delta.FILE])
    history.write_partitions(delta.first_seen_rows(rows), stores.history)
    return stores


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register's first-seen history built from an empty store, read back."""
    stores, _ = backfilled(spark, tables_dir, "backfill")
    return history.read_history(spark, stores.history)


_FIRST_SEEN_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
fd AS (SELECT min(date_sent) AS d FROM kept),
agg AS (
  SELECT * EXCLUDE (date_sent), min(date_sent) AS date_sent,
         count(*) FILTER (WHERE date_sent = (SELECT d FROM fd)) AS _n
  FROM snap GROUP BY ALL
),
stored AS (SELECT * EXCLUDE (_n, _r) FROM (SELECT *, unnest(range(greatest(_n, 1))) AS _r FROM agg))
"""
)

BACKFILL_HISTORY_SQL = _FIRST_SEEN_SQL + "SELECT * FROM stored"


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the backfilled history, without its partition column."""
    stores = stored(spark, tables_dir, "scan")
    return history.history_scan(spark, stores.history)


HISTORY_SCAN_SQL = _FIRST_SEEN_SQL + "SELECT * EXCLUDE (date_sent) FROM stored"


def history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfilled history as it stood after the load of 2024-03-01."""
    stores = stored(spark, tables_dir, "as-of")
    return history.history_as_of(spark, stores.history, AS_OF_DATE)


HISTORY_AS_OF_SQL = _FIRST_SEEN_SQL + f"SELECT * FROM stored WHERE date_sent <= '{AS_OF_DATE}'"


def partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the 2024 partitions of the backfilled history with stamped 2024 snapshots.

    Writing the 2024 files one by one in name order leaves, for each date, the last-named file of
    that date; the job writes exactly those rows in one dynamic-overwrite write, which replaces
    the 2024 partitions and leaves every earlier partition untouched.
    """
    stores = stored(spark, tables_dir, "overwrite")
    rows = aligned(read_table(spark, tables_dir, "register_rows"), stores.feed, keep=[delta.FILE])
    rows = rows.where(F.col(delta.FILE).contains("-2024-"))
    last = delta.delivery_files(rows).where("kept").select(delta.FILE)
    stamped = delta.stamp_by_file_name(rows.join(last, delta.FILE, "left_semi"))
    history.write_partitions(stamped, stores.history)
    return history.read_history(spark, stores.history)


PARTITION_OVERWRITE_SQL = (
    _FIRST_SEEN_SQL
    + """
SELECT * FROM stored WHERE date_sent < '2024'
UNION ALL
SELECT * EXCLUDE (date_sent), date_sent FROM snap WHERE date_sent >= '2024' AND date_sent < '2025'
"""
)


def publish_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfilled history read through its catalog table name."""
    _, table = backfilled(spark, tables_dir, "publish")
    return spark.table(table)


PUBLISH_TABLE_SQL = BACKFILL_HISTORY_SQL


def partition_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per date partition of the published register history."""
    _, table = backfilled(spark, tables_dir, "row-count")
    return publish.partition_row_count(spark.table(table))


PARTITION_ROW_COUNT_SQL = (
    _FIRST_SEEN_SQL + "SELECT date_sent, CAST(count(*) AS BIGINT) AS row_count FROM stored GROUP BY date_sent"
)


def table_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table against 56 columns and each date's expected new rows."""
    stores, table = backfilled(spark, tables_dir, "shape")
    rows = aligned(read_table(spark, tables_dir, "register_rows"), stores.feed, keep=[delta.FILE])
    kept = delta.delivery_files(rows).where("kept").select(delta.FILE)
    stats = delta.delta_stats(rows).join(kept, delta.FILE)
    expected = stats.select("date_sent", F.col("new_rows").alias("expected"))
    return publish.table_shape_check(spark.table(table), expected, len(stores.history.columns) + 1)


TABLE_SHAPE_CHECK_SQL = f"""
WITH stats AS ({DELTA_STATS_SQL}),
kept_stats AS (
  SELECT date_sent, new_rows FROM stats s
  WHERE source_file = (SELECT max(source_file) FROM stats t WHERE t.date_sent = s.date_sent)
),
hist AS ({BACKFILL_HISTORY_SQL}),
actual AS (SELECT date_sent, count(*) AS n FROM hist GROUP BY date_sent)
SELECT 'column_count' AS "check", date_sent, CAST(56 AS BIGINT) AS expected, CAST(56 AS BIGINT) AS actual, true AS passed
FROM kept_stats
UNION ALL
SELECT 'row_count', k.date_sent, CAST(k.new_rows AS BIGINT), CAST(coalesce(a.n, 0) AS BIGINT),
       k.new_rows = coalesce(a.n, 0)
FROM kept_stats k LEFT JOIN actual a USING (date_sent)
"""
