"""The first-seen delta: which rows of a snapshot were never delivered before.

A row's identity is all of its columns; NULL equals NULL, case and spaces count, repeats collapse.
An updated entity adds a row and its old row stays; a deletion leaves no trace; a value that goes
A, B, A adds nothing on its return. Only the very first load keeps repeated rows.

Two ways to compute it:

- one load at a time (:func:`subtract_history`), the monthly job: the distinct rows of the
  new snapshot that the stored history lacks;
- all loads at once (:func:`first_seen_rows`), for backfills and reports: one aggregation over every
  delivered row, keyed by all columns, that keeps the earliest date of each distinct row. It shuffles
  the data once instead of once per delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import snapshot_date_text
from tidemark.operators.bitsets import Bitset, last_number
from tidemark.operators.packed_rows import ROW, grouped, packed, unpacked
from tidemark.operators.row_index import row_digest
from tidemark.workspace import written

FILE = "source_file"
DATE = "date_sent"


def data_columns(rows: DataFrame, file_col: str = FILE) -> list[str]:
    """Every column of a snapshot frame except the delivery-file column, in order."""
    return [c for c in rows.columns if c != file_col]


def stamp_partition(df: DataFrame, value: str | Column, column: str = DATE) -> DataFrame:
    """Add the delivery date as a text column: a constant, or a column expression per row."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, v.cast("string"))


def stamp_by_file_name(rows: DataFrame, file_col: str = FILE, column: str = DATE) -> DataFrame:
    """Stamp each row with the date in its delivery-file name and drop the file column."""
    cols = data_columns(rows, file_col)
    return rows.select(*cols, snapshot_date_text(file_col).alias(column))


def union_snapshots(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column position, keeping every row; column names come from the first frame.

    An empty list is an error, as is a frame with a different number of columns.
    """
    if not frames:
        raise ValueError("union_snapshots needs at least one frame")
    names = frames[0].columns
    for f in frames[1:]:
        if len(f.columns) != len(names):
            raise ValueError(f"frame has {len(f.columns)} columns, expected {len(names)}")
    return reduce(lambda a, b: a.union(b.toDF(*names)), frames[1:], frames[0])


def subtract_history(snapshot: DataFrame, history: DataFrame | None) -> DataFrame:
    """Distinct snapshot rows found nowhere in ``history``; all rows, repeats kept, if there is none.

    Columns are aligned by name, and the history must have the snapshot's names and types.

    The difference is one anti join on digests of all columns, in which NULL equals NULL. So the history, the
    larger side, is shuffled as digests only. Spark chooses the join from the measured sizes and splits
    partitions that are skewed.
    """
    if history is None:
        return snapshot
    cols = snapshot.columns
    missing = [c for c in cols if c not in history.columns]
    if missing:
        raise ValueError(f"history lacks columns {missing}")
    hist = history.select(*cols)
    for a, b in zip(snapshot.schema.fields, hist.schema.fields):
        if a.dataType != b.dataType:
            raise ValueError(f"column {a.name}: snapshot {a.dataType} vs history {b.dataType}")
    held = hist.select(row_digest(cols).alias("_digest"))
    return snapshot.withColumn("_digest", row_digest(cols)).join(held, "_digest", "left_anti").drop("_digest").distinct()


def snapshot_delta(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """For every delivered file, its distinct rows that no file with an earlier name holds.

    A row is new in exactly one file: the first, by name, of the files that hold it. So the whole
    delta is one aggregation keyed by all data columns, with partial aggregation before the shuffle.
    The aggregate keeps each file's rank (an integer) rather than its name, so Spark can use a hash
    aggregate instead of sorting every row on all of its columns; the ranks are mapped back to
    names through the small, broadcast table of delivered files.
    """
    cols = data_columns(rows, file_col)
    files = delivery_files(rows, file_col)
    ranked = rows.join(files.select(file_col, "file_rank"), file_col)
    firsts = ranked.groupBy(*cols).agg(F.min("file_rank").alias("file_rank"))
    return firsts.join(files.select(file_col, "file_rank"), "file_rank").select(file_col, *cols)


def delivery_files(rows: DataFrame, file_col: str = FILE, extension: str = "zip") -> DataFrame:
    """One row per delivered file: its name and rank in name order, its date and the date's rank,
    whether it is the last-named file of that date (``kept``: a redelivery supersedes the
    original), and whether its date is the first one.

    The manifest has one row per delivery. It is saved once in the shared folder, so later joins never
    rescan the delivered rows for the file list, and Spark broadcasts it where its size allows.
    """
    names = written(rows.select(file_col).distinct(), "deliveries")
    date = snapshot_date_text(file_col, extension)
    checked = F.when(date.isNull(), F.raise_error(F.lit("a delivered file name has no date"))).otherwise(date)
    files = names.withColumn(DATE, checked)
    everything = Window.partitionBy()
    files = files.select(
        file_col,
        DATE,
        (F.col(file_col) == F.max(file_col).over(Window.partitionBy(DATE))).alias("kept"),
        (F.col(DATE) == F.min(DATE).over(everything)).alias("first"),
        F.row_number().over(everything.orderBy(file_col)).alias("file_rank"),
        F.dense_rank().over(everything.orderBy(DATE)).alias("date_rank"),
    )
    return written(files, "deliveries")


def first_seen_rows(rows: DataFrame, file_col: str = FILE, extension: str = "zip") -> DataFrame:
    """The history a load of every file in name order would leave, computed in one pass.

    Only the last-named file of each date counts. The first date's partition is that date's file
    as delivered, repeats kept, since the first load subtracts nothing; it is read with a filter on
    the file name that reaches the scan. Every later date holds the distinct rows whose earliest
    date is that date, found by one aggregation keyed by all columns over the kept files.
    """
    cols = data_columns(rows, file_col)
    files = delivery_files(rows, file_col, extension).where("kept")
    first = files.where("first").select(file_col, DATE).first()
    if first is None:
        return rows.select(*cols, F.lit(None).cast("string").alias(DATE)).limit(0)
    first_part = rows.where(F.col(file_col) == first[0]).select(*cols, F.lit(first[1]).alias(DATE))
    kept = rows.join(files.select(file_col, "date_rank"), file_col).select(packed(cols), "date_rank")
    earliest = grouped(kept, [], F.min("date_rank").alias("date_rank"))
    later = earliest.where(F.col("date_rank") > 1).join(files.select("date_rank", DATE), "date_rank").drop("date_rank")
    return first_part.unionByName(unpacked(later, [rows.schema[c] for c in cols]))


def first_seen_by_feed(rows: DataFrame, feed_col: str, file_col: str = FILE) -> DataFrame:
    """What :func:`first_seen_rows` gives for each feed by itself, for all feeds in one pass.

    The feeds have the same columns, and ``feed_col`` says whose each row is.
    """
    cols = [c for c in data_columns(rows, file_col) if c != feed_col]
    date = snapshot_date_text(file_col)
    checked = F.when(date.isNull(), F.raise_error(F.lit("a delivered file name has no date"))).otherwise(date)
    files = rows.select(feed_col, file_col).distinct().withColumn(DATE, checked)
    files = files.select(
        feed_col,
        file_col,
        DATE,
        (F.col(file_col) == F.max(file_col).over(Window.partitionBy(feed_col, DATE))).alias("_kept"),
        (F.col(DATE) == F.min(DATE).over(Window.partitionBy(feed_col))).alias("_first"),
    )
    kept = rows.join(written(files.where("_kept").drop("_kept"), "deliveries"), [feed_col, file_col])
    earliest = kept.select(feed_col, packed(cols), DATE, "_first").repartition(feed_col, ROW).groupBy(feed_col, ROW)
    later = earliest.agg(F.min(DATE).alias(DATE), F.bool_or("_first").alias("_first")).where("NOT _first").drop("_first")
    return kept.where("_first").select(feed_col, *cols, DATE).unionByName(unpacked(later, [rows.schema[c] for c in cols]))


def delta_stats(rows: DataFrame, file_col: str = FILE, extension: str = "zip") -> DataFrame:
    """Per delivered file, in load order: stored rows before its date, its rows, and its new rows.

    ``new_rows`` follows the one-at-a-time load: the file is compared with the partitions of
    strictly earlier dates, which by then hold their final content, so a row is new in file F of
    date d when no kept file of an earlier date holds it. On the first date nothing is subtracted.

    Only counts are asked for, so rows are told apart by digests, and no task holds or shuffles whole rows.
    """
    digest = row_digest(data_columns(rows, file_col)).alias("_digest")
    files = delivery_files(rows, file_col, extension)
    held = Bitset(last_number(files, "file_rank"))
    earliest = F.min(F.when(F.col("kept"), F.col("date_rank"))).alias("_earliest")
    versions = rows.select(file_col, digest).join(files, file_col).groupBy("_digest").agg(*held.gathered("file_rank"), earliest)
    # Few patterns of files are left, however many rows there are.
    patterns = versions.groupBy(*held.columns, "_earliest").agg(F.count("*").alias("rows"))
    found = patterns.select(F.explode(held.numbers()).alias("file_rank"), "_earliest", "rows").join(files, "file_rank")
    is_new = F.col("_earliest").isNull() | (F.col("_earliest") >= F.col("date_rank"))
    per_file = found.groupBy("file_rank").agg(
        F.sum(F.when(is_new, F.col("rows")).otherwise(F.lit(0))).alias("_new"),
        F.sum(F.when(F.col("kept") & (F.col("_earliest") == F.col("date_rank")), F.col("rows")).otherwise(F.lit(0))).alias("_kept"),
    )
    sizes = rows.groupBy(file_col).agg(F.count("*").alias("snapshot_rows"))
    per_file = files.join(sizes, file_col).join(per_file, "file_rank").select(
        file_col,
        DATE,
        "snapshot_rows",
        F.when(F.col("first"), F.col("snapshot_rows")).otherwise(F.col("_new")).alias("new_rows"),
        F.when(F.col("first") & F.col("kept"), F.col("snapshot_rows")).otherwise(F.col("_kept")).alias("_stored"),
    )
    # One row per file from here on. The running total includes the file's own date, which is taken off.
    upto, own = F.sum("_stored").over(Window.orderBy(DATE)), F.sum("_stored").over(Window.partitionBy(DATE))
    out = per_file.withColumn("history_rows", upto - own)
    return out.select(
        file_col,
        DATE,
        F.col("history_rows").cast("bigint").alias("history_rows"),
        F.col("snapshot_rows").cast("bigint").alias("snapshot_rows"),
        F.col("new_rows").cast("bigint").alias("new_rows"),
        (F.col("new_rows") == 0).alias("empty_delta"),
        (F.col("snapshot_rows") < F.col("history_rows")).alias("smaller_than_history"),
    )
