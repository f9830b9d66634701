"""How many different companies were on the register in any period, from one small summary for each snapshot.

A summary is a sketch of the snapshot's company numbers, 64 KB whatever the snapshot's size. Summaries can be
merged, so a period is answered without reading a row of data, and a new snapshot only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.delta import DATE
from tidemark.operators.register import KEY
from tidemark.workspace import append_rows, read_log

#: The sketches have two to this many registers: a standard error of 0.4 %.
SKETCH_SIZE = 16


def add_summaries(snapshots: DataFrame, summaries: str, key: str = KEY) -> None:
    """Add a summary of each snapshot in ``snapshots`` (rows with ``date_sent``) to the folder ``summaries``.

    A date that has one already gets a new one, which replaces it (a redelivery).
    """
    sketches = snapshots.groupBy(DATE).agg(F.hll_sketch_agg(key, SKETCH_SIZE).alias("sketch"))
    append_rows(sketches.withColumn("added_at", F.current_timestamp()), summaries)


def companies_in_period(spark: SparkSession, summaries: str) -> DataFrame:
    """``from_date``, ``to_date`` and ``companies_approx`` for every pair of snapshot dates, both included."""
    current = read_log(spark, summaries).groupBy(DATE).agg(F.max_by("sketch", "added_at").alias("sketch"))
    upto = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each snapshot
    periods = current.withColumn("_dates", F.collect_list(DATE).over(upto)).select(F.explode("_dates").alias("from_date"), F.col(DATE).alias("to_date"), "sketch")
    growing = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("sketch").over(growing)
    return periods.select("from_date", "to_date", F.hll_sketch_estimate(merged).cast("double").alias("companies_approx"))
