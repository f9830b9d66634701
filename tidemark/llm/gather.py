"""Small results of many tasks brought together, and rows numbered in a global order, without one task for all rows."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import written

#: Tasks that merge the arrays; the driver gets one array of each.
_MERGERS = 16


def merged_arrays(arrays: DataFrame, kind: type, merge: Callable = np.add) -> np.ndarray | None:
    """The element-wise sum (or other ``merge``) of the binary column ``values``, arrays of one length; None without rows.

    Arrays are merged as they stream in, so no task or driver ever holds more than a few of them.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                part = np.frombuffer(value.as_py(), kind)
                total = part if total is None else merge(total, part)
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()])], names=["values"])

    folded = arrays.select("values").repartition(_MERGERS).mapInArrow(fold, "values binary").collect()
    parts = [np.frombuffer(r["values"], kind) for r in folded]
    return functools.reduce(merge, parts) if parts else None


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with each row's number in the given order, from 1, as the long column ``name``.

    Ranges of rows are sorted by a task each; the sizes of the ranges before it complete a row's number.
    """
    place = F.monotonically_increasing_id()  # the task's number from bit 33 on, the row's place in it below
    rows = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "ranked")
    rows = rows.withColumn("_range", F.shiftright("_place", 33))
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_size"))  # one row for each task of the sort
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("_range", before.alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(sizes, "_range").withColumn(name, number).drop("_range", "_place", "_before")
