"""Wide rows as one text each, so that grouping them takes little memory and few bytes.

A register row has 55 columns, half of them empty. As a text it takes about half the memory, and code that treats one
column runs much faster than code for 55. The text is a JSON array: NULL differs from '', and every
value comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW = "_row"


def packed(columns: list[str]) -> Column:
    """All ``columns`` of a row as one text. Equal rows have equal texts, and NULL equals NULL."""
    return F.to_json(F.array(*(F.col(f"`{c}`").cast("string") for c in columns))).alias(ROW)


def values_of(row: str) -> Column:
    """The values in a packed row, as an array of texts."""
    return F.from_json(row, "array<string>")


def unpacked(rows: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """The columns that were packed, in front of the others of ``rows``."""
    others = [c for c in rows.columns if c != ROW]
    values = rows.select(*others, F.explode(F.array(values_of(ROW))).alias("_values"))  # parsed once, not for each column
    return values.select(*(F.col("_values")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(fields)), *others)


def grouped(rows: DataFrame, by: list[str], *aggregates: Column) -> DataFrame:
    """Packed rows grouped by ``by`` and the row itself.

    The rows are dealt out by ``by``, or by the row if that is empty, before any are grouped. Snapshots repeat each other's rows,
    not their own, so a task that reads part of one would hold all of its rows in memory and join none.
    """
    return rows.repartition(*(by or [ROW])).groupBy(*by, ROW).agg(*aggregates)
