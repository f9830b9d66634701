"""A profile of every column of every delivered snapshot, against the delivery before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.bitsets import Bitset, last_number
from tidemark.operators.delta import FILE, data_columns, delivery_files


def snapshot_profile(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Per delivered file and column: rows, NULLs, empty texts, distinct values and their lengths, and values that are new.

    ``unseen_values`` counts the distinct values that the column holds nowhere in the file before, by name; it is
    NULL for the first file. NULL and empty texts are no values. A file that parses well but has shifted
    columns, a lost column or garbled text stands out by it.
    """
    columns, files = data_columns(rows, file_col), delivery_files(rows, file_col)
    held = Bitset(last_number(files, "file_rank"))
    # NULLs and empty texts are counted as the rows are read; only different values are shuffled.
    counts = rows.groupBy(file_col).agg(
        F.count("*").alias("row_count"),
        F.array(*(F.struct(F.lit(i).alias("column"), F.count_if(F.col(c).isNull()).alias("nulls"), F.count_if(F.col(c) == "").alias("empties")) for i, c in enumerate(columns))).alias("cells"),
    )
    counts = counts.select(file_col, "row_count", F.inline("cells"))
    cells = F.inline(F.array(*(F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns))))
    values = rows.join(files, file_col).select("file_rank", cells).where("value != ''").groupBy("column", "value").agg(*held.gathered("file_rank"))
    # Values in the same files count together: a few patterns for each column, whatever its number of values.
    length = F.length("value")
    patterns = values.groupBy("column", *held.columns).agg(F.count("*").alias("values"), F.min(length).alias("shortest"), F.max(length).alias("longest"))
    patterns = patterns.withColumn("_files", held.numbers()).select("column", "_files", "values", "shortest", "longest", F.explode("_files").alias("file_rank"))
    unseen = F.when(~F.array_contains("_files", F.col("file_rank") - 1), F.col("values")).otherwise(F.lit(0))
    found = patterns.groupBy("file_rank", "column").agg(
        F.sum("values").alias("distinct_values"), F.min("shortest").alias("min_length"), F.max("longest").alias("max_length"), F.sum(unseen).alias("unseen_values")
    )
    names = F.array(*map(F.lit, columns))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return counts.join(files.select(file_col, "file_rank"), file_col).join(found, ["file_rank", "column"], "left").select(
        file_col, F.get(names, F.col("column")).alias("column_name"), "row_count", "nulls", "empties", count(F.col("distinct_values")).alias("distinct_values"),
        "min_length", "max_length", F.when(F.col("file_rank") > 1, count(F.col("unseen_values"))).alias("unseen_values"),
    )
