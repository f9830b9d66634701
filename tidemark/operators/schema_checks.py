"""Checks of each feed's declared columns, run before any load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.feeds import DECLARED_TYPES, declared_columns, normalized_name_col


def normalize_columns(feeds: DataFrame) -> DataFrame:
    """One row per feed and declared column: its normalized name and whether it collides."""
    cols = feeds.select("feed_name", F.explode(declared_columns(F.col("cols"))).alias("c")).select(
        "feed_name", "c.position", "c.declared_name", "c.declared_type"
    )
    cols = cols.withColumn("normalized_name", normalized_name_col(F.col("declared_name")))
    same = Window.partitionBy("feed_name", "normalized_name")
    return cols.select(
        "feed_name",
        F.col("position").cast("int").alias("position"),
        "declared_name",
        "declared_type",
        "normalized_name",
        (F.count("*").over(same) > 1).alias("collides"),
    )


def declared_schema_check(feeds: DataFrame) -> DataFrame:
    """Per feed: column count, validity and the first problem of bad_json, bad_type,
    name_collision and partition_clash."""
    parsed = feeds.select("feed_name", "partitioning_column", declared_columns(F.col("cols")).alias("c"))
    names = F.transform("c", lambda x: normalized_name_col(x["declared_name"]))
    known = F.array(*[F.lit(t) for t in DECLARED_TYPES])
    bad_type = F.exists("c", lambda x: ~F.array_contains(known, x["declared_type"]))
    collision = F.size(F.array_distinct(names)) < F.size(names)
    clash = F.array_contains(names, F.col("partitioning_column"))
    problem = (
        F.when(F.col("c").isNull(), F.lit("bad_json"))
        .when(bad_type, F.lit("bad_type"))
        .when(collision, F.lit("name_collision"))
        .when(clash, F.lit("partition_clash"))
    )
    return parsed.select(
        "feed_name",
        F.size("c").cast("int").alias("columns"),
        problem.isNull().alias("valid"),
        problem.alias("problem"),
    ).select("feed_name", F.when(F.col("problem") == "bad_json", None).otherwise(F.col("columns")).alias("columns"), "valid", "problem")
