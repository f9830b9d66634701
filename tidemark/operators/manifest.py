"""Operators over a feed's landing and published objects: names, dates, sizes and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import (
    bytes_to_gib,
    is_calendar_date,
    last_segment,
    loosely_kept,
    snapshot_date_text,
    snapshot_file_name,
    strict_archive_date,
)
from tidemark.sources.listing import objects_under


def file_manifest(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every object under each feed's landing prefix, unfiltered, with its last path segment."""
    objs = objects_under(listing, feeds, "source_prefix", ["feed_name"])
    return objs.select(
        "feed_name",
        "object_path",
        last_segment("object_path").alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def landing_objects(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landing objects with the feed settings that name checks need."""
    return objects_under(
        listing, feeds, "source_prefix", ["feed_name", "filename", "Correlation_Id", "DataProduct"]
    )


def snapshot_file_names(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Archive name cut from each landing object path by the permissive pattern (NULL if none)."""
    objs = landing_objects(listing, feeds)
    return objs.select("feed_name", "object_path", snapshot_file_name("object_path", F.col("filename")).alias("file_name"))


def filter_feed_files(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landing objects the permissive pattern keeps, cut down to their archive names."""
    objs = landing_objects(listing, feeds)
    name = snapshot_file_name("object_path", F.col("filename"))
    return objs.where(name.isNotNull()).select("feed_name", "object_path", name.alias("file_name"), "size_bytes")


def snapshot_dates(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Date text of each kept archive name and whether it is a real calendar date."""
    kept = filter_feed_files(listing, feeds)
    date_text = snapshot_date_text("file_name")
    return kept.select(
        "feed_name", "object_path", "file_name", date_text.alias("date_text"), is_calendar_date(date_text).alias("valid_date")
    )


def strictly_named(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landing objects whose last segment is exactly ``<prefix>-YYYY-MM-DD.zip`` with a real date."""
    objs = landing_objects(listing, feeds)
    name = last_segment("object_path")
    return objs.select("*", name.alias("file_name")).where(strict_archive_date(name, F.col("filename")).isNotNull())


def listing_anomalies(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landing objects where the permissive pattern or the strict name rule rejects the object."""
    objs = landing_objects(listing, feeds)
    ref = loosely_kept("object_path", F.col("filename"))
    strict = strict_archive_date(last_segment("object_path"), F.col("filename")).isNotNull()
    out = objs.select("feed_name", "object_path", ref.alias("ref_kept"), strict.alias("strict_kept"))
    return out.where(~F.col("ref_kept") | ~F.col("strict_kept"))


def object_sizes(listing: DataFrame) -> DataFrame:
    """Each object's size in bytes and in GiB (four places, ties to even)."""
    return listing.select("object_path", "size_bytes", bytes_to_gib("size_bytes").alias("size_gib"))


def dataset_size(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Bytes stored under each feed's published prefix, of any type; 0 when there are none."""
    objs = objects_under(listing, feeds, "destination_prefix", ["feed_name"])
    per = objs.groupBy("feed_name").agg(F.sum("size_bytes").alias("size_bytes"))
    out = feeds.select("feed_name").join(per, "feed_name", "left")
    size = F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint")
    return out.select("feed_name", size.alias("size_bytes"), bytes_to_gib(size).alias("size_gib"))


def published_files(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Objects inside a partition folder ``<destination>/<partition column>=<value>/`` of a feed."""
    objs = objects_under(
        listing,
        feeds,
        "destination_prefix",
        ["feed_name", "destination_prefix", "partitioning_column", "db_name", "table_name"],
    )
    folder = F.concat(F.col("destination_prefix"), F.lit("/"), F.col("partitioning_column"), F.lit("="))
    rest = F.substring(F.col("object_path"), F.length(folder) + 1, 1 << 30)
    inside = objs.where(F.col("object_path").startswith(folder))
    return inside.select("*", F.substring_index(rest, "/", 1).alias("date_sent"))


def partition_file_tags(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Tags pii=false, db and table for every data file of every published partition."""
    files = published_files(listing, feeds)
    tags = F.array(
        F.struct(F.lit("pii").alias("tag_key"), F.lit("false").alias("tag_value")),
        F.struct(F.lit("db").alias("tag_key"), F.col("db_name").alias("tag_value")),
        F.struct(F.lit("table").alias("tag_key"), F.col("table_name").alias("tag_value")),
    )
    return files.select("object_path", "date_sent", F.explode(tags).alias("t")).select(
        "object_path", "date_sent", "t.tag_key", "t.tag_value"
    )


def partition_inventory(listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Published data files, bytes and last modification per feed and date partition."""
    files = published_files(listing, feeds)
    return files.groupBy("feed_name", "date_sent").agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").cast("bigint").alias("size_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
