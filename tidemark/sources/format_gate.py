"""The format gate: whether a delivered archive may be loaded, and if not, why.

An archive must be a readable ZIP with safe member names and at least one CSV member. In every CSV
member the header must equal the feed's declared columns, every row must have as many fields, and
every value that isn't empty must be of its declared type. Spark's CSV reader does the parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.csv_scan import parse_deliveries
from tidemark.workspace import written

#: Reasons for a rejection; the first that applies is given.
REASONS = ("not_zip", "unsafe_member", "no_csv", "bad_header", "bad_row", "bad_value")


def is_bad(value: Column, kind: Column) -> Column:
    """Whether a text isn't of its declared type. Whole numbers have 32 bits; dates are YYYY-MM-DD."""
    number = value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("int").isNotNull()
    date = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    return (value != "") & F.when(kind == "int", ~number).when(kind == "date", ~date).otherwise(F.lit(False))


def member_verdicts(found: DataFrame, records: DataFrame) -> DataFrame:
    """``member_key``, its ``reason`` for a rejection or NULL, and its number of ``records`` without the header."""
    members = found.select(F.explode("members").alias("member_key"), "declared")
    plain = lambda names: F.transform(names, lambda n: F.lower(F.trim(F.coalesce(n, F.lit("")))))
    kinds = F.col("declared")["declared_type"]
    header = F.col("row") == 0
    broken = F.col("broken").isNotNull() | F.col("damaged")
    named = plain(F.col("fields")) == plain(F.col("declared")["declared_name"])
    bad = F.exists(F.zip_with("fields", kinds, is_bad), lambda b: F.coalesce(b, F.lit(False)))
    judged = records.join(members, "member_key").select(
        "member_key",
        (header & (~named | F.col("broken").isNotNull())).alias("bad_header"),
        broken.alias("bad_row"),
        (~header & bad).alias("bad_value"),
    )
    found = judged.groupBy("member_key").agg(*(F.bool_or(c).alias(c) for c in judged.columns[1:]), (F.count("*") - 1).alias("records"))
    reason = F.when(F.col("bad_header"), "bad_header").when(F.col("bad_row"), "bad_row").when(F.col("bad_value"), "bad_value")
    return found.select("member_key", reason.alias("reason"), "records")


def checked_deliveries(archives: DataFrame, feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The gate's verdicts, one per archive and feed, and the rows of all accepted archives.

    Verdicts: ``archive_path``, ``feed_name``, ``size_bytes``, ``accepted``, ``reason`` and ``data_rows``, the number of
    rows if it is accepted. Rows: ``archive_path``, ``feed_name``, ``member_key``, ``row_number`` (from 1 in a
    member) and ``fields``, as text. Archive paths must differ. An archive with a column ``feed_name`` is judged
    for that feed alone; otherwise one that no feed's prefix holds has no feed and is rejected. A bad archive,
    whatever it holds, changes nothing for the others.
    """
    found, records = parse_deliveries(archives, feeds)
    named = found.select("archive_path", "feed_name", "size_bytes", "reason", F.explode_outer("members").alias("member_key"))
    named = named.join(member_verdicts(found, records).withColumnRenamed("reason", "member_reason"), "member_key", "left")
    order = F.array(*map(F.lit, REASONS))
    worst = F.min(F.array_position(order, F.coalesce("reason", "member_reason")))
    verdicts = named.groupBy("archive_path", "feed_name").agg(
        F.first("size_bytes").alias("size_bytes"), worst.alias("worst"), F.sum("records").alias("data_rows"), F.collect_list("member_key").alias("members")
    )
    accepted = F.col("worst").isNull()
    reason = F.get(order, (F.col("worst") - 1).cast("int"))
    verdicts = written(verdicts.select("archive_path", "feed_name", "size_bytes", accepted.alias("accepted"), reason.alias("reason"), F.when(accepted, F.col("data_rows")).alias("data_rows"), "members"), "verdicts")
    kept = verdicts.where("accepted").select("archive_path", "feed_name", F.explode("members").alias("member_key"))
    rows = records.where("row > 0").join(kept, "member_key")
    return verdicts.drop("members"), rows.select("archive_path", "feed_name", "member_key", F.col("row").alias("row_number"), "fields")


def format_gate(archives: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accept or reject every delivered archive against its feed's declared columns and types."""
    return checked_deliveries(archives, feeds)[0].select("archive_path", "feed_name", "accepted", "reason")
