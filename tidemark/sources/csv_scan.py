"""Reading delivered CSV with Spark's own CSV parser.

One task opens an archive, reads every member once and cuts the CSV members into records, at line ends that
no open quote holds. The records are stored as rows, so any number of tasks can take the records of one
large member. Spark then parses each record with all columns as text, which keeps bad rows and values for the
format gate to judge. Nothing that a delivery holds can fail the parser: a record that it could not take
is marked as damaged instead.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.archives import FAILURES, archive_columns, archives_with_feed, is_csv, is_unsafe, member_key, opened
from tidemark.sources.feeds import Feed, declared_columns, normalize_name
from tidemark.workspace import scratch_path

# Spark CSV options of the delivery dialect: doubled quotes, quoted newlines, space outside quotes trimmed.
DELIVERY_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}
# The header is checked against the schema by position, ignoring case, and any bad row fails.
STRICT_CSV_OPTIONS = {**DELIVERY_CSV_OPTIONS, "header": "true", "enforceSchema": "false", "mode": "FAILFAST"}

#: Fields that Spark's parser takes in one record, and bytes of the longest record that is kept.
MOST_FIELDS, LONGEST_RECORD = 20_000, 64 << 20
_BATCH_ROWS, _BATCH_BYTES = 10_000, 8 << 20
#: Row groups of the stored records, the smallest parts that tasks can share a member by.
_ROW_GROUP_BYTES = 32 << 20

# A quote opens a value only at its start, after blanks. These match whole fields up to the end of a line.
_QUOTED = r'(?:[^"]++|"")*+"[^,]*+'
_FIELD = rf'[\x00-\x20]*+(?:"{_QUOTED}|[^",\x00-\x20][^,]*+|)(?:,|\Z)'
_FIELDS, _REST_OF_QUOTED, _ONE_FIELD = re.compile(f"(?:{_FIELD})*+"), re.compile(rf"{_QUOTED}(?:,|\Z)"), re.compile(_FIELD)

_STAGED = pa.schema(
    [
        ("archive_path", pa.string()), ("feed_name", pa.string()), ("size_bytes", pa.int64()), ("reason", pa.string()), ("members", pa.list_(pa.string())),
        ("width", pa.int32()), ("member_key", pa.string()), ("row", pa.int64()), ("record", pa.string()), ("damaged", pa.bool_()),
    ]
)
_STAGED_COLUMNS = "archive_path string, feed_name string, size_bytes long, reason string, members array<string>, width int, member_key string, row long, record string, damaged boolean"


def leaves_quote_open(line: str, inside: bool) -> bool:
    """Whether a quoted value goes on after this line; ``inside`` says that one went on before it."""
    start = 0
    if inside:
        rest = _REST_OF_QUOTED.match(line)
        if not rest:
            return True
        start = rest.end()
    return '"' in line and _FIELDS.match(line, start).end() < len(line)


def csv_records(member: IO[bytes]) -> Iterator[tuple[str, bool]]:
    """The records of a CSV file, and whether each is damaged: not UTF-8, too long or wide, or with a quote left open.

    A damaged record's text may be missing. Empty lines are skipped, and a file without a record gives an empty one.
    """
    held: list[str] = []
    size, damaged, none, returns = 0, False, True, False
    number = 0
    while line := member.readline(LONGEST_RECORD):
        try:
            text = line.decode("utf-8" if number else "utf-8-sig")
        except UnicodeDecodeError:
            damaged, text = True, line.decode("utf-8", "replace")
        returns = returns if number else line.endswith(b"\r\n")
        number += 1
        text = text.removesuffix("\n")
        text = text.removesuffix("\r") if returns else text
        size += len(line)
        inside = leaves_quote_open(text, bool(held))
        if size >= LONGEST_RECORD:
            held, damaged, text = [""] if inside else [], True, ""
        elif inside:
            held.append(text)
        else:
            text = "\n".join([*held, text])
            held = []
        if inside:
            continue
        if text.strip("\r") or damaged:
            if text.count(",") >= MOST_FIELDS and sum(1 for _ in _ONE_FIELD.finditer(text)) >= MOST_FIELDS:
                damaged, text = True, ""
            yield text, damaged
            none = False
        size, damaged = 0, False
    if held:
        yield "", True
    elif none:
        yield "", False


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of all archives, and after those of each archive a row about it."""
    rows: list[tuple] = []

    def filled() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _STAGED, strict=True)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_STAGED)

    for batch in batches:
        feeds, widths = batch.column("feed_name").to_pylist(), batch.column("width").to_pylist()
        for at, path, size, zf in opened(batch, tested=False):
            infos = zf.infolist() if zf else []
            csv = {member_key(f"{path}\0{feeds[at]}", str(n)): i for n, i in enumerate(infos) if not i.is_dir() and is_csv(i.filename)}
            reason = _first_reason(infos, bool(csv), widths[at])
            held = 0
            try:
                for key, info in {} if reason else csv.items():
                    with zf.open(info) as member:
                        for row, (record, damaged) in enumerate(csv_records(member)):
                            rows.append((None, None, None, None, None, widths[at], key, row, record, damaged))
                            held += len(record)
                            if len(rows) >= _BATCH_ROWS or held >= _BATCH_BYTES:
                                yield filled()
                                held = 0
                for info in infos:  # reading a member to its end also checks it
                    if reason or info not in csv.values():
                        with zf.open(info) as member:
                            while member.read(1 << 20):
                                pass
            except FAILURES:
                reason = "not_zip"
            rows.append((path, feeds[at], size, reason, None if reason else list(csv), None, None, None, None, None))
    if rows:
        yield filled()


def _first_reason(infos: list[zipfile.ZipInfo], has_csv: bool, width: int | None) -> str | None:
    """Why an archive is rejected before its text is read."""
    if not infos:
        return "not_zip"
    if any(is_unsafe(i.filename) for i in infos):
        return "unsafe_member"
    return None if has_csv and width else "bad_header" if has_csv else "no_csv"


def parsed_record(record: Column, width: Column, widths: list[int]) -> Column:
    """A record's ``fields`` as text, as many as ``width``, and ``broken``, the record itself if it has another number."""
    options = {**DELIVERY_CSV_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"}

    def parse(n: int) -> Column:
        names = [f"c{i}" for i in range(n)]
        row = F.from_csv(record, ", ".join(f"{name} string" for name in [*names, "broken"]), options)
        # In a lambda's argument the record is parsed once, not once for each field.
        return F.transform(F.array(row), lambda r: F.struct(F.array(*(r[name] for name in names)).alias("fields"), r["broken"].alias("broken")))[0]

    found = F.lit(None).cast("struct<fields:array<string>,broken:string>")
    for n in widths:
        found = F.when(width == n, parse(n)).otherwise(found)
    return found


def parse_deliveries(archives: DataFrame, feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unpack the CSV members of all archives and parse them, each as wide as its feed declares.

    Archives that come with a ``feed_name`` are read for that feed, others for every feed whose prefix holds them.
    The first result has a row per archive (whose paths must differ) and feed: ``archive_path``,
    ``feed_name``, ``size_bytes``, ``declared`` columns, and ``reason`` if it is rejected before its text is
    read, else the keys of its ``members``. The second has their records: ``member_key``, ``row`` (0 for the
    header), ``fields``, ``broken`` where the number of fields is another, and ``damaged``.
    """
    spark = archives.sparkSession
    feeds = feeds.select("feed_name", "source_prefix", declared_columns("cols").alias("declared"))
    sized = feeds.withColumn("width", F.size("declared"))
    sized = archives.join(sized, "feed_name", "left") if "feed_name" in archives.columns else archives_with_feed(archives, sized, "width")
    sized = archive_columns(sized, "feed_name", F.when(F.col("width") > 0, F.col("width")).alias("width"))
    path = scratch_path(spark, "deliveries")
    sized.mapInArrow(_unpack, _STAGED_COLUMNS).write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    staged = spark.read.parquet(path)
    found = staged.where("member_key IS NULL").select("archive_path", "feed_name", "size_bytes", "reason", "members")
    found = found.join(feeds.select("feed_name", "declared"), "feed_name", "left")
    widths = [r[0] for r in feeds.select(F.size("declared").alias("n")).where("n > 0").distinct().orderBy("n").collect()]
    records = staged.where("member_key IS NOT NULL").select("member_key", "row", "damaged", parsed_record(F.col("record"), F.col("width"), widths).alias("parsed"))
    return found, records.select("member_key", "row", "parsed.fields", "parsed.broken", "damaged")


def typed_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """The ``fields`` of accepted records as the feed's columns, with stored names and declared types."""
    kinds = [f.dataType for f in feed.declared_schema]
    columns = [F.col("fields")[i].cast(kind).alias(name) for i, (name, kind) in enumerate(zip(feed.stored_columns, kinds))]
    return records.select(*(c for c in records.columns if c != "fields"), *columns)


def csv_strict_scan(
    spark: SparkSession, paths: list[str], schema: T.StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV files against a declared schema (never inferred) under the delivery dialect.

    A file read with quoted newlines allowed is parsed by a single task. A feed whose values never
    hold a newline can pass ``multiline=False``, and then each large file is split across tasks.
    """
    options = dict(STRICT_CSV_OPTIONS, multiLine=str(multiline).lower())
    return spark.read.schema(schema).options(**options).csv(paths)


def force_parse(df: DataFrame) -> None:
    """Parse every column of every row now, so a malformed file fails before any write."""
    df.write.format("noop").mode("overwrite").save()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns as stored: spaces removed and '.' turned into '_'. Collisions are an error."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide once normalized: {names}")
    return df.toDF(*names)
