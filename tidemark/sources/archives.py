"""Delivered ZIP archives and what they hold.

Archives arrive as rows ``(archive_path, content)`` from a table of blobs, or as ``archive_path``
alone, and are then read where they lie, piece by piece and at any size. Each archive is opened
inside a Spark task (``mapInArrow``), so archives are inspected in parallel and no archive passes
through the driver. A ZIP cannot be split, so one archive is one unit of work. Member names are
reported as stored and are never used as output paths.
"""

from __future__ import annotations

import csv
import hashlib
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.feeds import parse_declared_columns_text
from tidemark.sources.listing import objects_under

MEMBER_SCHEMA = (
    "archive_path string, packed_bytes bigint, readable boolean, member string, is_dir boolean, size_bytes bigint"
)
_MEMBER_ARROW = pa.schema(
    [
        ("archive_path", pa.string()),
        ("packed_bytes", pa.int64()),
        ("readable", pa.bool_()),
        ("member", pa.string()),
        ("is_dir", pa.bool_()),
        ("size_bytes", pa.int64()),
    ]
)
# An encrypted member raises RuntimeError.
FAILURES = (RuntimeError, zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, zlib.error, OSError, ValueError)


def open_zip(source: bytes | io.IOBase | pa.NativeFile | None, tested: bool = True) -> zipfile.ZipFile | None:
    """The archive, if it is a complete ZIP whose every member decompresses with a correct CRC.

    Without ``tested`` only its directory is read; a caller that reads all members finds damage itself.
    """
    if not source:
        return None
    try:
        zf = zipfile.ZipFile(io.BytesIO(source) if isinstance(source, bytes) else source)
        if tested and zf.testzip() is not None:
            return None
        return zf
    except FAILURES:
        return None


def archive_columns(archives: DataFrame, *others: str) -> DataFrame:
    """The columns that :func:`opened` needs, and ``others``."""
    return archives.select("archive_path", *(c for c in ("content",) if c in archives.columns), *others)


def opened(batch: pa.RecordBatch, tested: bool = True) -> Iterator[tuple[int, str, int | None, zipfile.ZipFile | None]]:
    """Row number, path, size and open ZIP (None if unreadable) of each archive in a batch.

    Without a column ``content`` an archive is read from the file system that its path names.
    """
    for row, path in enumerate(batch.column("archive_path").to_pylist()):
        if "content" in batch.schema.names:
            content = batch.column("content")[row].as_py()
            yield row, path, None if content is None else len(content), open_zip(content, tested)
        else:
            system, at = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
            with system.open_input_file(at) as file:
                yield row, path, file.size(), open_zip(file, tested)


def is_unsafe(name: str) -> bool:
    """A member name that could escape the folder it is unpacked into."""
    return ".." in name or name.startswith("/")


def is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _member_rows(batches):
    for batch in batches:
        out = {k: [] for k in ("archive_path", "packed_bytes", "readable", "member", "is_dir", "size_bytes")}

        def add(path, packed, readable, member=None, is_dir=None, size=None):
            for k, v in zip(out, (path, packed, readable, member, is_dir, size)):
                out[k].append(v)

        for _, path, packed, zf in opened(batch):
            if zf is None:
                add(path, packed, False)
                continue
            infos = zf.infolist()
            if not infos:
                add(path, packed, True)
            for info in infos:
                add(path, packed, True, info.filename, info.is_dir(), info.file_size)
        yield pa.RecordBatch.from_pydict(out, schema=_MEMBER_ARROW)


def zip_members(archives: DataFrame) -> DataFrame:
    """One row per archive entry (folders flagged), or one row per unreadable or empty archive."""
    return archive_columns(archives).mapInArrow(_member_rows, MEMBER_SCHEMA)


def member_key(archive_path: str, member: str) -> str:
    """Staging name of one member: a hash, so names with '..' or '/' stay harmless."""
    return hashlib.sha256(f"{archive_path}\0{member}".encode()).hexdigest()[:24]


# Unpacked bytes per staged row; a member is stored as a sequence of such chunks.
STAGE_CHUNK_BYTES = 8 << 20
_CHUNK_ARROW = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member", pa.string()),
        ("member_key", pa.string()),
        ("position", pa.int32()),
        ("seq", pa.int64()),
        ("chunk", pa.binary()),
    ]
)


def _member_chunks(batches):
    for batch in batches:
        for _, path, _, zf in opened(batch):
            if zf is None:
                continue
            for position, info in enumerate(zf.infolist()):
                if info.is_dir():
                    continue
                key = member_key(path, info.filename)
                with zf.open(info) as member:
                    seq = 0
                    while True:
                        block = member.read(STAGE_CHUNK_BYTES)
                        if block or seq == 0:
                            yield pa.RecordBatch.from_pydict(
                                {"archive_path": [path], "member": [info.filename], "member_key": [key],
                                 "position": [position], "seq": [seq], "chunk": [block]},
                                schema=_CHUNK_ARROW,
                            )
                        if not block:
                            break
                        seq += 1


def stage_member_bytes(archives: DataFrame, staging_root: str) -> DataFrame:
    """Unpack every file member of every readable archive into a staging table under ``staging_root``.

    Members are streamed in chunks inside the task that opened their archive and written by Spark
    as rows ``(archive_path, member, member_key, position, seq, chunk)``. The member name is kept as data and
    never becomes a path, and a member is never replaced by another of the same name. Returns the
    staged table.
    """
    chunks = archive_columns(archives).mapInArrow(
        _member_chunks, "archive_path string, member string, member_key string, position int, seq bigint, chunk binary"
    )
    chunks.write.mode("errorifexists").parquet(staging_root)
    return archives.sparkSession.read.parquet(staging_root)


def staged_sizes(staged: DataFrame) -> DataFrame:
    """Unpacked size of every staged member; members of one name stay apart by their position."""
    sizes = staged.groupBy("archive_path", "member", "position").agg(F.sum(F.length("chunk")).cast("bigint").alias("size_bytes"))
    return sizes.drop("position")


def zip_extract(archives: DataFrame) -> DataFrame:
    """Every file member of every readable archive with its unpacked size; none replaces another."""
    m = zip_members(archives)
    return m.where(F.col("readable") & F.col("member").isNotNull() & ~F.col("is_dir")).select(
        "archive_path", "member", "size_bytes"
    )


def archive_inventory(archives: DataFrame) -> DataFrame:
    """Per archive: packed size, readability, members, CSV members, unsafe names, unpacked bytes."""
    m = zip_members(archives)
    file_member = F.col("member").isNotNull() & ~F.coalesce(F.col("is_dir"), F.lit(False))
    per = m.groupBy("archive_path").agg(
        F.max("packed_bytes").alias("packed_bytes"),
        F.bool_and("readable").alias("readable"),
        F.count_if(file_member).alias("members"),
        F.count_if(file_member & F.lower("member").endswith(".csv")).alias("csv_members"),
        F.count_if(file_member & (F.col("member").contains("..") | F.col("member").startswith("/"))).alias(
            "unsafe_members"
        ),
        F.sum(F.when(file_member, F.col("size_bytes")).otherwise(F.lit(0))).alias("unpacked_bytes"),
    )

    def when_readable(c):
        return F.when(F.col("readable"), F.col(c).cast("bigint")).alias(c)

    return per.select(
        "archive_path",
        F.col("packed_bytes").cast("bigint").alias("packed_bytes"),
        "readable",
        *[when_readable(c) for c in ("members", "csv_members", "unsafe_members", "unpacked_bytes")],
    )


def archives_with_feed(archives: DataFrame, feeds: DataFrame, settings: str = "cols") -> DataFrame:
    """Archives with the feed whose landing prefix holds them and its ``settings``, NULL if none does.

    Paths are matched on their own, so the contents are not copied for each folder of a path.
    """
    paths = archives.select(F.col("archive_path").alias("object_path")).distinct()
    matched = objects_under(paths, feeds, "source_prefix", ["feed_name", settings])
    return archives.join(matched.withColumnRenamed("object_path", "archive_path"), "archive_path", "left")


DRIFT_SCHEMA = (
    "archive_path string, member string, header_columns int, missing int, extra int, reordered boolean, matches boolean"
)
_DRIFT_ARROW = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member", pa.string()),
        ("header_columns", pa.int32()),
        ("missing", pa.int32()),
        ("extra", pa.int32()),
        ("reordered", pa.bool_()),
        ("matches", pa.bool_()),
    ]
)


def header_drift_of(header: list[str], declared: list[str]) -> tuple[int, int, int, bool, bool]:
    """Counts of missing and extra names (case-insensitive) and whether only the order differs."""
    h = [n.lower() for n in header]
    d = [n.lower() for n in declared]
    missing = sum(1 for n in d if n not in set(h))
    extra = sum(1 for n in h if n not in set(d))
    reordered = set(h) == set(d) and h != d
    return len(h), missing, extra, reordered, missing == 0 and extra == 0 and not reordered


def _drift_rows(batches):
    for batch in batches:
        out = {k: [] for k in ("archive_path", "member", "header_columns", "missing", "extra", "reordered", "matches")}
        for row, path, _, zf in opened(batch):
            parsed = parse_declared_columns_text(batch.column("cols")[row].as_py())
            if zf is None:
                continue
            declared = [n for _, n, _ in parsed or ()]
            for info in zf.infolist():
                if info.is_dir() or not is_csv(info.filename):
                    continue
                try:
                    with zf.open(info) as member:
                        line = member.readline().decode("utf-8-sig")
                    header = [name.strip() for name in next(csv.reader([line], skipinitialspace=True), [])]
                except (ValueError, csv.Error):
                    header = []
                values = (path, info.filename, *header_drift_of(header, declared))
                for k, v in zip(out, values):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=_DRIFT_ARROW)


def header_drift(archives: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per readable CSV member: header size, missing, extra and reordered names against the feed.

    An archive of no feed, or of one without a readable column list, counts as having no declared names.
    """
    return archive_columns(archives_with_feed(archives, feeds), "cols").mapInArrow(
        _drift_rows, DRIFT_SCHEMA
    )


def format_events(rejected: DataFrame, event_type: str | Column, source: str = "filechecks") -> DataFrame:
    """One operational event per rejected archive, shaped like the event table's rows."""
    now = F.current_timestamp()
    return rejected.select(
        F.expr("uuid()").alias("id"),
        now.alias("time"),
        (F.lit(event_type) if isinstance(event_type, str) else event_type).alias("detail_type"),
        F.lit(source).alias("source"),
        F.lit(None).cast("string").alias("region"),
        F.array().cast("array<string>").alias("resources"),
        F.lit('{"file":"checks"}').alias("detail"),
        now.alias("received_at"),
    )
