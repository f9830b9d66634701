"""Object listings: what is stored where, and which feed each object belongs to.

A listing is a DataFrame ``(object_path, size_bytes, modified_at)``. It can come from a table kept
by the object store, or be read straight from a filesystem with :func:`list_objects`. Nothing here
collects a listing into Python: matching objects to feeds is a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidemark.functions.names import ancestors


def list_objects(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every file under ``root``, or under several roots, recursively: path, length and modification time.

    Only file metadata is read; the ``content`` column of the binary-file source is never selected,
    so no file body is loaded. That source omits zero-byte files, which a store of Parquet files
    doesn't have; use :func:`list_landing` where they matter.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        F.col("path").alias("object_path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def objects_under(listing: DataFrame, feeds: DataFrame, prefix_col: str, feed_cols: list[str]) -> DataFrame:
    """Pairs of (feed, object) where the object's path starts with ``<feed prefix>/``.

    Each path is exploded into its folder prefixes ('a/b/c' gives 'a' and 'a/b'), which turns the
    prefix test into an equality, so the match is an equi-join on the prefix. The feed table holds
    one row per configured feed, so Spark broadcasts it by its measured size.
    """
    keyed = listing.select("*", F.explode(ancestors("object_path")).alias("_prefix"))
    side = feeds.select(F.col(prefix_col).alias("_prefix"), *feed_cols)
    return keyed.join(side, "_prefix").drop("_prefix")


@dataclass
class _Folders(InputPartition):
    """What one task lists: whole folders, and files that were found while looking for folders."""

    folders: list[str] = field(default_factory=list)
    files: list[tuple] = field(default_factory=list)


class _FolderReader(DataSourceReader):
    LISTERS = 32

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _open(self) -> tuple[fs.FileSystem, str]:
        system, base = fs.FileSystem.from_uri(self.root.replace("s3a://", "s3://", 1))
        return system, base.rstrip("/")

    def _row(self, info: fs.FileInfo, base: str) -> tuple:
        return self.root + info.path[len(base) :], info.size, info.mtime or dt.datetime.fromtimestamp(0, dt.timezone.utc)

    def partitions(self) -> list[InputPartition]:
        system, base = self._open()
        parts, level = [_Folders() for _ in range(self.LISTERS)], [base]
        files: list[tuple] = []
        while level and len(level) < self.LISTERS:  # go down until there are folders for all tasks
            below = [i for folder in level for i in system.get_file_info(fs.FileSelector(folder))]
            files += [self._row(i, base) for i in below if i.type == fs.FileType.File]
            level = [i.path for i in below if i.type == fs.FileType.Directory]
        for n, part in enumerate(parts):
            part.folders, part.files = level[n :: self.LISTERS], files[n :: self.LISTERS]
        return parts

    def read(self, partition: _Folders) -> Iterator[tuple]:
        yield from partition.files
        system, base = self._open()
        for folder in partition.folders:
            for info in system.get_file_info(fs.FileSelector(folder, recursive=True)):
                if info.type == fs.FileType.File:
                    yield self._row(info, base)


class LandingFolder(DataSource):
    """``spark.read.format("landing_folder").load(root)``: every file under a folder, empty files included.

    Subfolders are listed by parallel tasks, which read no file. Paths begin with ``root`` as it was given.
    The file system must be one that ``pyarrow.fs`` opens, on the executors too.
    """

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return "object_path string, size_bytes bigint, modified_at timestamp"

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options["path"])


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """The listing of a landing folder, as :class:`LandingFolder` gives it."""
    spark.dataSource.register(LandingFolder)
    return spark.read.format("landing_folder").load(root)
