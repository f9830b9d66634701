"""Leases, so that of several runs started at once only one works on a feed.

A lease is a numbered file in a folder. The highest number is the current lease: given back if a file ``.done`` of
the same number stands beside it, and abandoned once it is older than a lease may last. The next run creates
the next number. A file can be created only once, so of several runs one gets it, also when a lease of
a run that died is taken over. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Lease:
    spark: SparkSession
    folder: str
    number: int

    def held(self) -> bool:
        """Whether no other run has taken over."""
        return max(_leases(self.spark, self.folder), default=0) == self.number


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _leases(spark: SparkSession, folder: str) -> dict[int, float]:
    """When each lease was taken, in seconds; 0 if it was given back."""
    at, system = _file_system(spark, folder)
    system.mkdirs(at)
    files = {f.getPath().getName(): f.getModificationTime() / 1000 for f in system.listStatus(at)}
    return {int(name): 0 if f"{name}.done" in files else taken for name, taken in files.items() if name.isdigit()}


def _create(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists. Of several callers at once one gets True."""
    at, system = _file_system(spark, path)
    if system.getUri().getScheme() == "file":  # Hadoop's local files lack exclusive creation
        try:
            os.close(os.open(urlparse(path).path, os.O_CREAT | os.O_EXCL))
            return True
        except FileExistsError:
            return False
    try:
        system.create(at, False).close()
        return True
    except Exception as error:
        if "AlreadyExists" in str(error) or system.exists(at):
            return False
        raise


@contextmanager
def leased(spark: SparkSession, folder: str, seconds: float) -> Iterator[Lease | None]:
    """The lease of ``folder`` while the block runs, or None if another run has it.

    After ``seconds`` others may take it over, so they must be more than the work ever takes.
    """
    taken = _leases(spark, folder)
    last = max(taken, default=0)
    if taken.get(last, 0) + seconds > time.time() or not _create(spark, f"{folder}/{last + 1:09d}"):
        yield None
        return
    try:
        yield Lease(spark, folder, last + 1)
    finally:
        _create(spark, f"{folder}/{last + 1:09d}.done")
