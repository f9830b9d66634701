"""Removal of lines that an earlier document has too, kept up to date while documents come and go.

The index holds a reference for every line and document: an exact table that only grows, with a row of -1
where a document is taken out. Beside it stand cuckoo filters, dealt into shards by line. They hold a line once if
one document has it and twice if several do, in four bytes each, and unlike Bloom filters can forget it again.
A lookup asks the filters first. The exact table is searched only for lines that they can't rule out: for new
documents those that may be in the index already, and for removal those that several documents may have.

An index is never changed. Adding or taking out documents gives a new one, so a job that fails leaves the old one
whole, and taking out what was added gives back the same lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import written

#: Lines of fewer characters than this, such as brackets and rules, are never removed.
LEAST_CHARACTERS = 10
#: Lines in a shard when the index is begun; a shard's filter grows with its lines.
_SHARD_LINES = 500_000
_LAST_ID = 2**63 - 1
_SPACE = b" \t\n\v\f\r"
_LOWER = bytes(range(256)).lower()
_ENTRY = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """Digests of 32 bits in buckets of four; each digest has two buckets where it can lie. It may hold copies."""

    def __init__(self, cells: np.ndarray | None = None):
        self.cells = np.zeros((1, 4), np.uint32) if cells is None else cells.reshape(-1, 4).copy()

    def buckets(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wide = digests.astype(np.uint64)
        size, shift = np.uint64(len(self.cells)), np.uint64(32)
        return ((wide * size) >> shift).astype(np.int64), (((wide * _ENTRY >> shift) * size) >> shift).astype(np.int64)

    def copies(self, digests: np.ndarray) -> np.ndarray:
        """How often each digest is held."""
        one, two = self.buckets(digests)
        found = (self.cells[one] == digests[:, None]).sum(axis=1)
        return found + np.where(one != two, (self.cells[two] == digests[:, None]).sum(axis=1), 0)

    def add(self, digests: np.ndarray) -> None:
        held = self.cells[self.cells > 0]
        if len(held) + len(digests) <= 0.9 * self.cells.size and self._place(digests):
            return
        todo, room = np.concatenate([held, digests]), len(held) + len(digests)
        while True:  # more room, and everything placed anew
            room = room * 5 // 4 + 4
            self.cells = np.zeros((room // 4, 4), np.uint32)
            if self._place(todo):
                return

    def _place(self, digests: np.ndarray) -> bool:
        before, random = self.cells.copy(), np.random.default_rng(len(digests))
        at = self.buckets(digests)[0]
        for _ in range(300):
            if not len(digests):
                return True
            order = np.argsort(at, kind="stable")
            at, digests = at[order], digests[order]
            turn = np.arange(len(at)) - np.searchsorted(at, at)
            free = np.argsort(self.cells[at] > 0, axis=1, kind="stable")  # free cells first
            fits = turn < (self.cells[at] == 0).sum(axis=1)
            self.cells[at[fits], free[fits, turn[fits]]] = digests[fits]
            at, digests = at[~fits], digests[~fits]
            # In a full bucket one newcomer takes the place of a digest, which moves on with the others.
            swap = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])[: len(at)])
            cell = random.integers(0, 4, len(swap))
            out = self.cells[at[swap], cell].copy()
            self.cells[at[swap], cell] = digests[swap]
            digests[swap] = out
            one, two = self.buckets(digests)
            at = np.where(at == one, two, one)
        self.cells = before
        return False

    def remove(self, digests: np.ndarray) -> None:
        """Take out one copy of each digest; those given twice lose two."""
        while len(digests):
            now, first = np.unique(digests, return_index=True)
            for side in (0, 1):
                bucket = self.buckets(now)[side]
                match = self.cells[bucket] == now[:, None]
                hit = match.any(axis=1)
                self.cells[bucket[hit], match[hit].argmax(axis=1)] = 0
                now = now[~hit]
            digests = np.delete(digests, first)


def _digests(keys: pa.Array) -> np.ndarray:
    """The filters' digest of each 16-byte key; never 0, which marks a free cell."""
    data = np.frombuffer(b"".join(keys.to_pylist()), np.uint32)
    return np.maximum(data.reshape(-1, 4)[:, 0], 1)


def line_keys(text: bytes | None) -> list[bytes | None]:
    """For each line the hash by which lines are compared, or None for a line that is too short.

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    keys: list[bytes | None] = []
    for line in (text or b"").translate(_LOWER).split(b"\n"):
        line = line.strip(_SPACE)
        long = len(line) >= LEAST_CHARACTERS and (len(line) >= 4 * LEAST_CHARACTERS or len(line.decode(errors="replace")) >= LEAST_CHARACTERS)
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _references(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row for each document and each of its different lines."""

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys = sorted({k for k in line_keys(text.as_py()) if k})
                yield pa.record_batch([pa.array(keys, pa.binary()), pa.array([doc] * len(keys), pa.int64()), pa.array([1] * len(keys), pa.int32())], names=["key", "doc", "change"])

    return docs.select(_document(id_column), F.col(text_column).cast("binary")).mapInArrow(list_lines, "key binary, doc long, change int")


def _document(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("doc")


def _holders(references: DataFrame) -> DataFrame:
    """Per line, the number of documents that have it and the smallest of them."""
    # Dealt by both columns, the documents of a line that is found everywhere go to many tasks.
    held = references.repartition("key", "doc").groupBy("key", "doc").agg(F.sum("change").alias("times")).where("times > 0")
    return held.groupBy("key").agg(F.count("*").alias("docs"), F.min("doc").alias("first"))


class LineIndex(NamedTuple):
    """Which documents have which lines. Both tables can be stored and read again to go on later."""

    references: DataFrame  # key, doc, change
    filters: DataFrame  # shard, cells
    shards: int

    @staticmethod
    def begin(spark: SparkSession, shards: int) -> LineIndex:
        return LineIndex(spark.createDataFrame([], "key binary, doc long, change int"), spark.createDataFrame([], "shard int, cells binary"), shards)

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int"))

    def _possible(self, keys: DataFrame, copies: int) -> DataFrame:
        """The keys that the filters may hold at least ``copies`` times. Each key must come once."""

        def probe(lines: pa.Table, filters: pa.Table) -> pa.Table:
            if not (lines.num_rows and filters.num_rows):
                return lines.select(["key"]).slice(0, 0)
            shard = CuckooFilter(np.frombuffer(filters.column("cells")[0].as_py(), np.uint32))
            return lines.select(["key"]).filter(pa.array(shard.copies(_digests(lines.column("key"))) >= copies))

        return self._sharded(keys).groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(probe, "key binary")

    def _changed(self, delta: DataFrame, known: DataFrame) -> LineIndex:
        """The index with more references; ``known`` has those keys among them that it may hold already."""
        old = self.references.join(known, "key", "left_semi")
        entries = lambda rows, name: _holders(rows).select("key", F.least("docs", F.lit(2)).alias(name))
        change = entries(old.unionByName(delta), "after").join(entries(old, "before"), "key", "full_outer")
        change = change.select("key", (F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))).cast("int").alias("more"))

        def update(lines: pa.Table, filters: pa.Table) -> pa.Table:
            shard = CuckooFilter(np.frombuffer(filters.column("cells")[0].as_py(), np.uint32) if filters.num_rows else None)
            if lines.num_rows:
                digests, more = _digests(lines.column("key")), lines.column("more").to_numpy()
                shard.remove(np.repeat(digests, np.maximum(-more, 0)))
                shard.add(np.repeat(digests, np.maximum(more, 0)))
            number = (lines if lines.num_rows else filters).column("shard")[0].as_py()
            return pa.table({"shard": pa.array([number], pa.int32()), "cells": [shard.cells.tobytes()]})

        filters = self._sharded(change.where("more != 0")).groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(update, "shard int, cells binary")
        return LineIndex(self.references.unionByName(delta), written(filters, "line-filters"), self.shards)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
        """The index with these documents. Those that it has already must be taken out first."""
        delta = written(_references(docs, id_column, text_column), "line-references")
        return self._changed(delta, self._possible(delta.select("key").distinct(), 1))

    def remove(self, docs: DataFrame, id_column: str = "doc_id") -> LineIndex:
        """The index without the documents with these ids; other ids change nothing."""
        gone = self.references.join(docs.select(_document(id_column)), "doc", "left_semi")
        gone = gone.groupBy("key", "doc").agg((-F.sum("change")).cast("int").alias("change")).where("change != 0")
        gone = written(gone.select("key", "doc", "change"), "line-references")
        return self._changed(gone, gone.select("key").distinct())

    def cut(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", report: str = "repeats") -> DataFrame:
        """Drop each line that a document with a smaller id in the index has too.

        Returns the given columns and a struct ``report`` with the text's number of ``lines`` and of those
        ``dropped``; a given column of that name is replaced. A null text stays null and counts as one empty
        line. Rows with one id count as one document; a null id counts as the largest. Lines of
        fewer than ten characters stay, and so do repeats within a document.
        """
        docs = docs.drop(report)
        lines = written(_references(docs, id_column, text_column).select("key", "doc"), "lines")
        shared = self._possible(lines.select("key").distinct(), 2)
        # Stored, as Spark can then split the join's part for a very common line.
        firsts = written(_holders(self.references.join(shared, "key", "left_semi")).where("docs > 1").select("key", "first"), "repeated-lines")
        dropped = lines.join(firsts, "key").where("doc > first").groupBy("doc").agg(F.collect_set("key").alias("_keys")).withColumnRenamed("doc", "_doc")

        @F.arrow_udf("text string, lines long, dropped long")
        def keep(texts: pa.Array, keys: pa.Array) -> pa.Array:
            kept, total, gone = [], [], []
            for text, repeated in zip(texts, keys, strict=True):
                text, repeated = text.as_py(), set(repeated.as_py() or ())
                all_lines = (text or b"").split(b"\n")
                stay = [line for line, key in zip(all_lines, line_keys(text), strict=True) if key not in repeated] if repeated else all_lines
                kept.append(None if text is None else b"\n".join(stay).decode())
                total.append(len(all_lines))
                gone.append(len(all_lines) - len(stay))
            return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())], ["text", "lines", "dropped"])

        joined = docs.withColumn("_doc", _document(id_column)).join(dropped, "_doc", "left")
        done = joined.withColumn(report, keep(F.col(text_column).cast("binary"), F.col("_keys")))
        kept = F.col(report)
        columns = [kept["text"].alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
        return done.select(*columns, F.struct(kept["lines"].alias("lines"), kept["dropped"].alias("dropped")).alias(report))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``cut`` by an index of just these documents."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (40 * _SHARD_LINES))
    return LineIndex.begin(spark, shards).add(docs, id_column, text_column).cut(docs, id_column, text_column)
