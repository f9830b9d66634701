"""Passages that repeat across documents, found and removed without comparing document pairs.

The documents are dealt into blocks of a few megabytes. Every window of ``length`` symbols has a key
that depends on its symbols alone (see ``windows``), and runs of windows with one key form a segment.

1. Each block lists the keys of its segments; keys seen in one document only are dropped.
2. Each block sends its distinct segments under the remaining keys to the key's bucket, with the
   smallest document that holds each. Equal windows meet in one bucket, and a passage that a third
   of all documents share arrives there at most once per block.
3. In each bucket an index (suffix array or suffix automaton) finds the repeated stretches.
4. The stretches go back to the blocks, which know all documents that hold each segment.

The text is shuffled once; all steps read that exchange again. Nothing is sent through the driver
but one sum of text sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import hash_pieces, text_bytes, words
from tidemark.llm.windows import Runs, window_runs

#: Bytes of text in a block, and so also about what a task holds at a time.
BLOCK_BYTES = 2 << 20
LAST_ID = 2**63 - 1


class Stretches(NamedTuple):
    """Repeated stretches of segments: symbols ``start`` to ``end`` of segment ``segment``."""

    segment: np.ndarray
    start: np.ndarray
    end: np.ndarray
    group: np.ndarray  # the same for all occurrences of one string
    first: np.ndarray  # smallest document that holds the string


class Bytes:
    """Documents as bytes; removing cuts exactly the given bytes."""

    kept = pa.binary()

    def __init__(self, column: pa.ChunkedArray):
        self.codes, self.offsets = text_bytes(column)

    def without(self, removed: np.ndarray) -> pa.Array:
        return _cut(self.codes, self.offsets, ~removed, self.kept)


class Words:
    """Documents as word hashes; removing a word also cuts the white space after it."""

    kept = pa.string()

    def __init__(self, column: pa.ChunkedArray):
        self.data, self.bytes_before = text_bytes(column)
        self.starts, ends, self.offsets = words(self.data, self.bytes_before)
        self.codes = hash_pieces(self.data, self.starts, ends)

    def without(self, removed: np.ndarray) -> pa.Array:
        edges = np.zeros(len(self.data) + 1, np.int32)
        gone = np.flatnonzero(removed)
        doc = np.searchsorted(self.offsets, gone, side="right") - 1
        after = np.append(self.starts, len(self.data))[gone + 1]
        np.add.at(edges, self.starts[gone], 1)
        np.add.at(edges, np.minimum(after, self.bytes_before[doc + 1]), -1)
        return _cut(self.data, self.bytes_before, np.cumsum(edges[:-1]) == 0, self.kept)


def _cut(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray, kind: pa.DataType) -> pa.Array:
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data[keep])])


def _pack(rows: dict[str, list], schema: pa.Schema) -> pa.Table:
    return pa.table({name: pa.array(rows[name], schema.field(name).type) for name in schema.names}, schema=schema)


def _unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _by_bucket(bucket: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[x[0]]), x) for x in np.split(order, cuts) if len(x)]


_KEYS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("once", pa.binary()), ("shared", pa.binary())])
_BACK = pa.schema([("block", pa.int32()), ("keys", pa.binary()), ("found", pa.binary())])
_SEGMENTS = pa.schema(
    [("bucket", pa.int32()), ("block", pa.int32()), ("number", pa.binary()), ("doc", pa.binary()), ("several", pa.binary()), ("size", pa.binary()), ("symbols", pa.binary())]
)
_FOUND = np.dtype([("number", "i4"), ("start", "i4"), ("end", "i4")])
_FOUND_IN_GROUP = np.dtype([*_FOUND.descr, ("group", "u8"), ("first", "i8")])


class _Block:
    """The documents of one block in the order of their ids, cut into runs of windows."""

    def __init__(self, docs: pa.Table, unit: type, length: int, gram: int):
        self.docs = docs.sort_by([("_id", "ascending"), ("_text", "ascending")])
        self.ids = self.docs.column("_id").to_numpy()
        self.text = unit(self.docs.column("_text"))
        self.runs = window_runs(self.text.codes, self.text.offsets, length, gram)

    def only(self, keys: np.ndarray) -> None:
        """Keep the runs with the given keys."""
        keys = np.sort(keys)
        at = np.minimum(np.searchsorted(keys, self.runs.key), max(0, len(keys) - 1))
        self.runs = Runs(*(x[keys[at] == self.runs.key] if len(keys) else x[:0] for x in self.runs))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """For each run the number of its segment among the distinct ones; for each segment its first run."""
        seen: dict[bytes, int] = {}
        codes, first = self.text.codes, []
        number = np.empty(len(self.runs.first), np.int64)
        for i, (a, z) in enumerate(zip(self.runs.first.tolist(), self.runs.end.tolist(), strict=True)):
            n = seen.setdefault(codes[a:z].tobytes(), len(first))
            if n == len(first):
                first.append(i)
            number[i] = n
        return number, np.array(first, np.int64)


def _list_keys(docs: pa.Table, unit: type, length: int, gram: int, buckets: int) -> pa.Table:
    block = _Block(docs, unit, length, gram)
    key, doc = block.runs.key, block.ids[block.runs.doc]
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    last = np.append(first[1:], len(key)) - 1
    shared = doc[first] != doc[last] if len(first) else np.empty(0, bool)
    key = key[first]
    rows: dict[str, list] = {name: [] for name in _KEYS.names}
    for bucket, at in _by_bucket((key % np.uint64(buckets)).astype(np.int32)):
        rows["bucket"].append(bucket)
        rows["block"].append(docs.column("_block")[0].as_py())
        rows["once"].append(key[at][~shared[at]].tobytes())
        rows["shared"].append(key[at][shared[at]].tobytes())
    return _pack(rows, _KEYS)


def _repeated_keys(table: pa.Table) -> pa.Table:
    """For each block those of its keys that two documents or more have."""
    once, shared = _unpack(table.column("once"), np.uint64), _unpack(table.column("shared"), np.uint64)
    row = np.concatenate([np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in (once, shared)])
    again = np.repeat([False, True], [sum(map(len, x)) for x in (once, shared)])
    keys = np.concatenate([*once, *shared])
    order = np.argsort(keys)
    first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])[: len(keys)])
    times = np.diff(np.append(first, len(keys)))
    repeated = np.zeros(len(keys), bool)
    repeated[order] = np.repeat((times > 1) | np.logical_or.reduceat(again[order], first), times)
    keys, row = keys[repeated], row[repeated]
    blocks = table.column("block").to_pylist()
    rows: dict[str, list] = {name: [] for name in _BACK.names}
    for i, at in _by_bucket(row):
        rows["block"].append(blocks[i])
        rows["keys"].append(keys[at].tobytes())
        rows["found"].append(b"")
    return _pack(rows, _BACK)


def _returned(back: pa.Table, column: str, kind: np.dtype | type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *_unpack(back.column(column), kind)])


def _send_segments(docs: pa.Table, back: pa.Table, unit: type, length: int, gram: int, buckets: int) -> pa.Table:
    rows: dict[str, list] = {name: [] for name in _SEGMENTS.names}
    if docs.num_rows and back.num_rows:
        block = _Block(docs, unit, length, gram)
        block.only(_returned(back, "keys", np.uint64))
        number, first = block.distinct()
        several = np.zeros(len(first), bool)
        several[number[block.runs.doc != block.runs.doc[first][number]]] = True
        runs = Runs(*(x[first] for x in block.runs))
        for bucket, at in _by_bucket((runs.key % np.uint64(buckets)).astype(np.int32)):
            rows["bucket"].append(bucket)
            rows["block"].append(docs.column("_block")[0].as_py())
            rows["number"].append(at.astype(np.int32).tobytes())
            rows["doc"].append(block.ids[runs.doc[at]].tobytes())
            rows["several"].append(several[at].tobytes())
            rows["size"].append((runs.end - runs.first)[at].astype(np.int32).tobytes())
            symbols = b"".join(block.text.codes[runs.first[i] : runs.end[i]].tobytes() for i in at)
            rows["symbols"].append(pa.compress(symbols, "zstd", asbytes=True))
    return _pack(rows, _SEGMENTS)


def _compare(table: pa.Table, kind: np.dtype, match: Callable, groups: bool) -> pa.Table:
    """Find the repeated stretches of all segments of a bucket, and tell each block those of its own."""
    blocks = table.column("block").to_pylist()
    number, doc = _unpack(table.column("number"), np.int32), _unpack(table.column("doc"), np.int64)
    owner = np.repeat(np.arange(len(blocks)), [len(x) for x in number])
    number, doc = np.concatenate(number), np.concatenate(doc)
    seen: dict[bytes, int] = {}
    same = np.empty(len(number), np.int64)
    i = 0
    for sizes, symbols in zip(_unpack(table.column("size"), np.int32), table.column("symbols").to_pylist(), strict=True):
        at = 0
        symbols = pa.decompress(symbols, int(sizes.sum()) * kind.itemsize, "zstd", asbytes=True)
        for size in (sizes * kind.itemsize).tolist():
            same[i] = seen.setdefault(symbols[at : at + size], len(seen))
            at += size
            i += 1
    first = np.full(len(seen), LAST_ID)
    np.minimum.at(first, same, doc)
    several = np.bincount(same, np.concatenate(_unpack(table.column("several"), bool)) + 1) > 1
    by_doc = np.argsort(first, kind="stable")
    rank = np.empty_like(by_doc)
    rank[by_doc] = np.arange(len(by_doc))
    texts = list(seen)
    codes = np.frombuffer(b"".join(texts[i] for i in by_doc), kind)
    offsets = np.concatenate([[0], np.cumsum([len(texts[i]) // kind.itemsize for i in by_doc])])
    del seen, texts
    same, first = rank[same], first[by_doc]
    found = match(codes, offsets, first, several[by_doc])
    # All stretches of a segment, for each row that holds it.
    if not groups:
        found = Stretches(*(x[found.first < first[found.segment]] for x in found))
    order = np.lexsort((-found.end, found.start, found.segment))
    found = Stretches(*(x[order] for x in found))
    if not groups:  # leave out what an earlier stretch of the segment covers
        reach = found.segment * (1 << 32) + found.end
        found = Stretches(*(x[np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])[: len(reach)]] for x in found))
    begin = np.searchsorted(found.segment, np.arange(len(first) + 1))
    times = np.diff(begin)[same]
    row = np.repeat(np.arange(len(same)), times)
    at = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(begin[same], times)
    out = np.empty(len(row), _FOUND_IN_GROUP)
    out["number"], out["start"], out["end"], out["group"], out["first"] = number[row], found.start[at], found.end[at], found.group[at], found.first[at]
    if not groups:  # a document removes what a smaller one has; a whole segment goes as one stretch
        whole = np.flatnonzero(doc > first[same])
        partly = doc[row] == first[same][row]
        out, row = out[partly][list(_FOUND.names)], row[partly]
        extra = np.empty(len(whole), _FOUND)
        extra["number"], extra["start"], extra["end"] = number[whole], 0, np.diff(offsets)[same[whole]]
        out, row = np.concatenate([out.astype(_FOUND), extra]), np.concatenate([row, whole])
    rows: dict[str, list] = {name: [] for name in _BACK.names}
    for block, at in _by_bucket(owner[row]):
        rows["block"].append(blocks[block])
        rows["keys"].append(b"")
        rows["found"].append(out[at].tobytes())
    return _pack(rows, _BACK)


def _occurrences(block: _Block, back: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run with each stretch found in its segment; the runs whose segment an earlier document of the block has."""
    block.only(_returned(back, "keys", np.uint64))
    number, first = block.distinct()
    found = _returned(back, "found", kind)
    found = found[np.argsort(found["number"], kind="stable")]
    begin = np.searchsorted(found["number"], np.arange(len(first) + 1))
    times = np.diff(begin)[number]
    run = np.repeat(np.arange(len(number)), times)
    at = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(begin[number], times)
    later = block.ids[block.runs.doc] > block.ids[block.runs.doc[first]][number]
    return run, found[at], later


def _remove(docs: pa.Table, back: pa.Table, unit: type, length: int, gram: int) -> pa.Table:
    if not docs.num_rows:
        docs = docs.select(["_row", "_text"])
        none = pa.array([], pa.int64())
        return pa.table({"_row": docs.column("_row"), "_kept": pa.array([], unit.kept), "_size": none, "_removed": none, "_spans": none})
    block = _Block(docs, unit, length, gram)
    run, found, later = _occurrences(block, back, _FOUND)
    runs, offsets = block.runs, block.text.offsets
    size = len(block.text.codes) + 1
    edges = np.bincount(np.concatenate([runs.first[run] + found["start"], runs.first[later]]), minlength=size)
    edges -= np.bincount(np.concatenate([runs.first[run] + found["end"], runs.end[later]]), minlength=size)
    removed = np.cumsum(edges[:-1]) > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(removed)]
    begins[cuts] = removed[cuts]
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    return pa.table({"_row": block.docs.column("_row"), "_kept": block.text.without(removed), "_size": np.diff(offsets), "_removed": total(removed), "_spans": total(begins)})


def _list_groups(docs: pa.Table, back: pa.Table, unit: type, length: int, gram: int) -> pa.Table:
    rows = np.empty((4, 0), np.int64)
    if docs.num_rows and back.num_rows:
        block = _Block(docs, unit, length, gram)
        run, found, _ = _occurrences(block, back, _FOUND_IN_GROUP)
        doc = block.runs.doc[run]
        start = block.runs.first[run] + found["start"] - block.text.offsets[doc]
        rows = np.unique(np.stack([found["group"].view(np.int64), doc, start, found["end"] - found["start"]]), axis=1)
        docs = block.docs
    return pa.table({"group_id": rows[0], "doc_id": docs.column("_id").take(pa.array(rows[1])), "start": rows[2], "length": rows[3]})


def _plan(docs: DataFrame, id_column: str, text_column: str, unit: type, length: int, gram: int, match: Callable, groups: bool) -> tuple[DataFrame, DataFrame]:
    """The documents dealt into blocks, and what their blocks get back about repeated stretches."""
    measured = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-measured // BLOCK_BYTES))
    number = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID))
    # Groups count a document once, so its rows stay together. Removals compare ids, so many rows with one id can part.
    dealt_by = [number] if groups else [number, F.col(text_column)]
    dealt = docs.select(
        F.pmod(F.xxhash64(*dealt_by), F.lit(blocks)).cast("int").alias("_block"),
        number.alias("_id"),
        F.col(text_column).alias("_text"),
        F.struct(*(c for c in docs.columns if c != text_column)).alias("_row"),
    )
    kind = np.dtype(np.uint8) if unit is Bytes else np.dtype(np.uint64)
    keys = (
        dealt.groupBy("_block").applyInArrow(lambda t: _list_keys(t, unit, length, gram, blocks), "bucket int, block int, once binary, shared binary")
        .groupBy("bucket").applyInArrow(_repeated_keys, "block int, keys binary, found binary")
    )
    found = (
        dealt.groupBy("_block").cogroup(keys.groupBy("block"))
        .applyInArrow(lambda d, b: _send_segments(d, b, unit, length, gram, blocks), "bucket int, block int, number binary, doc binary, several binary, size binary, symbols binary")
        .groupBy("bucket").applyInArrow(lambda t: _compare(t, kind, match, groups), "block int, keys binary, found binary")
    )
    return dealt, keys.unionByName(found)


def remove_repeats(docs: DataFrame, unit: type, match: Callable, length: int, gram: int, id_column: str = "doc_id", text_column: str = "text", report: str = "repeats") -> DataFrame:
    """Cut every window of ``length`` symbols that also starts in a document with a smaller id.

    All windows are judged on the input. Returns the given columns with the text cut, and a struct
    ``report`` with the text's ``size``, the symbols ``removed`` and the removed ``spans``; a given
    column of that name is replaced. A null text counts as empty. Rows with one id
    count as one document and keep what only they share; a null id counts as the largest.
    """
    docs = docs.drop(report)
    dealt, back = _plan(docs, id_column, text_column, unit, length, gram, match, False)
    kept = T.BinaryType() if unit is Bytes else T.StringType()
    schema = T.StructType([dealt.schema["_row"], T.StructField("_kept", kept), *(T.StructField(n, T.LongType()) for n in ("_size", "_removed", "_spans"))])
    cut = dealt.groupBy("_block").cogroup(back.groupBy("block")).applyInArrow(lambda d, b: _remove(d, b, unit, length, gram), schema)
    measures = F.struct(F.col("_size").alias("size"), F.col("_removed").alias("removed"), F.col("_spans").alias("spans"))
    return cut.select(*(F.col("_kept").alias(c) if c == text_column else F.col("_row")[c].alias(c) for c in docs.columns), measures.alias(report))


def repeat_groups(docs: DataFrame, unit: type, match: Callable, length: int, gram: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every occurrence of every repeated string of ``length`` symbols or more, one row each.

    Columns: ``group_id`` (a hash of the string), ``doc_id`` (long; a null id shows as the largest
    long), ``start`` and ``length`` in symbols. Long repeats are listed as overlapping groups, cut
    where the windows' keys change; together they cover exactly what repeats.
    """
    docs = docs.select(id_column, text_column)
    dealt, back = _plan(docs, id_column, text_column, unit, length, gram, match, True)
    schema = "group_id long, doc_id long, start long, length long"
    return dealt.groupBy("_block").cogroup(back.groupBy("block")).applyInArrow(lambda d, b: _list_groups(d, b, unit, length, gram), schema)
