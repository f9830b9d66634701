"""Texts as numpy arrays: the bytes of an Arrow column, its words, and 64-bit hashes of pieces.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. These are single bytes in UTF-8, so splitting the bytes never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.windows import mix

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time, and bytes of text that callers handle at a time.
_SLICE = 1 << 20
CHUNK_BYTES = 1 << 22

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row starts and ends in them.

    A null row is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # no chunk at all, in some versions
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``CHUNK_BYTES`` of text each; a longer text stands alone."""
    if not len(column):
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > CHUNK_BYTES:
            yield start, i
            start, held = i, 0
        held += size
    yield start, len(sizes)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each document.

    ``offsets`` are those of the documents in ``data``; no word crosses them.
    """
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[cuts]  # a document's first byte begins a word of its own
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each piece ``data[starts[i]:ends[i]]``; pieces are in order and disjoint.

    With ``lower``, A-Z count as a-z. Empty pieces hash alike.
    """
    lengths = ends - starts
    out = np.zeros(len(starts), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return mix(out)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    table = _CODES[_LOWER] if lower else _CODES
    total = np.cumsum(lengths[full])
    a = 0
    while a < len(full):
        z = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + _SLICE)))
        some = full[a:z]
        size = lengths[some]
        first = np.cumsum(size) - size
        inner = np.arange(int(size.sum())) - np.repeat(first, size)
        values = table[data[np.repeat(starts[some], size) + inner]] * powers[inner]
        out[some] = np.add.reduceat(values, first)
        a = z
    return mix(out + lengths.astype(np.uint64))


def repeated_before(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier entry of the same owner; ``owner`` never falls."""
    order = np.lexsort((value, owner))
    out = np.zeros(len(value), bool)
    same = (value[order[1:]] == value[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    out[order[1:]] = same
    return out
