"""Packing of tokenized documents into training sequences of equal length, with as few sequences as possible.

Documents are cut into pieces that fit, and the pieces dealt into partitions. Each partition packs by
best-fit decreasing, and dual-feasible functions give a lower bound for its number of sequences. A
partition that meets its bound is certified optimal and done. The others keep their full sequences,
exchange the pieces of the rest with each other, and pack these anew, as long as that saves sequences.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import written

#: Pieces that a partition packs, on average.
PARTITION_PIECES = 50_000
MOST_ROUNDS = 8
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
_LONG_BLANK = 100_000


@functools.cache
def byte_bpe(folder: str):
    """The byte-level BPE tokenizer of 50,257 ids in ``folder``, from its ranks ``byte_bpe_50k.tiktoken``.

    Gives the same ids as the ``tokenizers`` library with ``byte_bpe_50k.json``, several times faster.
    """
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


@functools.cache
def _patient_tokenizer(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> list[int]:
    """The ids of a text. Very long runs of white space, which the fast tokenizer can't take, go to the slower one."""
    if len(text) >= _LONG_BLANK and re.search(rf"\s{{{_LONG_BLANK}}}", text):
        return _patient_tokenizer(folder).encode(text, add_special_tokens=False).ids
    encoding = byte_bpe(folder)
    return encoding.encode(text, allowed_special="all") if _END_OF_TEXT in text else encoding.encode_ordinary(text)


def cut_documents(docs: DataFrame, size: int, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``deal``.

    A document is its token ids and a closing 0; a null text counts as empty. One that is longer than
    ``size`` is cut into pieces of ``size``, of which the first may be shorter. ``deal`` is a number that
    spreads the pieces, copies included, evenly.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*token_ids(text.as_py() or "", folder), 0], "<u4")
                first = len(ids) % size or size
                for piece, end in enumerate(range(first, len(ids) + 1, size)):
                    start = max(0, end - size)
                    part = ids[start if piece else 0 : end]
                    crc = zlib.crc32(part.tobytes())
                    rows.append((doc, piece, start if piece else 0, len(part), crc, zlib.crc32(b"%d" % len(rows), crc)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32", "deal"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, deal long")


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound for the sequences that ``lengths`` need.

    For each u up to half of ``size``, a length over ``size - u`` counts as a whole sequence and one
    under u as nothing. Lengths that fit together still count as one sequence at most.
    """
    count = np.bincount(lengths, minlength=size + 1)
    total = np.cumsum(count * np.arange(size + 1))
    u = np.arange(size // 2 + 1)
    below = np.where(u > 0, total[np.maximum(u - 1, 0)], 0)
    large = len(lengths) - np.cumsum(count)[size - u]
    return int((-(-(total[size - u] - below) // size) + large).max()) if len(lengths) else 0


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, and the free space of each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    open_by_space: list[list[int]] = [[] for _ in range(size + 1)]
    spaces = 0  # bit n is set if a sequence has n free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            at = open_by_space[space].pop()
            if not open_by_space[space]:
                spaces ^= 1 << space
        else:
            at, space = len(free), size
            free.append(size)
        sequence[i], offset[i] = at, size - space
        free[at] = space = space - length
        if space:
            open_by_space[space].append(at)
            spaces |= 1 << space
    return sequence, offset, np.array(free, np.int64)


def _fill(size: int, turn: int) -> Callable[[pa.Table], pa.Table]:
    def fill(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, size)
        first = (turn << 58) + (table.column("partition")[0].as_py() << 28)
        gap = len(free) - fewest_sequences(lengths, size)
        table = table.drop_columns("partition").append_column("sequence_id", pa.array(sequence + first))
        return table.append_column("offset", pa.array(offset)).append_column("open", pa.array((free[sequence] > 0) & (gap > 0)))

    return fill


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in the packed sequences.

    ``pieces`` must be a stored table, as it is read more than once; it needs ``length`` (1 to ``size``)
    and ``deal``. Sequences have no gaps, and only their ends may be empty.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "deal")]
    schema = ",".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns, "deal").schema)
    done, todo, before = None, pieces.select(*columns, "deal"), None
    for turn in range(MOST_ROUNDS):
        partitions = max(1, round(todo.count() / PARTITION_PIECES))

        dealt = todo.withColumn("partition", F.pmod(F.xxhash64("deal", F.lit(turn)), F.lit(partitions)))
        packed = dealt.groupBy("partition").applyInArrow(_fill(size, turn), f"{schema}, sequence_id long, offset long, open boolean")
        packed = written(packed, "packed")
        used = packed.agg(F.count_if(F.col("offset") == 0), F.count_if(F.col("open") & (F.col("offset") == 0))).first()
        if before is not None and used[0] >= before[0]:  # the exchange saved nothing: the last packing stands
            return done.unionByName(before[1])
        done = packed.where("NOT open") if done is None else done.unionByName(packed.where("NOT open"))
        todo = packed.where("open")
        before = (used[1], todo)
        if not used[1] or partitions == 1:
            return done.unionByName(todo)
        todo = todo.select(*columns, "deal")
    return done.unionByName(before[1])


def pack_documents(docs: DataFrame, size: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id`` (long, may be null), ``piece``, ``start`` in the document,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in it. Repeated rows are packed each.
    ``tokenizer_dir`` names the tokenizers' folder on every machine; by default TOKENIZER_DIR does.
    """
    return pack(written(cut_documents(docs, size, tokenizer_dir), "pieces"), size).drop("deal", "open")
