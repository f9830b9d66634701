"""Importance resampling: draw the documents whose words look most like those of a target collection.

A text's features are its runs of consecutive words, each hashed to one of a fixed number of buckets by
CRC-32. How much more frequent a bucket is in the target than in the documents gives its gain, and a
document's weight is the mean gain of its features. Documents are drawn without replacement, with chances
in proportion to the exponential of their weight: each score is the weight plus fixed random noise, and
the highest scores win.

CRCs are computed for many features at once. Distinct features of equal length form a matrix of bytes, one
row each; a pass over its columns updates all their CRCs together, and the results go back to every place
where a feature stands.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import chunks, text_bytes, words
from tidemark.llm.gather import merged_arrays, ranked
from tidemark.workspace import written

BUCKETS = 10_000
LEAST_WORDS = 20
#: Features of more bytes than this are too rare to share a pass over columns.
_LONG = 256

# Letters and digits as they are, with A-Z lower-cased; other ASCII characters separate words.
_WORD_BYTES = np.frombuffer(bytes(c if chr(c).isalnum() or c > 0x7F else 0x20 for c in bytes(range(256)).lower()), np.uint8)


def _crc_table() -> np.ndarray:
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, np.uint32(0xEDB88320) ^ (crc >> 1), crc >> 1)
    return crc


_CRC = _crc_table()


def crc32_all(pieces: pa.BinaryArray) -> np.ndarray:
    """The CRC-32 of every piece, computed column by column for all pieces of one length."""
    data, offsets = text_bytes(pieces)
    sizes = np.diff(offsets)
    out = np.zeros(len(sizes), np.uint32)
    order = np.argsort(sizes, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[at[0]]) if len(at) else 0
        if size > _LONG:
            out[at] = [zlib.crc32(data[offsets[i] : offsets[i + 1]]) for i in at]
            continue
        matrix = data[offsets[at] + np.arange(size)[:, None]]
        crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[at] = ~crc
    return out


def feature_buckets(column: pa.Array, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the row that it belongs to, and the number of words in each row."""
    data, offsets = text_bytes(column)
    data = _WORD_BYTES[data]
    starts, ends, before = words(data, offsets)
    n_words = np.diff(before)
    owner = np.repeat(np.arange(len(column)), n_words)
    # All words in a row with one space after each, so that every run of words is one stretch of bytes.
    sizes = ends - starts
    joined = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    begin = np.cumsum(sizes + 1) - sizes - 1
    joined[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = data[data != 0x20]
    found, rows = [], []
    for run in range(1, longest_run + 1):
        first = np.flatnonzero(owner[run - 1 :] == owner[: len(owner) - run + 1]) if len(owner) >= run else np.empty(0, np.int64)
        length = begin[first + run - 1] + sizes[first + run - 1] - begin[first]
        ends_at = np.cumsum(length)
        stretch = joined[np.arange(int(length.sum())) + np.repeat(begin[first] - ends_at + length, length)]
        cuts = np.concatenate([[0], ends_at]).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(cuts), pa.py_buffer(stretch)])
        distinct = pieces.dictionary_encode()
        found.append((crc32_all(distinct.dictionary) % buckets)[distinct.indices.to_numpy()])
        rows.append(owner[first])
    return np.concatenate(found).astype(np.int64), np.concatenate(rows), n_words


def bucket_counts(texts: DataFrame, text_column: str, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for a, z in chunks(batch.column(0)):
                total += np.bincount(feature_buckets(batch.column(0).slice(a, z - a), longest_run, buckets)[0], minlength=buckets)
        yield pa.record_batch([pa.array([total.tobytes()])], names=["values"])

    total = merged_arrays(texts.select(text_column).mapInArrow(count, "values binary"), np.int64)
    return np.zeros(buckets, np.int64) if total is None else total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its share in the target over its share in the documents, rounded down."""
    all_docs, all_target, buckets = int(docs.sum()), int(target.sum()), len(docs)
    share = lambda s, t: (t + 1) * (all_docs + buckets) / ((s + 1) * (all_target + buckets))
    return np.array([math.floor(1000 * math.log(share(s, t))) for s, t in zip(docs.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Random noise of a Gumbel distribution times 1000, rounded down; the same for a key in every run."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def with_importance(docs: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = BUCKETS, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text", report: str = "importance") -> DataFrame:
    """The documents with a struct ``report`` of ``n_words``, ``n_features``, ``weight`` and ``score`` (all long).

    ``target`` needs a column ``text``. Words are runs of letters and digits; every character outside
    ASCII counts as a letter. A null or empty text has no features and weight 0. Rows with the same id get the same noise,
    and a null id counts as an empty one. A given column named ``report`` is replaced.
    """
    docs = docs.drop(report)
    gains = bucket_gains(bucket_counts(docs, text_column, longest_run, buckets), bucket_counts(target, "text", longest_run, buckets))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for a, z in chunks(texts):
            found, row, n_words = feature_buckets(texts.slice(a, z - a), longest_run, buckets)
            n = np.bincount(row, minlength=z - a)
            total = np.zeros(z - a, np.int64)
            np.add.at(total, row, gains[found])
            parts.append((n_words, n, total // np.maximum(n, 1)))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    noise = _noise(F.coalesce(F.col(id_column).cast("string"), F.lit("")), seed)
    weighed = docs.withColumn(report, weigh(F.col(text_column)))
    return weighed.withColumn(report, F.col(report).withField("score", F.col(report)["weight"] + noise))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Each document's id, ``importance`` and ``rank``: 1, 2, 3 ... for the documents drawn, null for the others.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded down.
    Ties go to the smaller id; null ids come last. Repeated rows count as documents of their own.
    """
    scored = with_importance(docs.select(id_column, text_column), target, id_column=id_column, text_column=text_column, **options)
    scored = written(scored.select(id_column, "importance"), "importance")
    fit = F.col("importance")["n_words"] >= least_words
    drawn = percent * scored.where(fit).count() // 100
    rows = ranked(scored, [fit.desc(), F.col("importance")["score"].desc(), F.col(id_column).asc_nulls_last()])
    return rows.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that ``importance_ranks`` draws, with all their columns. All rows with a drawn id are kept."""
    ids = importance_ranks(docs, target, percent, id_column=id_column, **options).where("rank IS NOT NULL").select(F.col(id_column).alias("_drawn")).distinct()
    return docs.join(ids, docs[id_column].eqNullSafe(ids["_drawn"]), "left_semi")
