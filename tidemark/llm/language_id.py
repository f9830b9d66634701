"""Language identification by averaged hashed subword embeddings and a linear softmax.

Every string of 2 and of 4 bytes in a text is hashed to one of ``BUCKETS`` embeddings. Their mean goes
through a linear layer, which gives a score for each language. The model is trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents. A temperature fitted on documents
not trained on makes the scores calibrated, and predictions under a threshold count as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import chunks, text_bytes
from tidemark.llm.windows import gram_hashes, mix

BUCKETS, DIMENSIONS, GRAMS = 4096, 16, (2, 4)
#: Labelled documents trained on at most; those whose ids hash lowest are taken, with their whole texts.
TRAINING_ROWS = 4_000
#: Share of accepted predictions that should be right.
PRECISION = 0.99
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*b"abcdefghijklmnopqrstuvwxyz"]] = True


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each bucket for each language, the linear layer applied to the embeddings
    bias: np.ndarray
    temperature: float
    threshold: float


def _subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the bucket of every subword and the number of subwords before each text."""
    codes = mix(_LOWER[data].astype(np.uint64) + np.uint64(1))
    for size in GRAMS:
        if len(codes) < size:
            yield np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
            continue
        bucket = (gram_hashes(codes, size) % np.uint64(BUCKETS)).astype(np.int64)
        inside = np.ones(len(bucket) + 1, bool)
        for n in range(1, size):  # those that would cross the end of a text
            inside[np.clip(offsets[1:] - n, 0, len(bucket))] = False
            at = offsets[1:] - n
            inside[at[(at >= 0) & (at < len(bucket))]] = False
        inside = inside[:-1]
        yield bucket[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(offsets, len(bucket))]


def subword_shares(text: str) -> np.ndarray:
    """The share of each bucket among a text's subwords."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = np.concatenate([b for b, _ in _subwords(data, np.array([0, len(data)]))])
    return np.bincount(found, minlength=BUCKETS).astype(np.float32) / max(1, len(found))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(shares: np.ndarray, labels: list[str], epochs: int = 40, batch: int = 32, rate: float = 0.5) -> Model:
    """Fit the model; every fifth row is kept for the temperature and the threshold."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(7)
    scale = np.float32(np.sqrt(BUCKETS))  # shares are small numbers; this gives their mean embedding unit size
    embeddings = rng.standard_normal((BUCKETS, DIMENSIONS), np.float32) / np.float32(np.sqrt(DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    kept = np.arange(len(target)) % 5 == 4
    rows = np.flatnonzero(~kept)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for some in np.array_split(rng.permutation(rows), max(1, len(rows) // batch)):
            x = shares[some] * scale
            hidden = x @ embeddings
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(some)), target[some]] -= 1
            error /= len(some)
            back = x.T @ (error @ layer.T)
            layer -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embeddings -= step * back
    weights = (embeddings @ layer).astype(np.float64) * scale
    check = np.flatnonzero(kept) if kept.any() else rows
    scores = shares[check] @ weights + bias
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(check)), target[check]] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    best = _softmax(scores / temperature)
    order = np.argsort(-best.max(axis=1), kind="stable")
    right = np.cumsum((best.argmax(axis=1) == target[check])[order]) / np.arange(1, len(check) + 1)
    accepted = np.flatnonzero(right >= PRECISION)
    threshold = float(best.max(axis=1)[order[accepted[-1]]]) if len(accepted) else 1.0
    return Model(languages, weights, bias.astype(np.float64), temperature, threshold)


def learn_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Train on documents with ``text`` and ``lang``; null ones teach nothing. At most ``rows`` are read."""
    chosen = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id", "lang").alias("draw"))
    chosen = chosen.orderBy("draw", "doc_id", "lang").limit(rows).agg(F.max("draw")).first()[0]

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [subword_shares(t.as_py()).astype(np.float16).tobytes() for t in batch.column(0)]
            yield pa.record_batch([batch.column(1), batch.column(2), pa.array(values, pa.binary())], names=["lang", "draw", "shares"])

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(F.xxhash64("doc_id", "lang") <= F.lit(chosen))
    table = known.select("text", "lang", F.xxhash64("doc_id", "lang").alias("draw")).mapInArrow(share, "lang string, draw long, shares binary").toPandas()
    table = table.sort_values(["draw", "lang", "shares"])[:rows]
    shares = np.frombuffer(b"".join(table["shares"]), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return train(shares, table["lang"].tolist())


def _has_letter(column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    found = np.diff(np.concatenate([[0], np.cumsum(_LETTER[_LOWER[data]])])[offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in column[i].as_py())
    return found


def predict_languages(docs: DataFrame, model: Model, text_column: str = "text", report: str = "language") -> DataFrame:
    """The documents with a struct ``report`` of ``lang``, ``score`` (0 to 1) and ``accepted``.

    ``lang`` is the likeliest language, or ``und`` with a score of 0 if the text is null or has no
    letter. A given column named ``report`` is replaced.
    """
    docs = docs.drop(report)
    schema = ",".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for a, z in chunks(batch.column(text_column)):
                part = batch.slice(a, z - a)
                data, offsets = text_bytes(part.column(text_column))
                total, number = np.zeros((part.num_rows, len(model.languages))), np.zeros(part.num_rows)
                for bucket, before in _subwords(data, offsets):
                    count = np.diff(before)
                    full = np.flatnonzero(count)
                    number += count
                    for n in range(len(model.languages)) if len(full) else ():
                        total[full, n] += np.add.reduceat(np.ascontiguousarray(model.weights[:, n])[bucket], before[full])
                lang, score = np.full(part.num_rows, len(model.languages)), np.zeros(part.num_rows)
                some = np.flatnonzero(_has_letter(part.column(text_column), data, offsets)) if model.languages else lang[:0]
                if len(some):
                    chances = _softmax((total[some] / np.maximum(number[some], 1)[:, None] + model.bias) / model.temperature)
                    lang[some], score[some] = chances.argmax(axis=1), chances.max(axis=1)
                accepted = (score >= model.threshold) & (lang < len(model.languages))
                found = pa.StructArray.from_arrays([pa.array(names[lang], pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, report])

    return docs.mapInArrow(predict, f"{schema}, `{report}` struct<lang: string, score: double, accepted: boolean>")
