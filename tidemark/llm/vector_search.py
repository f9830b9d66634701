"""Nearest neighbours by inner product through randomly rotated one-bit codes.

A vector is divided by its norm, rotated at random, and kept as the signs of its components: one bit per
dimension, with the norm and a correction factor. The bits give an unbiased estimate of the inner
product with a query, and the factor a bound for its error. Only vectors whose upper bound reaches the
k-th best lower bound are compared in full, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries compared in one task at most; vectors are sent once for each block of queries.
VECTORS, QUERIES = 16_384, 16_384
#: Blocks of queries are smaller, down to this size, as long as there are too few tasks.
FEWEST_QUERIES = 1_024
#: Standard errors on each side of an estimate. The estimate's error is close to normal.
ERRORS = 1.9
_QUERY_BITS = 6


def rotation(dimensions: int) -> np.ndarray:
    """The random rotation for vectors of a length, the same everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of unit vectors, packed into 64-bit words, with their correction factors."""

    def __init__(self, vectors: np.ndarray):
        self.dimensions = vectors.shape[1]
        self.norm = np.linalg.norm(vectors, axis=1)
        turned = (vectors / self.norm[:, None]) @ rotation(self.dimensions)
        self.bits = self._packed(turned > 0)
        self.ones = np.bitwise_count(self.bits).sum(axis=0, dtype=np.int64)
        #: Inner product of a unit vector with the unit vector that its code stands for.
        self.factor = np.abs(turned).sum(axis=1) / np.sqrt(self.dimensions)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        rows = np.packbits(bits, axis=1)
        rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))
        return np.ascontiguousarray(rows.view(np.uint64).T)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds for the inner product of each vector with ``query``."""
        turned = query @ rotation(self.dimensions)
        low, step = turned.min(), max(np.ptp(turned) / (2**_QUERY_BITS - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        weighted = np.zeros(len(self.norm), np.int64)
        for n in range(_QUERY_BITS):
            plane = self._packed((levels >> n & 1).astype(bool)[None, :])
            weighted += np.bitwise_count(self.bits & plane).sum(axis=0, dtype=np.int64) << n
        # A code stands for plus or minus one in each dimension: twice the ones' share less the total.
        total = levels.sum() * step + self.dimensions * low
        inner = (2 * (weighted * step + self.ones * low) - total) / np.sqrt(self.dimensions)
        spread = np.sqrt(np.maximum(1 - self.factor**2, 0) / max(self.dimensions - 1, 1)) * np.linalg.norm(query) + step / 3
        estimate, error = inner / self.factor * self.norm, ERRORS * spread / self.factor * self.norm
        return estimate - error, estimate + error


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    out: list[np.ndarray] = []
    if vectors.num_rows and queries.num_rows:
        ids, matrix = vectors.column("id").to_numpy(), _matrix(vectors.column("vector"))
        codes = Codes(matrix)
        for own, query in zip(queries.column("id").to_pylist(), _matrix(queries.column("vector")), strict=True):
            lower, upper = codes.bounds(query)
            lower[ids == own], upper[ids == own] = -np.inf, -np.inf
            least = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
            near = np.flatnonzero((upper >= least) & (ids != own))
            score = (matrix[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            out.append(np.rec.fromarrays([np.full(len(best), own), ids[near][best], score[best]], names="q,v,s"))
    found = np.concatenate(out) if out else np.rec.fromarrays([np.empty(0, int), np.empty(0, int), np.empty(0)], names="q,v,s")
    return pa.table({"query_id": found["q"], "vec_id": found["v"], "score": found["s"]})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties in the order of ids. Rows with
    the query's own id are left out. Null ids take no part, nor do vectors that are null, empty or zero
    or hold a null or a non-finite number. Vectors are compared with those of their own length.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    valid = vectors.where(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    valid = valid.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("length"), is_query.alias("asks"))
    rows, asking = valid.agg(F.count("*"), F.count_if("asks")).first()
    parts, turns = max(1, -(-rows // VECTORS)), -(-asking // QUERIES)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = max(turns, min(-(-asking // FEWEST_QUERIES), -(-tasks // parts)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n)))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    sent = valid.select("id", "vector", "length", deal(parts).cast("int").alias("part"), all_of(turns).alias("turn"))
    asked = valid.where("asks").select("id", "vector", "length", all_of(parts).alias("part"), deal(turns).cast("int").alias("turn"))
    keys = ["length", "part", "turn"]
    found = sent.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(lambda v, q: _search(v, q, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
