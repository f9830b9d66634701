"""Clustering of vectors around centroids, with most vectors settled without comparing them with every centroid.

Each vector keeps a lower bound for its distance to every centroid but its own. When centroids move, the bound
has to loosen, by the full length of the longest move if nothing else is known. But all vectors of a cluster lie in
a sphere around its centroid, and seen from there a moved centroid comes closer by less than it moves, often not at
all. In the plane of the sphere's centre, the old and the new place, points that lie at an angle to the move, seen
from its midpoint, lose at most its length times the angle's cosine. The smallest angle of the sphere's tangents
so bounds the loss of all its vectors. Only vectors whose own centroid isn't clearly nearer than the bound are
compared with all centroids.

Vectors are integers, so distances, sums and centroids are exact and every run gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import text_bytes
from tidemark.llm.gather import merged_arrays
from tidemark.workspace import written

#: Room for rounding in distances that aren't squared, as a share of them.
_SLACK = 1e-9


class Clusters(NamedTuple):
    """The final centroids and, for each, how many vectors it has and the sum of their squared distances."""

    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, how much nearer any other centroid can have come to a vector of the cluster.

    ``radius`` holds the distance of each cluster's farthest vector from its old centroid.
    """
    most = np.zeros(len(old))
    for j, move in enumerate(new - old):
        length = np.sqrt(move @ move)
        if not length:
            continue
        away = old - (old[j] + new[j]) / 2
        distance = np.maximum(np.sqrt((away * away).sum(axis=1)), np.finfo(float).tiny)
        angle = np.arccos(np.clip(away @ move / (distance * length), -1, 1))
        tangent = np.where(radius < distance, angle - np.arcsin(np.minimum(radius / distance, 1)), 0)
        loss = length * np.maximum(np.cos(np.clip(tangent, 0, np.pi)), 0)
        loss[j] = 0
        most = np.maximum(most, loss)
    return most * (1 + _SLACK)


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Totals of two parts of the vectors; the last column is a maximum."""
    out = a + b
    out[..., -1] = np.maximum(a[..., -1], b[..., -1])
    return out


class _Vectors:
    """Vectors of an Arrow batch as rows of integers."""

    def __init__(self, column: pa.Array, dimensions: int):
        self.rows = text_bytes(column)[0].view(np.int32).reshape(-1, dimensions).astype(np.float64)

    def scan(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, its squared distance, and the distance of the second nearest."""
        squares = (self.rows**2).sum(axis=1)[:, None] - 2 * self.rows @ centroids.T + (centroids**2).sum(axis=1)
        nearest = squares.argmin(axis=1)
        at = np.arange(len(squares))
        least = squares[at, nearest]
        squares[at, nearest] = np.inf
        return nearest, least, np.sqrt(squares.min(axis=1))


_STATE = "id long, vector binary, cluster int, distance long, bound double, values binary"


def _assign(state: DataFrame, dimensions: int, centroids: np.ndarray, loosen: np.ndarray | None) -> DataFrame:
    """Each vector with its nearest centroid. The first row of each batch also carries the totals of the batch."""
    k = len(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _Vectors(batch.column("vector"), dimensions)
            if loosen is None:
                cluster, distance, bound = vectors.scan(centroids)
            else:
                cluster = batch.column("cluster").to_numpy().copy()
                distance = ((vectors.rows - centroids[cluster]) ** 2).sum(axis=1)
                bound = batch.column("bound").to_numpy() - loosen[cluster]
                unsure = np.flatnonzero(np.sqrt(distance) >= bound * (1 - _SLACK))
                vectors_left = _Vectors(batch.column("vector").take(pa.array(unsure)), dimensions)
                cluster[unsure], distance[unsure], bound[unsure] = vectors_left.scan(centroids)
            totals = np.zeros((k, dimensions + 3), np.int64)
            np.add.at(totals[:, :dimensions], cluster, vectors.rows.astype(np.int64))
            np.add.at(totals[:, dimensions], cluster, 1)
            np.add.at(totals[:, dimensions + 1], cluster, distance.astype(np.int64))
            np.maximum.at(totals[:, dimensions + 2], cluster, distance.astype(np.int64))
            values = pa.array([totals.tobytes(), *[None] * (batch.num_rows - 1)], pa.binary())
            columns = [pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()), pa.array(bound, pa.float64())]
            yield pa.record_batch([batch.column("id"), batch.column("vector"), *columns, values], names=["id", "vector", "cluster", "distance", "bound", "values"])

    return written(state.mapInArrow(assign, _STATE), "clusters")


def _integers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """The usable vectors as packed integers, ``floor(scale * x)`` for each component x."""
    largest = int(np.sqrt(2**50 / dimensions))  # up to here all squared distances are exact

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            if len(rows) and np.abs(rows).max() > largest:
                raise ValueError(f"a component exceeds {largest} after scaling; distances would not be exact")
            cuts = np.arange(batch.num_rows + 1, dtype=np.int32) * (4 * dimensions)
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(cuts), pa.py_buffer(rows.astype(np.int32))])
            yield pa.record_batch([batch.column("id"), packed], names=["id", "vector"])

    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("vector") == dimensions) & finite).mapInArrow(pack, "id long, vector binary")


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, Clusters]:
    """Assign every vector to the nearest of ``k`` centroids, after ``rounds`` of moving them to their vectors' mean.

    Components become the integers ``floor(scale * x)``. The first centroids are the vectors whose ids have the
    smallest hashes; fewer than ``k`` vectors make fewer centroids. Means are rounded down, and a centroid without
    vectors stays. Ties go to the centroid with the smaller number. Returns ``id_column``, ``cluster`` and
    the squared ``distance``, and the clusters. Vectors that are null, of another length, or hold a null or
    non-finite component are left out. Repeated rows count each.
    """
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    state = written(_integers(named, dimensions, scale), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = state.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([np.frombuffer(r["vector"], np.int32) for r in first], np.int64).reshape(-1, dimensions)
    if not first:
        return state.selectExpr(f"id AS `{id_column}`", "0 AS cluster", "0L AS distance"), Clusters([], [], [])
    loosen = None
    for turn in range(rounds + 1):
        state = _assign(state, dimensions, centroids.astype(np.float64), loosen)
        totals = merged_arrays(state.where("values IS NOT NULL"), np.int64, lambda a, b: _added(a.reshape(len(first), -1), b.reshape(len(first), -1)))
        totals = totals.reshape(len(first), -1)
        sizes = totals[:, dimensions]
        if turn < rounds:
            moved = np.where(sizes[:, None] > 0, totals[:, :dimensions] // np.maximum(sizes, 1)[:, None], centroids)
            loosen = loosening(centroids.astype(np.float64), moved.astype(np.float64), np.sqrt(totals[:, -1]))
            centroids = moved
    found = state.select(F.col("id").alias(id_column), "cluster", "distance")
    return found, Clusters(centroids.tolist(), sizes.tolist(), totals[:, dimensions + 1].tolist())
