"""Grouping vectors around centroids, sparing most distance computations with pivots.

A few pivots are fixed at the start, and every vector's distances to them are stored once.
By the triangle inequality a centroid is at least as far from a vector as their distances
to any pivot differ. In each round a vector meets the centroids in the order of that bound
and stops at the first one that cannot be nearer than the best so far.

Components are integers, so distances and means are exact and a run gives the same result
however the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 12
# Integer components beyond this limit are taken as the limit, so that squared distances
# of up to 64 components fit a 64-bit integer.
LARGEST = 1 << 27
# Vectors whose bounds a task computes at a time.
ROWS = 20_000


@dataclass(frozen=True)
class Clustering:
    """``members``: ``vec_id, cluster, distance`` (squared) of every vector;
    ``centroids``: ``cluster, centroid``."""

    members: DataFrame
    centroids: DataFrame


def grid_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, point``: the vectors with exactly ``dimensions`` components, none of them
    null, NaN or infinite, each component scaled and rounded down."""
    as_double = F.col("embedding").cast("array<double>")
    finite = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = F.lit(float(LARGEST))
    on_grid = F.transform(as_double, lambda x: F.floor(F.greatest(-limit, F.least(limit, x * scale))).cast("int"))
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", on_grid.alias("point"))


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each as far as possible from those before it."""
    chosen = [0]
    nearest = squares(points, points[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squares(points, points[chosen[-1]]))
    return points[chosen]


def squares(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    step = points - other
    return np.einsum("ij,ij->i", step, step)


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squares(points, p) for p in pivots], axis=1).astype(float))


def nearest_centroid(
    points: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid, the smaller number
    where two are equally near."""
    own = to_pivots(centroids, pivots)
    bound = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(pivot_distances[:, p, None] - own[:, p]), out=bound)
    # Roots are rounded: a bound counts only where it exceeds the best by more than that.
    bound -= 1e-9 * (1 + pivot_distances.max(axis=1, initial=0)[:, None] + own.max(initial=0))
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    cluster = np.full(len(points), len(centroids))
    rows = np.arange(len(points))
    for turn in range(len(centroids)):
        candidate = order[rows, turn]
        open_ = bound[rows, candidate] <= np.sqrt(best[rows].astype(float))
        rows, candidate = rows[open_], candidate[open_]
        if not len(rows):
            break
        away = squares(points[rows], centroids[candidate])
        nearer = (away < best[rows]) | ((away == best[rows]) & (candidate < cluster[rows]))
        best[rows[nearer]], cluster[rows[nearer]] = away[nearer], candidate[nearer]
    return cluster, best


def _matrix(column: pa.ListArray, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS):
            yield batch.slice(begin, ROWS)


def cluster(
    vectors: DataFrame, work_dir: str, k: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64, scale: int = 256
) -> Clustering:
    """Groups ``vectors`` (``vec_id, embedding``) around ``k`` centroids.

    The centroids start as the ``k`` vectors whose ``<seed>:<vec_id>`` has the smallest
    SHA-256, in that order. Each round assigns every vector to its nearest centroid, the
    one with the smaller number on a tie, and then moves each centroid to the rounded-down
    mean of its vectors; one without vectors stays. A last assignment follows.

    Vectors that are null, of another length or hold a null or non-finite component take no
    part and have no row. With fewer than ``k`` vectors each of them starts a centroid; an
    empty table gives empty results. Repeated rows count as vectors of their own, and
    columns other than the two named are ignored. The stored vectors and results lie in
    ``work_dir``; the driver holds the centroids and, per round, their sums only.
    """
    spark = vectors.sparkSession
    points = grid_points(vectors, dimensions, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = points.orderBy(drawn, "point").limit(k).select("point").collect()
    centroids = np.array([r.point for r in start], np.int64).reshape(-1, dimensions)
    id_type = points.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        members = spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long")
        return Clustering(members, spark.createDataFrame([], "cluster int, centroid array<long>"))
    pivots = far_apart(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            away = to_pivots(_matrix(batch.column(1), np.int64), pivots)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(away.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "point", "to_pivots"])

    points.mapInArrow(measure, f"vec_id {id_type}, point array<int>, to_pivots array<double>").write.parquet(f"{work_dir}/points")
    stored = spark.read.parquet(f"{work_dir}/points")

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(batch.column(1), np.int64)
        return own, *nearest_centroid(own, _matrix(batch.column(2), float), centroids, pivots)

    for _ in range(rounds):
        centroids = _moved(stored, centroids, assign)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            _, number, away = assign(batch, centroids)
            arrays = [batch.column(0), pa.array(number, pa.int32()), pa.array(away)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "cluster", "distance"])

    stored.mapInArrow(label, f"vec_id {id_type}, cluster int, distance long").write.parquet(f"{work_dir}/members")
    rows = [(i, c.tolist()) for i, c in enumerate(centroids)]
    return Clustering(spark.read.parquet(f"{work_dir}/members"), spark.createDataFrame(rows, "cluster int, centroid array<long>"))


def _moved(stored: DataFrame, centroids: np.ndarray, assign) -> np.ndarray:
    """The centroids after one round. Every task adds up its own vectors per centroid."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 1), np.int64)  # the last column counts vectors
        for batch in _blocks(batches):
            own, number, _ = assign(batch, centroids)
            order = np.argsort(number, kind="stable")
            present, begins = np.unique(number[order], return_index=True)
            sums[present, :-1] += np.add.reduceat(own[order], begins, axis=0)
            sums[:, -1] += np.bincount(number, minlength=k)
        place = np.flatnonzero(sums.any(axis=1).repeat(dimensions + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    totals = stored.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    table = {r.place: int(r.total) for r in totals.collect()}
    moved = centroids.copy()
    for i in range(k):
        count = table.get(i * (dimensions + 1) + dimensions, 0)
        if count:
            moved[i] = [table[i * (dimensions + 1) + d] // count for d in range(dimensions)]
    return moved
