"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, which keeps
most near points close. One curve separates some neighbours, so there are many, each with
its own projection and shift. Every curve is cut into ranges; a query is compared, with
full vectors, with all rows of its own range and the two beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURVES = 32
DIMENSIONS = 6
BITS = 8
# Ranges per curve: a query sees about three of them, a twentieth of the rows, per curve.
RANGES = 60
# Rows that place the curves and their ranges, at most; all rows are indexed and searched.
FITTING_ROWS = 20_000
LEAST_PER_RANGE = 256
# Rows of a range that one task compares at a time.
ROWS_PER_SLICE = 8_192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of integer coordinates under
    ``2**bits``; the coordinates' bits must fit in 64 together."""
    x = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for shift in range(bits - 1, 0, -1):  # undo the turns of each level
        bit = one << np.uint64(shift)
        low = bit - one
        for i in range(len(x)):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap if i else np.uint64(0)
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        bit = one << np.uint64(shift)
        turn ^= np.where((x[-1] & bit) != 0, bit - one, np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(len(x)):
            key = (key << one) | ((x[i] >> np.uint64(shift)) & one)
    return key


@dataclass(frozen=True)
class Curves:
    """Projections with their shift and scale, and each curve's range borders."""

    projections: np.ndarray
    shifts: np.ndarray
    scales: np.ndarray
    borders: tuple[np.ndarray, ...] = ()

    def keys(self, curve: int, vectors: np.ndarray) -> np.ndarray:
        cells = (vectors @ self.projections[curve] + self.shifts[curve]) * self.scales[curve]
        return hilbert_keys(np.clip((cells + 3.5) / 7 * 2**BITS, 0, 2**BITS - 1), BITS)

    def ranges(self, curve: int, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders[curve], self.keys(curve, vectors), side="right")


def fit_curves(sample: np.ndarray) -> Curves:
    """Curves that suit the sample's spread, cut into ranges of equal size."""
    random = np.random.default_rng(11)
    size = sample.shape[1]
    wide = min(DIMENSIONS, size)
    projections = np.array([np.linalg.qr(random.normal(size=(size, wide)))[0] for _ in range(CURVES)])
    seen = np.einsum("nd,cdm->cnm", sample, projections)
    spread = seen.std(axis=1, keepdims=True)
    spread[spread == 0] = 1
    shifts = random.uniform(-0.5, 0.5, spread.shape) * spread - seen.mean(axis=1, keepdims=True)
    curves = Curves(projections, shifts, 1 / spread)
    count = max(1, min(RANGES, len(sample) // LEAST_PER_RANGE))
    cut = (np.arange(1, count) * len(sample)) // count
    return Curves(projections, shifts, 1 / spread, tuple(np.unique(np.sort(curves.keys(c, sample))[cut]) for c in range(CURVES)))


def _usable(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector can be compared, and their vectors."""
    rows = [i for i, v in enumerate(column) if v.is_valid and len(v) and (size is None or len(v) == size)]
    kind = column.type.value_type.to_pandas_dtype()
    vectors = [column[i].values.to_numpy(zero_copy_only=False).astype(kind) for i in rows]
    size = size or (len(vectors[0]) if vectors else 0)
    good = [i for i, v in enumerate(vectors) if len(v) == size and np.isfinite(v).all() and v.any()]
    return np.array(rows, int)[good], np.array([vectors[i] for i in good], kind).reshape(-1, size)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows found nearest to each query row by Euclidean distance: ``query_id,
    rank, vec_id, score`` (the distance, in double precision).

    Ties go to the smaller id. Rows whose vector is null, empty, zero, of another length
    than most or not finite take no part, as queries or as answers. Every row is searched;
    only where the ranges lie comes from at most ``FITTING_ROWS`` rows, those whose id has
    the smallest hash. Fewer than ``LEAST_PER_RANGE`` rows twice over are all compared.
    """
    source = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
    source = source.where("id is not null")
    sampled = source.select("v").where(F.size("v") > 0).orderBy(F.xxhash64("id"), "id").limit(FITTING_ROWS).toArrow()
    column = sampled["v"].combine_chunks()
    lengths = np.array([len(v) for v in column], int)
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    sample = _usable(column, size)[1].astype(float) if size else np.zeros((0, 1))
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = vectors.sparkSession.sparkContext.broadcast(fit_curves(sample))
    slices = max(1, -(-source.count() // (ROWS_PER_SLICE * max(1, len(shared.value.borders[0])))))

    def place(queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, own = _usable(batch.column(1), size)
                ids = batch.column(0).to_numpy()[rows]
                for curve in range(CURVES if len(rows) else 0):
                    at = shared.value.ranges(curve, own.astype(float))
                    out: list[list] = [[], [], [], []]
                    for step in (-1, 0, 1) if queries else (0,):
                        for part in range(slices):
                            # Queries go to every slice of a range, other rows to one.
                            mine = np.arange(len(ids)) if queries else np.flatnonzero(ids % slices == part)
                            for r in np.unique(at[mine]):
                                chosen = mine[at[mine] == r]
                                for c, x in zip(out, ((curve * 4096 + r + step), part, ids[chosen].tobytes(), own[chosen].tobytes())):
                                    c.append(x)
                    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)], ["range", "slice", "ids", "vectors"])

        return run

    kind = np.dtype(column.type.value_type.to_pandas_dtype())

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
        return ids, np.frombuffer(b"".join(table["vectors"].to_pylist()), kind).reshape(-1, size).astype(float)

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        (asked, points), (ids, others) = read(queries), read(rows)
        order = np.argsort(ids, kind="stable")
        ids, others = ids[order], others[order]
        found: list[tuple] = []
        for query, point in zip(asked, points) if len(ids) else ():
            away = np.sqrt(((others - point) ** 2).sum(axis=1))
            away[ids == query] = np.inf
            best = np.flatnonzero(away <= np.partition(away, min(k, len(away)) - 1)[min(k, len(away)) - 1])
            best = best[np.argsort(away[best], kind="stable")][:k]
            best = best[np.isfinite(away[best])]
            found.append((np.full(len(best), query), ids[best], away[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    schema = "range long, slice long, ids binary, vectors binary"
    asked = source.where("q").select("id", "v").mapInArrow(place(True), schema).groupBy("range", "slice")
    held = source.select("id", "v").mapInArrow(place(False), schema).groupBy("range", "slice")
    near = asked.cogroup(held).applyInArrow(compare, "query_id long, vec_id long, score double")
    # The same row comes from several curves with the same distance.
    merged = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
