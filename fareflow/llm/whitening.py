"""Whiten vectors with a covariance learned by polarisation.

Vectors are put on a grid of whole numbers, so every sum below is exact and does not depend
on how rows are dealt over tasks. Spark aggregates squared centred values only: one total for each
dimension, and one for the sum of each pair of dimensions. Since
var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of these totals give all covariances.
What reaches the driver are these totals, whose number depends on the dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table, stage

#: A component x becomes floor(GRID * x) + SHIFT.
GRID = 64
SHIFT = 1_000_000
COMPONENTS = 16
CHUNK_ROWS = 4096


def grid_points(vectors: DataFrame, grid: int = GRID, shift: int = SHIFT) -> DataFrame:
    """(vec_id, point) for every row whose embedding is not null, not empty and holds finite numbers only."""
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(value) > 0)
    return vectors.where(F.coalesce(sound, F.lit(False))).select("vec_id", F.transform(
        value, lambda x: F.floor(x.cast("double") * grid) + shift).alias("point"))


def _matrices(batches: Iterator[pa.RecordBatch], name: str = "point") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            lists = part.column(name)
            yield part, lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _totals(values: dict[tuple[int, int], int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "i": pa.array([i for i, _ in values], pa.int32()), "j": pa.array([j for _, j in values], pa.int32()),
        "total": pa.array([Decimal(v) for v in values.values()], pa.decimal128(38, 0))})


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the sum of each dimension over a task's points."""
    sums = None
    for _, points in _matrices(batches):
        part = points.sum(axis=0).astype(object)
        sums = part if sums is None else sums + part
    if sums is not None:
        yield _totals({(i, i): int(v) for i, v in enumerate(sums)})


def _squares(centre: np.ndarray):
    """Arrow function: a task's squared distances from the centre, for dimensions (i, i) and sums of two (i, j)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, totals = len(centre), None
        for _, points in _matrices(batches):
            away = points - centre
            if 4 * int(np.abs(away).max()) ** 2 * len(away) >= 1 << 63:
                away = away.astype(object)
            part = np.empty((dims, dims), dtype=object)
            for i in range(dims):
                both = away[:, i:] + away[:, i:i + 1]
                both[:, 0] = away[:, i]
                part[i, i:] = (both * both).sum(axis=0).astype(object)
            totals = part if totals is None else _added(totals, part)
        if totals is not None:
            yield _totals({(i, j): int(totals[i, j]) for i in range(dims) for j in range(i, dims)})
    return add


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    upper = np.triu_indices(len(a))
    out = np.empty_like(a)
    out[upper] = a[upper] + b[upper]
    return out


def _gathered(points: DataFrame, partial) -> dict[tuple[int, int], int]:
    """Totals by (i, j) over all tasks; their number is bounded by the square of the dimensions."""
    sums = points.select("point").mapInArrow(partial, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r.i, r.j): int(r.total) for r in sums.collect()}


@dataclass
class Whitening:
    """A learned whitening: n points with exact sums, their covariance, and the kept components by falling eigenvalue."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.eigenvalues / np.trace(self.covariance) if len(self.eigenvalues) else self.eigenvalues

    def whitened(self, points: np.ndarray) -> np.ndarray:
        """One column for each component: centred, projected, and scaled to variance 1."""
        centre, rest = self._centre()
        return ((points - centre) - rest / self.n) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, points: np.ndarray) -> list[Decimal]:
        """For each point the exact sum over dimensions of (n * x - sum) squared."""
        centre, rest = self._centre()
        away = (points - centre).astype(object if np.abs(points - centre).max(initial=0) >= 1 << 24 else np.int64)
        squares, crossed = (away * away).sum(axis=1).tolist(), (away.astype(object) * rest).sum(axis=1).tolist()
        fixed = sum(int(r) ** 2 for r in rest)
        return [Decimal(self.n * self.n * s - 2 * self.n * c + fixed) for s, c in zip(squares, crossed)]

    def _centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The whole numbers next to the means, and the sums that are left once they are taken away."""
        centre = [s // self.n for s in self.sums]
        return np.array(centre, dtype=np.int64), np.array([s - self.n * c for s, c in zip(self.sums, centre)], dtype=np.int64)


def polarised_covariance(n: int, sums: list[int], centre: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix, each entry the double next to its exact value.

    squares holds, around the centre, the squares of dimension i under (i, i) and those of
    dimensions i + j under (i, j).
    """
    dims = len(sums)
    rest = [s - n * c for s, c in zip(sums, centre)]
    own = [n * squares[i, i] - rest[i] ** 2 for i in range(dims)]
    matrix = np.empty((dims, dims))
    for i in range(dims):
        matrix[i, i] = own[i] / (n * n)
        for j in range(i + 1, dims):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n * n)
    return matrix


def learn_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from each distinct point once; None without points.

    At most the given number of components is kept, and none whose variance is zero but for
    rounding. Points must all have the same number of dimensions; otherwise a ValueError names the numbers.
    """
    sizes = sorted(r[0] for r in points.select(F.size("point")).distinct().collect())
    if not sizes:
        return None
    if len(sizes) > 1:
        raise ValueError(f"vectors of different length: {sizes}")
    distinct = stage(points.select("point").distinct(), "points")
    n, sums = distinct.count(), _gathered(distinct, _sums)
    sums = [sums[i, i] for i in range(sizes[0])]
    centre = [s // n for s in sums]
    covariance = polarised_covariance(n, sums, centre, _gathered(distinct, _squares(np.array(centre, dtype=np.int64))))
    values, vectors = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > max(values) * sizes[0] * 1e-15]
    model = Whitening(n, sums, covariance, values[kept], vectors[:, kept], 0.0)
    model.identity_error = _identity_error(distinct, model)
    return model


def _identity_error(points: DataFrame, model: Whitening) -> float:
    """Largest entry of the measured covariance of all whitened points minus the identity."""
    size = len(model.eigenvalues)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for _, rows in _matrices(batches):
            white = model.whitened(rows)
            total[:size] += white.T @ white
            total[size] += white.sum(axis=0)
        i, j = np.indices(total.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])
    if not size:
        return 0.0
    measured = np.zeros((size + 1, size))
    for r in points.mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        measured[r.i, r.j] = r.total / model.n
    return float(np.abs(measured[:size] - np.outer(measured[size], measured[size]) - np.eye(size)).max())


def whiten(points: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, deviation, whitened) for each point: its exact squared distance from the mean, times n squared, and
    one number for each component. Every row is returned, also where ids repeat or are null."""
    kind = dict(points.dtypes)["vec_id"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _matrices(batches):
            white = model.whitened(rows)
            borders = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(model.deviations(rows), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(borders, pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])
    return points.select("vec_id", "point").mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding after whitening, one row for each vector and component."""
    points = grid_points(read_table(spark, data_dir, "embeddings"))
    model = learn_whitening(points)
    shares = F.array(*[F.lit(float(x)) for x in model.explained]) if model else F.array().cast("array<double>")
    return (whiten(points, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))
