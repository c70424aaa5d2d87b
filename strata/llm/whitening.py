"""Whitening vectors along their main directions, by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import shared_folder, slices

#: Vectors of one stored block.
BLOCK_VECTORS = 8192
#: Whole numbers up to this size are exact as doubles too; sums are kept as two parts of so many bits.
LARGEST, _HALF = 1 << 52, 26
_KINDS = (np.int16, np.int32, np.int64)


def bidiagonalise(products: Callable[[np.ndarray], np.ndarray], dimensions: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(B, V) with ``X V = U B``: ``B`` upper bidiagonal, the columns of ``U`` and ``V`` orthonormal.

    ``products(v)`` gives ``Xᵀ(Xv)``. Each left vector is ``u = Xp`` for a ``p`` that is kept instead of
    it, so its inner products with new left vectors need only what ``products`` returned. Both sides are
    orthogonalised against all vectors before, twice. Where a direction leads nowhere new, as with
    repeated or zero singular values, the next one is drawn at random."""
    rng = np.random.default_rng(seed)
    right, inner, back = (np.zeros((dimensions, dimensions)) for _ in range(3))  # V, the vectors p, and Xᵀu
    diagonal, above = np.zeros(dimensions), np.zeros(dimensions)
    found = rng.normal(size=dimensions)
    v, scale = found / np.linalg.norm(found), 0.0
    for k in range(dimensions):
        right[:, k] = v
        left, p = products(v), v
        scale = max(scale, float(np.linalg.norm(left)))
        for _ in range(2):
            overlap = inner[:, :k].T @ left
            left, p = left - back[:, :k] @ overlap, p - inner[:, :k] @ overlap
        square = float(p @ left)
        if square > 1e-14 * scale:
            diagonal[k] = math.sqrt(square)
            inner[:, k], back[:, k] = p / diagonal[k], left / diagonal[k]
        if k + 1 == dimensions:
            break
        following = back[:, k] - diagonal[k] * v
        for _ in range(2):
            following = following - right[:, :k + 1] @ (right[:, :k + 1].T @ following)
        above[k + 1] = np.linalg.norm(following)
        if above[k + 1] <= 1e-12 * math.sqrt(scale):
            above[k + 1], following = 0.0, rng.normal(size=dimensions)
            for _ in range(2):
                following = following - right[:, :k + 1] @ (right[:, :k + 1].T @ following)
        v = following / np.linalg.norm(following)
    return np.diag(diagonal) + np.diag(above[1:], 1), right


@dataclass
class Centred:
    """Vectors stored in blocks as small whole numbers: what is left of each component after
    ``centre``, the rounded mean. ``rest`` is the sum of that over all ``n`` vectors."""

    blocks: DataFrame
    n: int
    centre: list[int]
    rest: list[int]

    def rows(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
        """(ids, whole numbers) of each block."""
        for ids, size, data in zip(batch["ids"], batch["size"].to_pylist(), batch["data"]):
            found = np.frombuffer(data.as_buffer(), np.dtype(f"i{size}"))
            yield ids, found.reshape(-1, len(self.centre))

    def mean(self) -> np.ndarray:
        return np.array([r / self.n for r in self.rest])


def _sums(blocks: DataFrame, work: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``work`` makes of all batches: one row leaves each task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in work(batch):
                total += part
        yield pa.RecordBatch.from_pydict({"total": pa.array([total], pa.list_(pa.float64()))})

    found = blocks.mapInArrow(run, "total array<double>").agg(*[F.sum(F.col("total")[i]) for i in range(size)]).first()
    return np.array([x or 0.0 for x in found])


def centred(vectors: DataFrame) -> Centred | None:
    """``vectors`` (``vec_id, v``) stored in the shared folder, or None if there are none."""
    lengths = vectors.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    dimensions, n = lengths
    vectors = vectors.where(F.size("v") == dimensions)

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch["v"].flatten().to_numpy().reshape(-1, dimensions)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(dimensions, np.int64), np.zeros(dimensions, np.int64)
        for batch in slices(batches, BLOCK_VECTORS):
            x = matrix(batch)
            high, low = high + (x >> _HALF).sum(0), low + (x & (1 << _HALF) - 1).sum(0)
        yield pa.RecordBatch.from_pydict({"parts": pa.array([np.concatenate([high, low])], pa.list_(pa.int64()))})

    parts = vectors.select("v").mapInArrow(add, "parts array<long>").agg(
        *[F.sum(F.col("parts")[i]) for i in range(2 * dimensions)]).first()
    sums = [(high << _HALF) + low for high, low in zip(parts[:dimensions], parts[dimensions:])]
    centre = [(2 * s + n) // (2 * n) for s in sums]

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_VECTORS):
            x = matrix(batch) - np.array(centre, np.int64)
            kind = next(k for k in _KINDS if np.abs(x).max() <= np.iinfo(k).max)
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([batch["vec_id"].to_pylist()], pa.list_(pa.int64())),
                "size": pa.array([np.dtype(kind).itemsize], pa.int32()), "data": pa.array([x.astype(kind).tobytes()], pa.binary())})

    folder = f"{shared_folder(vectors.sparkSession)}/vectors-{uuid.uuid4().hex}"
    vectors.select("vec_id", "v").mapInArrow(store, "ids array<long>, size int, data binary").write.parquet(folder)
    return Centred(vectors.sparkSession.read.parquet(folder), n, centre, [s - n * c for s, c in zip(sums, centre)])


def _exact(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row by row inner products as Python's whole numbers, which don't overflow."""
    largest = int(np.abs(x).max()) * max(abs(int(np.max(y))), abs(int(np.min(y)))) * x.shape[1]
    kind = np.int64 if largest < 1 << 62 else object
    return (x.astype(kind) * y.astype(kind)).sum(1).astype(object)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    ``vectors`` holds ``vec_id`` and ``v``, whole numbers within 2^52. Components are the unit
    eigenvectors of the vectors' covariance (divisor ``n``, their number), largest eigenvalue first.
    ``whitened`` is the centred vector along the component, over the deviation there; ``explained`` the
    component's share of the variance; ``deviation`` n² times the vector's squared distance from the
    mean, exact; ``identity_error`` how far the whitened vectors' covariance is from the identity.

    Vectors that are null, empty, hold a null or a larger number, or have another length than most,
    are left out. Repeated rows count each time; ids may be null or repeated. Directions in
    which the vectors don't differ are no components; so equal vectors, like none, give no rows.
    Each dimension costs one pass over the stored blocks, which take about two bytes a component.
    """
    fine = F.forall("v", lambda c: c.isNotNull() & c.between(-LARGEST, LARGEST))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("v").cast("array<long>").alias("v")).where(
        F.coalesce(fine & (F.size("v") > 0), F.lit(False)))
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    data = centred(usable)
    if data is None:
        return vectors.sparkSession.createDataFrame([], schema)
    blocks, n, rest, dimensions = data.blocks, data.n, data.rest, len(data.centre)
    data.blocks = None  # what follows is sent to tasks
    mean = data.mean()

    def products(v: np.ndarray) -> np.ndarray:
        def both(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for _, x in data.rows(batch):
                x = x - mean
                yield (x @ v) @ x
        return _sums(blocks.select("ids", "size", "data"), both, dimensions)

    small, right = bidiagonalise(products, dimensions)
    _, sizes, turned = np.linalg.svd(small)
    real = sizes[:components] > max(1e-7 * sizes[0], 1e-9)
    sizes, share = sizes[:components][real], (sizes ** 2 / max(float((sizes ** 2).sum()), 1e-300))[:components][real]
    count = len(sizes)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    axes = (right @ turned[:components][real].T) / (sizes / math.sqrt(n))

    def squares(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, x in data.rows(batch):
            w = (x - mean) @ axes
            yield (w.T @ w).ravel()

    error = float(np.abs(_sums(blocks, squares, count * count).reshape(count, count) / n - np.eye(count)).max())
    offset = sum(r * r for r in rest)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in data.rows(batch):
                # The sum of (n x - rest)² over the components, multiplied out.
                far = n * n * _exact(x, x) - 2 * n * _exact(x, np.array(rest, object)[None, :]) + offset
                rows = len(x) * count
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(rows, n)),
                    pa.array(np.repeat(far, count).tolist(), pa.decimal128(38, 0)), pa.array(((x - mean) @ axes).ravel()),
                    pa.array(np.tile(share, len(x))), pa.array(np.full(rows, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(run, schema)
