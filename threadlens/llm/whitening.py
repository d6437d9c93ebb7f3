"""Whiten embeddings by their leading principal components.

The components are eigenvectors of the covariance V, found by Chebyshev-filtered
subspace iteration. Every step is one pass over the centred rows X that returns
X'XQ for a thin block Q: tasks multiply their rows, and the sums are one row a
dimension. A three-term recurrence over such passes applies a polynomial that
is small on the unwanted part of the spectrum and large beyond it. Then QR and
a Rayleigh-Ritz step turn the block to eigenvectors, until their residuals
certify them. V itself is never formed, so wide vectors are no problem.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from threadlens.llm.common import checkpointed

COMPONENTS = 8
SPARE = 24        # further columns of the block, which speed up the last components
DEGREE = 12       # passes between two QR steps, at most
SPREAD = 1e8      # most growth between a block's columns before they are made orthogonal again
TOLERANCE = 1e-13  # largest residual of a certified component, over the largest eigenvalue
BLOCK_VALUES = 1 << 18  # numbers in a written block of rows


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learns: sums per dimension, axes and variances."""

    n: int
    sums: np.ndarray        # per dimension
    axes: np.ndarray        # dimensions x components, unit columns by falling variance
    variances: np.ndarray   # eigenvalues of the covariance (divisor n)
    total_variance: float
    identity_error: float   # largest entry of the whitened rows' covariance minus the identity

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance if self.total_variance else self.variances


def _usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def usable_rows(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector can be whitened, as array<double>.

    Null vectors and those with null or non-finite entries go. So do vectors of
    another length than most (of equally common lengths the longest counts).
    """
    good = rows.withColumn(vector, F.col(vector).cast("array<double>")).where(_usable(F.col(vector)))
    length = good.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.where(F.size(vector) == (length["length"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one batch as rows."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean; whole numbers are centred without rounding before the division."""
    return (n * _matrix(column) - sums) / n


def _column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0)
        for batch in (b for b in batches if b.num_rows):
            own = _matrix(batch.column(0))
            n, total = n + len(own), own.sum(axis=0) + (total if len(total) else 0)
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(np.arange(len(total)), pa.int32()),
                                          "total": pa.array(total), "n": pa.array(np.full(len(total), n), pa.int64())})

    rows = (vectors.mapInArrow(summed, "dimension int, total double, n long").groupBy("dimension")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("dimension").collect())
    return (rows[0].n if rows else 0), np.array([r.total for r in rows])


def _centred_blocks(vectors: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """The centred rows in blocks of bytes, written once: passes read them without decoding lists."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_VALUES // len(sums))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = _centred(batch.column(0).slice(at, step), n, sums)
                yield pa.RecordBatch.from_pydict({"block": pa.array([rows.tobytes()], pa.large_binary())})

    return checkpointed(vectors.mapInArrow(blocks, "block binary"))


def _products(blocks: DataFrame, n: int, width: int) -> Callable[[np.ndarray], np.ndarray]:
    """The function Q -> X'XQ / n. Its result has a row a dimension, whatever the number of rows or tasks."""

    def product(q: np.ndarray) -> np.ndarray:
        names = [f"c{k}" for k in range(q.shape[1])]

        def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(q)
            for batch in batches:
                for block in batch.column(0):
                    rows = np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width)
                    total += rows.T @ (rows @ q)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), *[pa.array(c) for c in total.T]],
                                             names=["dimension", *names])

        schema = "dimension int, " + ", ".join(f"{name} double" for name in names)
        sums = (blocks.mapInArrow(multiplied, schema).groupBy("dimension").agg(*[F.sum(c).alias(c) for c in names])
                .orderBy("dimension").drop("dimension").collect())
        return np.array(sums, dtype=np.float64).reshape(width, -1) / n

    return product


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int = COMPONENTS,
                       spare: int = SPARE, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit vectors of the matrix behind ``product``.

    ``product`` multiplies a block by a positive semidefinite matrix. Vectors whose residual is within
    ``tolerance`` of their eigenvalue are certified and taken out of further steps, largest first. One whose
    residual falls no more also is, if rounding explains it: within 100 times ``tolerance`` of the largest.
    """
    wanted = min(wanted, width)
    done, largest = np.zeros((width, 0)), []
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, wanted + spare))))[0]

    def deflated(block: np.ndarray) -> np.ndarray:
        image = product(block)
        return image - done @ (done.T @ image)

    best, stalled = np.inf, 0
    while True:
        image = deflated(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        scale = max(largest[0] if largest else values[0], np.finfo(float).tiny)
        residuals = np.linalg.norm(image - q * values, axis=0)
        stalled = stalled + 1 if residuals[0] > best / 2 else 0
        limits = np.maximum(tolerance * values, 100 * tolerance * scale if stalled else 0)
        best = min(best, residuals[0])
        certified = int(np.cumprod(residuals <= limits).sum())
        if len(largest) + certified >= wanted:
            return np.array([*largest, *values])[:wanted], np.hstack([done, q])[:, :wanted]
        if stalled > 50:
            raise ArithmeticError(f"components not certified: residual {residuals[0]:.1e}")
        if certified:
            largest, done, best, stalled = [*largest, *values[:certified]], np.hstack([done, q[:, :certified]]), np.inf, 0
            values, q, image = values[certified:], q[:, certified:], image[:, certified:]
        # The unwanted spectrum lies between 0 and the smallest value of the block.
        half = max(values[-1], 1e-6 * values[0], np.finfo(float).tiny) / 2
        top, last_wanted = (max(values[k] / half - 1, 1.0) for k in (0, wanted - len(largest) - 1))
        degree = int(np.clip(np.log(SPREAD) / max(np.arccosh(top) - np.arccosh(last_wanted), 1e-3), 1, DEGREE))
        # Chebyshev recurrence, scaled so that the largest value grows to 1; ``image`` gives its first step.
        sigma = first = 1 / top
        before, q = q, (image - half * q) * (sigma / half)
        for _ in range(degree - 1):
            sigma, last = 1 / (2 / first - sigma), sigma
            before, q = q, (deflated(q) - half * q) * (2 * sigma / half) - sigma * last * before
        q = np.linalg.qr(q - done @ (done.T @ q))[0]


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of ``rows`` (from :func:`usable_rows`) to at most ``components`` dimensions.

    Components without variance are left out: one row, or rows that are all
    equal, have none. No rows give an empty whitening.
    """
    vectors = rows.select(vector)
    n, sums = _column_sums(vectors)
    width = len(sums)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    blocks = _centred_blocks(vectors, n, sums)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((float(np.square(np.frombuffer(block.as_buffer(), np.float64)).sum())
                     for batch in batches for block in batch.column(0)), 0.0)
        yield pa.RecordBatch.from_pydict({"total": [total]})

    total = blocks.mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / n
    if not total:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    product = _products(blocks, n, width)
    variances, axes = leading_eigenpairs(product, width, components)
    varied = variances > 1e-12 * total
    variances, axes = variances[varied], axes[:, varied]
    scaled = axes / np.sqrt(variances)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max())
    return Whitening(n, sums, axes, variances, total, error)


def whitened(rows: DataFrame, model: Whitening, vector: str = "embedding", out: str = "whitened") -> DataFrame:
    """``rows`` with ``out``: the coordinates of each vector along the components, with unit variance.

    ``rows`` are usable rows with vectors as wide as those the model was fitted on.
    A column already named ``out`` is replaced.
    """
    rows = rows.drop(out)
    schema = StructType([*rows.schema.fields, StructField(out, ArrayType(DoubleType()))])
    at, scaled = rows.columns.index(vector), model.axes / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            flat = (_centred(batch.column(at), model.n, model.sums) @ scaled).ravel()
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                                             names=schema.names)

    return rows.mapInArrow(project, schema)
