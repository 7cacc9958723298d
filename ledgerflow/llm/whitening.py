"""Whitening of vectors: their principal components, each scaled to unit variance.

Vectors are read as whole numbers of 1/256. The fit uses every distinct vector once, so copies don't bend it.
Tasks sum the distinct vectors, then the products of what is left after the mean is taken off; only these
sums, whose size depends on the dimension alone, reach the driver. There the scatter matrix V is factored as
L L' by Cholesky steps that always take the largest diagonal entry left. One-sided Jacobi rotations then make
the columns of L orthogonal: their squared norms are the eigenvalues of V, the normalised columns its
eigenvectors, small ones as exact as large ones.

Vectors that are null, empty or hold null or non-finite entries take no part, nor do those of another length
than most distinct vectors have (the longer length on a tie). A component without variance doesn't exist, so
equal vectors give no rows. Entries beyond 2**54 count as 2**54.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import slices, stored

STEPS = 256
ROWS_AT_ONCE = 2048
SAFE = 2.0**62
EXACT = pa.decimal128(38, 0)
NAMES = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def whole_numbers(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Usable rows of a vector column, their lengths, and all their entries as multiples of 1/256, rounded down."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    bad = np.bincount(owner, ~np.isfinite(entries), len(lengths)) > 0
    usable = (lengths > 0) & ~bad
    with np.errstate(over="ignore"):
        steps = np.clip(np.floor(entries[usable[owner]] * STEPS), -SAFE, SAFE)
    return np.flatnonzero(usable), lengths[usable], steps.astype(np.int64)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``x``: the distinct vectors as little-endian 64-bit whole numbers. Copies meet before they are shuffled."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS_AT_ONCE):
            _, lengths, steps = whole_numbers(batch.column(0))
            data, ends = steps.tobytes(), 8 * np.cumsum(lengths)
            rows = [data[end - 8 * n : end] for n, end in zip(lengths.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["x"])

    return vectors.select(F.col("embedding").cast("array<double>")).mapInArrow(step, "x binary").distinct()


def _summed(distinct: DataFrame, kind: str, add: Callable[[np.ndarray], np.ndarray]) -> dict[int, object]:
    """``add`` of every block of vectors, summed place by place over all tasks."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slices(batches, ROWS_AT_ONCE):
            if batch.num_rows:
                block = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8").reshape(batch.num_rows, -1)
                part = add(block)
                total = part if total is None else total + part
        if total is not None:
            values = pa.array(map(Decimal, total), EXACT) if total.dtype == object else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], names=["place", "total"])

    parts = distinct.mapInArrow(step, f"place int, total {kind}")
    return {row.place: row.total for row in parts.groupBy("place").agg(F.sum("total").alias("total")).collect()}


def _exact_sums(block: np.ndarray) -> np.ndarray:
    if np.abs(block).max() < SAFE / len(block):
        return block.sum(axis=0).astype(object)
    return block.astype(object).sum(axis=0)


def cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with L L' = ``scatter``, rows in the given order, one column per step while there is variance left."""
    left, columns = scatter.copy(), []
    least = np.diag(scatter).max(initial=0) * len(scatter) * np.finfo(float).eps
    for _ in range(len(scatter)):
        k = int(np.argmax(np.diag(left)))
        if left[k, k] <= least:
            break
        columns.append(left[:, k] / np.sqrt(left[k, k]))
        left -= np.outer(columns[-1], columns[-1])
        left[k] = left[:, k] = 0
    return np.array(columns).reshape(-1, len(scatter)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` after rotations of its columns, two at a time, until all are orthogonal.

    Each turn pairs all columns, every pair once in n - 1 steps, and rotates the pairs of a step together.
    """
    rows = factor.T.copy()
    n = len(rows) + len(rows) % 2
    rows = np.vstack([rows, np.zeros((n - len(rows), factor.shape[0]))])
    ring = np.arange(n)
    for _ in range(60):
        worst = 0.0
        for _ in range(n - 1):
            a, b = ring[: n // 2], ring[n // 2 :][::-1]
            x, y = rows[a], rows[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            scale = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * scale
            worst = max(worst, np.max(np.abs(xy[turn]) / scale[turn], initial=0))
            slope = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(slope, 1)), 0)
            cosine = 1 / np.hypot(tangent, 1)
            sine = cosine * tangent
            rows[a], rows[b] = cosine[:, None] * x - sine[:, None] * y, sine[:, None] * x + cosine[:, None] * y
            ring[1:] = np.roll(ring[1:], 1)
        if worst < 1e-14:
            break
    return rows[: factor.shape[1]].T


@dataclass
class Whitening:
    """``n`` distinct vectors with their exact ``sums`` per dimension, and the components of their covariance."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, block: np.ndarray) -> np.ndarray:
        return block - np.array([total / self.n for total in self.sums])

    def whitened(self, block: np.ndarray) -> np.ndarray:
        return self.centred(block) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, block: np.ndarray) -> list[int]:
        """Exact squared distances from the mean, in units of 1/n."""
        most = self.n * (float(np.abs(block).max(initial=0)) + max(map(abs, self.sums)) / self.n)
        kind = np.int64 if most**2 * len(self.sums) < SAFE else object
        apart = self.n * block.astype(kind) - np.array(self.sums, kind)
        return (apart * apart).sum(axis=1).tolist()


def fit(vectors: DataFrame, most: int = 4) -> Whitening | None:
    """The whitening of column ``embedding``, with at most ``most`` components; None where no vector is usable.

    Each component's largest entry is positive. The identity error is the largest entry of the whitened
    vectors' covariance that differs from the identity matrix.
    """
    distinct = stored(distinct_vectors(vectors), "distinct-vectors")
    sizes = distinct.groupBy(F.length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    distinct, n, width = distinct.where(F.length("x") == sizes["size"]), sizes["count"], sizes["size"] // 8
    sums = _summed(distinct, "decimal(38,0)", _exact_sums)
    model = Whitening(n, [int(sums[k]) for k in range(width)], np.zeros((width, 0)), np.zeros(0), 0.0)
    upper = np.triu_indices(width)

    def products(rows: np.ndarray) -> np.ndarray:
        return (rows.T @ rows)[np.triu_indices(rows.shape[1])]

    found = _summed(distinct, "double", lambda block: products(model.centred(block)))
    scatter = np.zeros((width, width))
    scatter[upper] = [found[k] / n for k in range(len(found))]
    scatter = np.triu(scatter) + np.triu(scatter, 1).T
    rotated = orthogonal_columns(cholesky(scatter))
    eigenvalues = (rotated**2).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:most]
    components = rotated[:, order] / np.sqrt(eigenvalues[order])
    components = components * np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(order))])
    model = Whitening(n, model.sums, components, eigenvalues[order], float(np.trace(scatter)))
    if len(order):
        means = _summed(distinct, "double", lambda block: model.whitened(block).sum(axis=0))
        middle = np.array([means[k] / n for k in range(len(order))])
        found = _summed(distinct, "double", lambda block: products(model.whitened(block) - middle))
        wanted = np.eye(len(order))[np.triu_indices(len(order))]
        model.identity_error = float(max(abs(found[k] / n - wanted[k]) for k in range(len(found))))
    return model


def whitened(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per usable vector and component of ``vec_id, embedding``; repeated rows stay, other columns go.

    ``deviation`` is the squared distance from the mean in units of 1/n, exact, and null beyond 38 digits.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, k = model.components.shape
        for batch in slices(batches, ROWS_AT_ONCE):
            rows, lengths, steps = whole_numbers(batch.column(1))
            block = steps[np.repeat(lengths == width, lengths)].reshape(-1, width)
            rows = np.repeat(rows[lengths == width], k)
            deviations = [Decimal(x) if x < 10**38 else None for x in model.deviations(block)]
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))),
                pa.array(np.full(len(rows), model.n)),
                pa.array(deviations, EXACT).take(pa.array(np.repeat(np.arange(len(block)), k))),
                pa.array(model.whitened(block).ravel()),
                pa.array(np.tile(model.eigenvalues / model.trace, len(block))),
                pa.array(np.full(len(rows), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=NAMES)

    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
    schema += "whitened double, explained double, identity_error double"
    if model is None or not len(model.eigenvalues):
        return rows.sparkSession.createDataFrame([], schema)
    return rows.mapInArrow(step, schema)
