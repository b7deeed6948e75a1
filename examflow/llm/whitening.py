"""Whiten embeddings: project them on their leading principal axes, each scaled to unit variance.

The axes come from subspace iteration with a Chebyshev filter. The covariance matrix is
never built: every pass over the data multiplies it with a thin block of directions, and
Spark adds up what the tasks find. A polynomial of such products damps the directions of
small variance, then a Rayleigh-Ritz step reads the axes off the block. This repeats until
the residual of every axis is down to rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.stored import store
from examflow.llm.vectors import as_matrix, in_steps, usable
from examflow.sources.tables import read_table

COMPONENTS = 16
FILTER_DEGREE = 10
BOUND_STEPS = 8
# Residual of an axis, as a share of the largest variance, at which it counts as exact.
EXACT = 1e-14
# Variances below this share of the largest one are taken for zero.
NO_VARIANCE = 1e-12
STEPS, OFFSET = 64, 1_000_000
LARGEST_ENTRY = 1 << 40


@dataclass(frozen=True)
class Centre:
    """Mean of whole-number vectors, kept as exact sums so that centring loses nothing."""

    count: int
    sums: tuple[int, ...]
    fill: int

    def centred(self, vectors: pa.Array) -> np.ndarray:
        whole = np.array([s // self.count for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.count / self.count for s in self.sums])
        return (as_matrix(vectors, len(self.sums), self.fill) - whole) - rest

    def deviations(self, vectors: pa.Array) -> list[int | None]:
        """Sum over dimensions of ``(count * x - sum)²``, exact; None where a long can't hold it."""
        matrix, sums = as_matrix(vectors, len(self.sums), self.fill), np.array(self.sums, dtype=object)
        largest = max(int(np.abs(matrix).max(initial=0)) * self.count, *map(abs, self.sums), 1)
        if largest < 1 << 62:
            apart = matrix * self.count - sums.astype(np.int64)
            if int(np.abs(apart).max(initial=0)) ** 2 * len(self.sums) < 1 << 63:
                return (apart * apart).sum(axis=1).tolist()
        exact = ((matrix.astype(object) * self.count - sums) ** 2).sum(axis=1)
        return [x if x < 1 << 63 else None for x in exact]


@dataclass(frozen=True)
class Whitening:
    """Axes (columns) with their variances, and how well the whitened vectors meet unit covariance."""

    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def summed(vectors: DataFrame, centre: Centre, part: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
    """Sum, over all vectors, the matrix that ``part`` makes of each centred batch.

    Each task adds up its own batches; Spark adds the tasks' matrices row by row, so the
    driver gets one matrix however many tasks there are.
    """
    names = [f"c{i}" for i in range(columns)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(centre.centred(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], ["i", *names])

    parts = vectors.mapInArrow(add_up, "i long, " + ", ".join(f"{c} double" for c in names))
    rows = parts.groupBy("i").agg(*(F.sum(c).alias(c) for c in names)).collect()
    return np.array([row[1:] for row in sorted(rows)])


def centre_of(vectors: DataFrame, column: str, fill: int) -> Centre:
    """Count and exact sums per dimension, all vectors being as long as the longest."""
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = as_matrix(batch.column(0), width, fill).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, width)), pa.array(np.append(batch.num_rows, sums).astype(np.int64))], ["i", "total"])

    sums = vectors.select(column).mapInArrow(add_up, "i long, total long")
    found = {i: int(total) for i, total in sums.groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
    return Centre(found.get(-1, 0), tuple(found.get(i, 0) for i in range(width)), fill)


def least_variance(multiply: Callable[[np.ndarray], np.ndarray], width: int) -> float:
    """A lower bound of the spectrum from a few Lanczos steps; never below zero."""
    draw = np.random.default_rng(7).standard_normal(width)
    basis, diagonal, beside = [draw / np.linalg.norm(draw)], [], []
    for _ in range(min(BOUND_STEPS, width)):
        after = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(float(after @ basis[-1]))
        for known in basis:
            after = after - (after @ known) * known
        beside.append(float(np.linalg.norm(after)))
        if beside[-1] <= NO_VARIANCE * max(diagonal):
            break
        basis.append(after / beside[-1])
    inner = np.diag(diagonal) + np.diag(beside[:len(diagonal) - 1], 1) + np.diag(beside[:len(diagonal) - 1], -1)
    return max(0.0, float(np.linalg.eigvalsh(inner)[0]) - beside[-1])


def filtered(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """Apply the Chebyshev polynomial that stays small on variances from ``low`` to ``high`` and grows above."""
    half, middle = (high - low) / 2, (high + low) / 2
    if half <= NO_VARIANCE * top or top <= high:
        return multiply(block)
    first = scale = half / (top - middle)
    before, now = block, (multiply(block) - middle * block) * (scale / half)
    for _ in range(FILTER_DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, 2 * (multiply(now) - middle * now) * (after / half) - scale * after * before
        scale = after
    return now


def leading_axes(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` eigenvectors of largest eigenvalue of a symmetric matrix known by its products.

    The block starts at twice the wanted size. Where the spectrum is so flat that a round
    gains less than a digit, the block doubles; at full width one Rayleigh-Ritz step is exact.
    """
    draw = np.random.default_rng(11)
    size = min(width, 2 * wanted)
    low = least_variance(multiply, width) if size < width else 0.0
    block, before = draw.standard_normal((width, size)), np.inf
    while True:
        block = np.linalg.qr(block)[0]
        product = multiply(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        apart = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        settled = apart <= 1e-11 * values[0] and apart > before / 2
        if size == width or apart <= EXACT * values[0] or settled:
            return values[:wanted], block[:, :wanted]
        if apart > before / 10:
            size = min(width, 2 * size)
            block = np.hstack([block, draw.standard_normal((width, size - block.shape[1]))])
        if size < width:
            block = filtered(multiply, block, low, float(values[-1]), float(values[0]))
        before = apart


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS, fill: int = 0) -> Whitening | None:
    """Fit the whitening of whole-number vectors, each distinct vector counting once.

    ``column`` holds arrays of longs without nulls; shorter ones are filled up with
    ``fill``. There are at most ``components`` axes, and none without variance. Returns
    None for an empty table.
    """
    distinct = store(vectors.select(column).distinct(), "distinct-vectors")
    centre = centre_of(distinct, column, fill)
    width = len(centre.sums)
    if not centre.count:
        return None
    whole = float(summed(distinct, centre, lambda y: np.array([[np.square(y).sum()]]), 1)[0, 0]) / centre.count if width else 0.0
    if whole <= 0:
        return Whitening(centre, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)

    def multiply(block: np.ndarray) -> np.ndarray:
        return summed(distinct, centre, lambda y: y.T @ (y @ block), block.shape[1]) / centre.count

    variances, axes = leading_axes(multiply, width, min(components, width))
    real = variances > NO_VARIANCE * variances[0]
    variances, axes = variances[real], axes[:, real]
    scaled = axes / np.sqrt(variances)
    spread = summed(distinct, centre, lambda y: (y @ scaled).T @ (y @ scaled), len(variances)) / centre.count
    return Whitening(centre, axes, variances, variances / whole, float(np.abs(spread - np.eye(len(variances))).max()))


def whiten(rows: DataFrame, column: str, key: str, fitted: Whitening) -> DataFrame:
    """Per row: ``key``, its exact ``deviation`` from the mean, and its ``whitened`` coordinates."""
    scaled = fitted.axes / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fitted.centre.centred(batch.column(1)) @ scaled
            edges = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fitted.centre.deviations(batch.column(1)), pa.int64()),
                 pa.ListArray.from_arrays(edges, pa.array(found.ravel()))], ["key", "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, column).mapInArrow(project, f"key {kind}, deviation long, whitened array<double>").withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every usable embedding, one row per component.

    Entries are first put on a grid of 1/64. Rows without a vector, or with a null or
    non-finite entry (or one beyond ``LARGEST_ENTRY``), are left out; repeated rows and rows without an id each get their own
    result. There are fewer than 16 components where the vectors vary in fewer directions.
    """
    rows = read_table(spark, folder, "embeddings").where(usable(F.col("embedding"), LARGEST_ENTRY))
    rows = rows.select("vec_id", in_steps(F.col("embedding"), STEPS, OFFSET).alias("x"))
    fitted = fit_whitening(rows, "x", fill=OFFSET)
    if fitted is None:
        fitted = Whitening(Centre(1, (), OFFSET), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    shares = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return whiten(rows, "x", "vec_id", fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.centre.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
