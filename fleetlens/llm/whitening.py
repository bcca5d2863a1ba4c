"""Whiten embeddings: project them on their leading principal components, each with unit variance.

Spark adds up the covariance of all distinct vectors; what is left to solve has the width of one
vector. A Sturm count on the tridiagonal form tells how many eigenvalues lie above any value, which
places an interval around the wanted ones. Contour integration (FEAST) then finds them: solves with
the covariance shifted by points of a circle around the interval, weighted by quadrature, project a
random block onto the wanted eigenvectors, and Rayleigh-Ritz extracts these from the block. The count
of the interval verifies that none is missing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.workspace import cut_lineage

STEPS = 256  # grid steps per unit: components are rounded down to the grid, so that sums are exact
QUADRATURE = 8  # points on the upper half of the contour; the lower half mirrors them
EPSILON = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``matrix`` (Householder)."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (length := np.linalg.norm(v)) > 0:
            v /= length
            a[i + 1 :, i:] -= 2 * np.outer(v, v @ a[i + 1 :, i:])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each of ``values``: the positive pivots of the shifted matrix."""
    found, pivot = np.zeros(len(values), np.int64), np.ones(len(values))
    for d, o in zip(diagonal.tolist(), [0.0, *off.tolist()], strict=True):
        pivot = d - values - o * o / pivot
        pivot[pivot == 0] = -1e-300
        found += pivot > 0
    return found


def rough_eigenvalues(diagonal: np.ndarray, off: np.ndarray) -> np.ndarray:
    """The eigenvalues of a tridiagonal matrix, falling, each found by bisection to about twelve digits."""
    width = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    low, high = np.full(len(diagonal), -width), np.full(len(diagonal), width)
    for _ in range(40):
        middle = (low + high) / 2
        above = count_above(diagonal, off, middle) > np.arange(len(diagonal))
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def leading_eigenpairs(matrix: np.ndarray, wanted: int, seed: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out. If the interval's count
    and the eigenvalues found in it disagree, an error is raised.
    """
    width = len(matrix)
    scale = float(np.trace(matrix))
    if scale <= 0:
        return np.zeros(0), np.zeros((width, 0))
    matrix = matrix / scale
    form = tridiagonal(matrix)
    rough = np.append(rough_eigenvalues(*form), -1.0)
    inside = min(wanted, width)
    while rough[inside - 1] - rough[inside] < 1e-6:  # the contour may not cut through a group of equal ones
        inside += 1
    low, high = (rough[inside - 1] + rough[inside]) / 2, rough[0] + (rough[0] - rough[inside]) / 2
    expected = -np.diff(count_above(*form, np.array([low, high])))[0]

    centre, radius = (high + low) / 2, (high - low) / 2
    at, weights = np.polynomial.legendre.leggauss(QUADRATURE)
    turns = radius * np.exp(1j * np.pi / 2 * (1 - at))
    block = np.random.default_rng(seed).standard_normal((width, min(width, 2 * inside + 4)))
    before = np.inf
    while True:
        parts = (w / 2 * (t * np.linalg.solve((centre + t) * np.eye(width) - matrix, block)).real for t, w in zip(turns, weights, strict=True))
        block, _ = np.linalg.qr(sum(parts))
        small = block.T @ matrix @ block
        values, mixes = np.linalg.eigh((small + small.T) / 2)  # Rayleigh-Ritz
        block = block @ mixes
        found = (values > low) & (values < high)
        left = np.abs(matrix @ block[:, found] - block[:, found] * values[found]).max(initial=0)
        if left <= 4 * EPSILON or left >= before / 2:
            break
        before = left
    if found.sum() != expected or left > 1e-12:
        raise ArithmeticError(f"the interval holds {expected} eigenvalues, but {found.sum()} were found, within {left}")
    order = np.argsort(-values[found], kind="stable")[:wanted]
    values, vectors = values[found][order], block[:, found][:, order]
    some = values > width * EPSILON
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values[some] * scale, vectors[:, some]


@dataclass
class Whitening:
    """The fit for vectors of one length: ``n`` distinct ones with their sums, and the components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.directions / np.sqrt(self.variances))


def on_grid(embedding: str | Column) -> Column:
    """Components as whole grid steps, rounded down."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * float(STEPS)))


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per vector length of a batch: the length, its rows' places and their vectors ``x``."""
    lengths = pc.list_value_length(batch["x"]).to_numpy()
    for width in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == width)
        yield width, at, batch["x"].take(pa.array(at)).flatten().to_numpy().reshape(len(at), width)


def added_up(rows: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sum over all vectors, per length, of an array that ``measure`` computes batch by batch.

    Every task adds up its own vectors. As many tasks as the square root of their number add
    up these arrays, so that neither one of them nor the driver receives more than that many.
    """
    schema = pa.schema([("width", pa.int32()), ("total", pa.list_(pa.int64() if kind == "long" else pa.float64()))])
    written = f"width int, total array<{kind}>"

    def written_out(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"width": w, "total": s.tolist()} for w, s in sums.items()], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, x in matrices(batch):
                sums[width] = sums.get(width, 0) + measure(width, x).ravel()
        yield written_out(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, total in zip(batch["width"].to_pylist(), batch["total"], strict=True):
                sums[width] = sums.get(width, 0) + total.values.to_numpy()
        yield written_out(sums)

    parts = rows.select("x").mapInArrow(run, written).repartition(math.isqrt(rows.rdd.getNumPartitions()) + 1)
    sums = {}
    for width, total in zip(*parts.mapInArrow(add, written).toArrow().to_pydict().values(), strict=True):
        sums[width] = sums.get(width, 0) + np.array(total)
    return sums


def fit_whitening(vectors: DataFrame, components: int = 4) -> dict[int, Whitening]:
    """Fit the whitening of ``vectors`` (``x``, whole grid steps) for each vector length; equal vectors count once."""
    rows = cut_lineage(vectors.select("x").distinct())
    sums = added_up(rows, lambda _, x: np.append(x.sum(axis=0), len(x)), "long")
    means = {width: total[:-1] / total[-1] for width, total in sums.items()}
    spread = added_up(rows, lambda width, x: (x - means[width]).T @ (x - means[width]), "double")
    fits = {}
    for width, total in sums.items():
        covariance = spread[width].reshape(width, width) / total[-1]
        values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
        fits[width] = Whitening(int(total[-1]), total[:-1], values, directions, float(np.trace(covariance)))
    if not any(len(f.variances) for f in fits.values()):
        return fits

    def whitened(width: int, x: np.ndarray) -> np.ndarray:
        y = fits[width].project(x)
        return np.vstack([y.T @ y, y.sum(axis=0)])

    for width, total in added_up(rows, whitened, "double").items():
        fit, k = fits[width], len(fits[width].variances)
        total = total.reshape(k + 1, k) / fit.n
        fit.identity_error = float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max(initial=0))
    return fits


def whiten_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project all ``vectors`` (``vec_id, embedding``) on their leading principal components.

    Components are first rounded down to steps of 1/256. Covariance and means are those of the
    distinct vectors. Returns one row per vector and component (from 1, by falling variance):
    ``vec_id, component, n`` (distinct vectors), ``deviation`` (exact squared distance of ``n``
    times the vector from the sum of all), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    Null and empty vectors and those with null or non-finite components are left out. Repeated
    rows each get their result. Vectors of different length are fitted apart. Components
    without variance are left out, so equal vectors alone, or an empty table, give no rows.
    Other columns are ignored.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)
    rows = vectors.where(usable).select("vec_id", on_grid("embedding").alias("x"))
    fits = fit_whitening(rows, components)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at, x in matrices(batch):
                fit = fits[width]
                k = len(fit.variances)
                squares, products = (x * x).sum(axis=1).astype(object), (x @ fit.sums).astype(object)
                deviation = fit.n**2 * squares - 2 * fit.n * products + sum(s * s for s in fit.sums.tolist())
                columns = [
                    batch["vec_id"].take(pa.array(np.repeat(at, k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(len(at) * k, fit.n)),
                    pa.array(np.repeat(deviation, k), pa.decimal128(38, 0)),
                    pa.array(fit.project(x).ravel()),
                    pa.array(np.tile(fit.variances / fit.total, len(at))),
                    pa.array(np.full(len(at) * k, fit.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(
        project, f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )


def whiten_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings of a table folder on four components."""
    whitened = whiten_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
