"""Whitening of embeddings: uncorrelated components of equal variance.

Spark adds up one small covariance matrix, as wide as a vector is long.  Its leading
eigenvalues are found by slicing the spectrum: the positive pivots of the shifted
matrix's LDLᵀ factors count the eigenvalues above the shift, so bisection encloses
each one alone.  Rayleigh quotient iteration then converges within a few steps, and two
more counts certify that the value found is the one with that number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import usable

COMPONENTS = 32
UNITS = 64
OFFSET = 1_000_000
BISECTIONS = 8
MOST_STEPS = 30
MOMENTS = "width int, place int, n long, total double, mean array<double>, products array<double>"


# ------------------------------------------------------------ vectors as numbers


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: its rows' positions, and the vectors as a matrix of doubles."""
    lengths = column.value_lengths().to_numpy()
    for width in np.unique(lengths):
        rows = np.flatnonzero(lengths == width)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), width)


def whole_units(vectors: np.ndarray) -> np.ndarray:
    """Components in whole 64ths, without the offset that all of them share."""
    return np.floor(UNITS * vectors)


# ------------------------------------------------------------ covariance


def _merge(a: tuple | None, b: tuple) -> tuple:
    """Rows, sums, means and centred products of two sets of rows together."""
    if a is None:
        return b
    n, apart = a[0] + b[0], b[2] - a[2]
    return n, a[1] + b[1], a[2] + apart * (b[0] / n), a[3] + b[3] + np.outer(apart, apart) * (a[0] * b[0] / n)


def moments(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray | None]) -> dict[int, tuple]:
    """(rows, sums, means, centred products) of ``values(matrix)`` for each width that occurs.

    Every batch is centred on its own mean before it is multiplied.  A task gives one row
    a dimension, whatever it read, and each dimension's rows are merged apart.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple] = {}
        for batch in batches:
            for _, matrix in matrices(batch.column("embedding")):
                x = values(matrix)
                if x is None:
                    continue
                mean = x.mean(0)
                own = (len(x), x.sum(0), mean, (x - mean).T @ (x - mean))
                found[x.shape[1]] = _merge(found.get(x.shape[1]), own)
        for width, (n, total, mean, products) in found.items():
            columns = [[width] * width, range(width), [n] * width, total, [mean] * width, list(products)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], names)

    def merge(rows: pa.Table) -> pa.Table:
        """One dimension's row of the centred products over all tasks."""
        place, n = rows["place"][0].as_py(), rows["n"].to_numpy()
        means, products = (np.stack(rows[c].to_pylist()) for c in ("mean", "products"))
        mean = n @ means / n.sum()
        apart = means - mean
        product = products.sum(0) + (n * apart[:, place]) @ apart
        columns = [[rows["width"][0].as_py()], [place], [int(n.sum())], [rows["total"].to_numpy().sum()], [mean], [product]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, schema)], names)

    names = ["width", "place", "n", "total", "mean", "products"]
    schema = [pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
    partial = vectors.select("embedding").mapInArrow(add_up, MOMENTS)
    rows = partial.groupBy("width", "place").applyInArrow(merge, MOMENTS).collect()
    found = {}
    for width in {r["width"] for r in rows}:
        own = sorted((r for r in rows if r["width"] == width), key=lambda r: r["place"])
        found[width] = (own[0]["n"], np.array([r["total"] for r in own]), np.array(own[0]["mean"]), np.array([r["products"] for r in own]))
    return found


# ------------------------------------------------------------ eigenvalues


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and its neighbour of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        column = a[k + 1 :, k]
        mirror = column.copy()
        mirror[0] += np.copysign(np.linalg.norm(column), column[0])
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror /= size
        a[k + 1 :, k] -= 2 * mirror * (mirror @ column)
        rest = a[k + 1 :, k + 1 :]
        across = rest @ mirror
        across -= mirror * (mirror @ across)
        rest -= 2 * (np.outer(mirror, across) + np.outer(across, mirror))
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix's LDLᵀ factors."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.r_[0.0, beside**2]
    pivot, count = np.ones(len(shifts)), np.zeros(len(shifts), int)
    for d, square in zip(diagonal, squares):
        pivot = d - shifts - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot > 0
    return count


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns; those without variance are left out.

    Equal eigenvalues can't be told apart; their vectors are chosen at right angles.
    """
    width = len(matrix)
    diagonal, beside = tridiagonal(matrix)
    reach = np.abs(np.r_[beside, 0.0]) + np.abs(np.r_[0.0, beside])
    size = float((np.abs(diagonal) + reach).max(initial=0.0))
    numbers = np.arange(1, min(most, width) + 1)
    if size == 0:
        return np.empty(0), np.empty((width, 0))
    low, high = np.full(len(numbers), -1.01 * size), np.full(len(numbers), 1.01 * size)
    above = lambda shifts: count_above(diagonal, beside, shifts)
    error = 8 * width * np.finfo(float).eps * size

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        higher = above(middle) >= numbers[which]
        low[which], high[which] = np.where(higher, middle, low[which]), np.where(higher, high[which], middle)

    # Until each eigenvalue is alone between its bounds, or too close to another to part them.
    while len(crowded := np.flatnonzero((above(low) - above(high) > 1) & (high - low > error))):
        halve(crowded)

    values, vectors = np.empty(len(numbers)), np.empty((width, len(numbers)))
    draw = np.random.default_rng(0)
    for k in range(len(numbers)):
        before = vectors[:, :k]
        while True:
            value, vector = _rayleigh(matrix, (low[k] + high[k]) / 2, draw.standard_normal(width), before, error)
            certain = above(np.array([value - error, value + error]))
            if certain[0] > k >= certain[1]:
                break
            if high[k] - low[k] <= error / 4:
                raise ArithmeticError(f"eigenvalue {k + 1} could not be certified")
            for _ in range(BISECTIONS):
                halve(np.array([k]))
        values[k], vectors[:, k] = value, vector
    kept = values > error
    return values[kept], vectors[:, kept]


def _rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, before: np.ndarray, error: float) -> tuple[float, np.ndarray]:
    """The eigenvalue that Rayleigh quotient iteration reaches from a shift, at right angles to earlier vectors."""
    unit = np.eye(len(matrix))

    def step(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * unit, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + error) * unit, vector)
        vector = vector / np.linalg.norm(vector)
        vector = vector - before @ (before.T @ vector)
        return vector / np.linalg.norm(vector)

    # Two steps with the shift held turn a random start towards the eigenvector nearest to it.
    vector = step(shift, step(shift, vector))
    value = vector @ matrix @ vector
    for _ in range(MOST_STEPS):
        if np.linalg.norm(matrix @ vector - value * vector) <= error / 8:
            break
        vector = step(value, vector)
        value = vector @ matrix @ vector
    return float(value), vector


# ------------------------------------------------------------ whitening


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of all vectors: their number and sums, and the leading components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, in exact whole numbers."""
        return self.n * (whole_units(vectors).astype(np.int64) + OFFSET) - self.sums

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all vectors that are whole and finite; None if there are none.

    Where lengths differ, the most frequent one counts (the longer of equally frequent ones).
    """
    found = moments(vectors.filter(usable(F.col("embedding"))), whole_units)
    if not found:
        return None
    width = max(found, key=lambda w: (found[w][0], w))
    n, totals, _, products = found[width]
    covariance = (products + products.T) / (2 * n)
    variances, directions = leading_eigenvectors(covariance, components)
    # Sums of whole numbers below 2^53 are exact in doubles.
    sums = np.array([int(t) + OFFSET * n for t in totals], np.int64)
    return Whitening(n, sums, variances, directions, float(np.trace(covariance)))


def _squares(deviations: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row, None where it passes a long."""
    if int(np.abs(deviations).max(initial=0)) ** 2 * deviations.shape[1] < 2**63:
        return (deviations**2).sum(1).tolist()
    exact = [sum(int(d) ** 2 for d in row) for row in deviations]
    return [x if x < 2**63 else None for x in exact]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): each vector's components with variance 1 and no correlation.

    ``deviation`` is the sum of squares of ``n`` times the distance from the mean, null
    where it passes a long.  Vectors that are null, not finite or of another length are left out.
    """
    width = len(model.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("embedding")):
                apart = model.deviations(matrix)
                whitened = pa.array(list(model.whiten(apart)), pa.list_(pa.float64()))
                ids = batch.column("vec_id").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, pa.array(_squares(apart), pa.int64()), whitened], ["vec_id", "deviation", "whitened"])

    whole = vectors.filter(usable(F.col("embedding")) & (F.size("embedding") == width)).select("vec_id", "embedding")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(apply, f"vec_id {kind}, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity, at its worst entry."""
    same = len(model.sums)
    found = moments(
        vectors.filter(usable(F.col("embedding"))), lambda x: model.whiten(model.deviations(x)) if x.shape[1] == same else None
    )
    (n, _, _, products), = found.values()
    return float(np.abs(products / n - np.eye(len(products))).max())


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): a row for each vector and component.

    Components come by falling variance; those without variance are left out, so
    equal vectors give no rows.  Repeated rows count and return like any other.
    """
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, model)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened"))
    return rows.select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("_place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
