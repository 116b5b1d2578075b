"""Whitening of embeddings along their leading principal components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import stored

#: Entries are compared and counted as whole multiples of 1 / SCALE.
SCALE = 256
#: Scaled entries from which doubles no longer tell neighbouring whole numbers apart.
_LARGEST = float(1 << 53)
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one, by reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = x @ x
        if size > 0:
            rest = a[k + 1 :, k + 1 :]
            p = rest @ x * (2 / size)
            q = p - x * (x @ p / size)
            rest -= np.outer(x, q) + np.outer(q, x)
            a[k + 1 :, k] -= x * (2 * (x @ a[k + 1 :, k]) / size)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the LDL' factors of the shifted matrix."""
    tiny = _EPS * _EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0.0) + 1e-300)
    pivot, count = 1.0, 0
    for d, e in zip((diagonal - shift).tolist(), [0.0, *(off * off).tolist()]):
        pivot = d - e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Counts of the eigenvalues above a shift bisect an interval until it holds
    the wanted one alone. Rayleigh quotient iteration then converges within it,
    cubically; a step that leaves the interval is answered with more bisection.
    A last pair of counts, just above and below the result, proves its number.
    Equal eigenvalues get orthogonal vectors. Directions without variance are
    left out, so there may be fewer than ``count``.
    """
    size = float(np.abs(matrix).sum(1).max(initial=0.0))
    values, vectors = [], np.zeros((0, len(matrix)))
    if not size:
        return np.zeros(0), vectors
    diagonal, off = tridiagonal(matrix)
    above = lambda shift: count_above(diagonal, off, shift)
    close = 16 * len(matrix) * _EPS * size
    start = np.random.Generator(np.random.PCG64(1)).standard_normal((count, len(matrix)))

    def solve(shift: float, x: np.ndarray) -> np.ndarray:
        for _ in range(2):  # once more, so that nothing of the earlier components comes back
            x = x - vectors.T @ (vectors @ x)
        try:
            x = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (shift + close) * np.eye(len(matrix)), x)
        x = x - vectors.T @ (vectors @ x)
        return x / np.linalg.norm(x)

    for k in range(min(count, len(matrix))):
        low, high = -close, size + close
        if above(close) <= k:
            break

        def halve() -> None:
            nonlocal low, high
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > k else (low, middle)

        while high - low > close and (above(low) > k + 1 or above(high) < k):
            halve()
        while True:
            shift, x = (low + high) / 2, start[k]
            for _ in range(2):
                x = solve(shift, x)
            for _ in range(8):
                shift = float(x @ matrix @ x)
                if np.linalg.norm(matrix @ x - shift * x) <= close or not low - close <= shift <= high + close:
                    break
                x = solve(shift, x)
            shift = float(x @ matrix @ x)
            settled = np.linalg.norm(matrix @ x - shift * x) <= close
            if settled and above(shift + 2 * close) <= k < above(shift - 2 * close):
                break
            if high - low <= close:
                raise ArithmeticError("an eigenvalue could not be separated to double precision")
            halve()
        x = solve(shift, x)
        values.append(float(x @ matrix @ x))
        vectors = np.vstack([vectors, x])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: distinct vectors, their sums, components (rows), eigenvalues, total variance, and how far
    the whitened vectors' covariance is from the identity."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of scaled vectors, one row each."""
        centred = x - np.array(self.sums, float) / self.n
        return centred @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (n * x - sums) squared; null where 64 bits can't hold one."""
        largest = (int(np.abs(x).max(initial=0)) * self.n + max(map(abs, self.sums), default=0)) ** 2 * max(x.shape[1], 1)
        kind = np.int64 if largest < 1 << 63 else object
        moved = x.astype(kind) * self.n - np.array(self.sums, kind)
        return [int(d) if d < 1 << 63 else None for d in (moved * moved).sum(1)]


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _covariance(fit: DataFrame, dims: int, n: int, centred, size: int) -> np.ndarray:
    """Covariance of ``centred(x)``, which gives ``size`` numbers a vector: every task sends its sums of products, and Spark adds them up."""
    rows, columns = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            c = centred(_matrix(batch.column("x"), dims))
            total += c.T @ c
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(total[rows, columns])], names=["i", "j", "v"])

    sums = fit.mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros((size, size))
    i, j, v = (sums.column(k).to_numpy() for k in range(3))
    out[i, j] = out[j, i] = v / n
    return out


def scaled(vector: Column) -> Column:
    """A vector as whole multiples of 1 / SCALE, rounded down; null if it is empty or has a null, non-finite or huge entry."""
    fits = lambda c: F.coalesce(F.abs(c.cast("double") * SCALE) < _LARGEST, F.lit(False))
    return F.when((F.size(vector) > 0) & F.forall(vector, fits), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long")))


def fit_whitening(vectors: DataFrame, dims: int, components: int = 4) -> Whitening | None:
    """Fit on every distinct vector ``x`` (arrays of ``dims`` longs), counted once; null if there is none."""
    fit = stored(vectors.select("x").distinct())
    every = [F.sum(F.get("x", i)) for i in range(dims)]
    n, *sums = fit.agg(F.count("*"), *every).first()
    if not n:
        return None
    mean = np.array(sums, float) / n
    covariance = _covariance(fit, dims, n, lambda x: x - mean, dims)
    values, found = leading_components(covariance, components)
    model = Whitening(n, sums, found, values, float(np.trace(covariance)))
    if not len(values):
        return model
    middle = model.project(np.zeros((1, dims)) + mean)
    reached = _covariance(fit, dims, n, lambda x: model.project(x) - middle, len(values))
    return Whitening(n, sums, found, values, model.trace, float(np.abs(reached - np.eye(len(values))).max()))


def whiten(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Every usable vector on the leading principal components, scaled to unit variance.

    Vectors are rounded down to multiples of 1/256. Mean and covariance take
    every distinct one once, so copies carry no weight. Left out are vectors
    that are null or empty, have a null, non-finite or huge entry, or are not
    of the commonest length (the longer one of two equally common).

    Returns a row per vector and component, numbered from 1 by falling
    variance: the id, ``component``, ``n`` (distinct vectors), ``deviation``
    (exact sum over dimensions of the squares of ``n`` times the entry minus
    the total; null beyond 64 bits), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error`` (largest difference between the whitened
    vectors' covariance and the identity). Directions without variance have no
    rows, so equal vectors alone, or an empty table, give none.
    """
    rows = embeddings.select(F.col(vec_id).alias("id"), scaled(F.col(vector)).alias("x")).where("x is not null")
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    kind = embeddings.schema[vec_id].dataType.simpleString()
    schema = f"`{vec_id}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    dims = common["dims"] if common else 0
    rows = rows.where(F.size("x") == dims)
    model = fit_whitening(rows, dims, components) if common else None
    if model is None or not len(model.values):
        return embeddings.sparkSession.createDataFrame([], schema)
    sent = embeddings.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        k = len(model.values)
        for batch in batches:
            x = _matrix(batch.column("x"), dims)
            take = np.repeat(np.arange(len(x)), k)
            every = lambda values: pa.array(np.tile(values, len(x)))
            columns = [
                batch.column("id").take(pa.array(take)),
                every(np.arange(1, k + 1, dtype=np.int32)),
                pa.array(np.full(len(take), model.n)),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(take)),
                pa.array(model.project(x).ravel()),
                every(model.values / model.trace),
                pa.array(np.full(len(take), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[vec_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
