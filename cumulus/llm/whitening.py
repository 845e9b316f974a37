"""Whitening of embeddings: uncorrelated components of equal variance.

Tasks add up the vectors, then the products of their centred entries, so only
sums of the size of one covariance matrix leave them. Its leading eigenvalues are
found from a tridiagonal form by counting sign changes, their vectors by inverse
iteration, and every vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.storage import stored


@dataclass(frozen=True)
class Whitening:
    """Leading components of a set of vectors.

    values, vectors: eigenvalues, falling, and their unit vectors as columns; the
    largest entry of each is positive. Components without variance are left out.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        return (x - self.mean) @ self.vectors / np.sqrt(self.values)


# ---- eigenvalues of a symmetric matrix ------------------------------------------

def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``,
    and the Householder reflections that lead to it."""
    a, mirrors = a.copy(), []
    for k in range(len(a) - 2):
        v = np.zeros(len(a))
        v[k + 1:] = a[k + 1:, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        length = np.linalg.norm(v)
        if length:
            v /= length
            p = a @ v
            w = 2 * (p - (v @ p) * v)
            a -= np.outer(w, v) + np.outer(v, w)
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``at``: negative pivots of T - at."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate(([0.0], off ** 2))
    pivot, below = np.ones(len(at)), np.zeros(len(at), int)
    for d, s in zip(diagonal, squares):
        pivot = d - at - s / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each bisected to neighbouring doubles."""
    around = np.abs(np.concatenate((off, [0]))) + np.abs(np.concatenate(([0], off)))
    low = np.full(k, (diagonal - around).min())
    high = np.full(k, np.nextafter((diagonal + around).max(), np.inf))
    wanted = len(diagonal) - 1 - np.arange(k)  # eigenvalues below the one sought
    for _ in range(2000):
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = count_below(diagonal, off, middle) > wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    return low


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, shift: float,
                      right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges. A pivot of
    zero, which an exact eigenvalue brings, is replaced by a tiny one."""
    n = len(diagonal)
    tiny = np.finfo(float).eps * (max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0)
    rows = np.zeros((n, 3))  # each row from its own column on
    rows[:, 0] = diagonal - shift
    rows[:-1, 1] = off
    b = right.copy()
    for i in range(n - 1):
        below = np.array([off[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            b[i], b[i + 1] = b[i + 1], b[i]
        if abs(rows[i, 0]) < tiny:
            rows[i, 0] = tiny
        factor = below[0] / rows[i, 0]
        rows[i + 1, :2] = below[1:] - factor * rows[i, 1:]
        rows[i + 1, 2] = 0.0
        b[i + 1] -= factor * b[i]
    if abs(rows[-1, 0]) < tiny:
        rows[-1, 0] = tiny
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        x[i] = (b[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / rows[i, 0]
    return x[:n]


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors.

    Eigenvalues close together make a cluster, whose vectors inverse iteration
    alone would leave near parallel; each is made orthogonal to those before it.
    """
    diagonal, off, mirrors = tridiagonal(a)
    values = leading_values(diagonal, off, k)
    close = 1e-3 * np.abs(values).max(initial=0)
    found = np.zeros((len(a), k))
    start, random = 0, np.random.default_rng(1)
    for j in range(k):
        if j and values[j - 1] - values[j] > close:
            start = j
        x = random.standard_normal(len(a))
        for _ in range(5):
            x = solve_tridiagonal(diagonal, off, values[j], x / np.linalg.norm(x))
            x /= np.abs(x).max()
            for _ in range(2):
                x -= found[:, start:j] @ (found[:, start:j].T @ x)
        found[:, j] = x / np.linalg.norm(x)
    for v in reversed(mirrors):
        found -= 2 * np.outer(v, v @ found)
    found *= np.sign(found[np.abs(found).argmax(axis=0), np.arange(k)])
    return values, found


# ---- sums over all vectors --------------------------------------------------------

def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed(vectors: DataFrame, column: str, size: int, part: Callable[[np.ndarray], np.ndarray],
           kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``part`` gives for a matrix of some of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(matrix(batch.column(0), size))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    rows = (vectors.select(column).mapInArrow(add, f"at long, value {kind}")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
    return np.array([r["value"] for r in rows])


def fit_whitening(vectors: DataFrame, column: str, size: int, k: int = 16) -> Whitening | None:
    """Components of the vectors in ``column``: arrays of ``size`` long integers, without
    nulls. None if there is no vector. The sums are exact; the covariance has the
    number of vectors as its divisor and is centred before multiplying."""
    n = vectors.count()
    if not n:
        return None
    sums = summed(vectors, column, size, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return x.T @ x

    covariance = summed(vectors, column, size, products).reshape(size, size) / n
    values, components = leading_components((covariance + covariance.T) / 2, min(k, size))
    trace = float(np.trace(covariance))
    real = values > trace * size * np.finfo(float).eps
    return Whitening(n, sums, values[real], components[:, real], trace)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Largest distance of the whitened vectors' covariance from the identity."""
    def products(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return y.T @ y

    k = len(model.values)
    if not k:
        return 0.0
    covariance = summed(vectors, column, len(model.sums), products).reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max())


def project(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``df`` with ``whitened``, an array with one entry per component, and ``deviation``,
    the exact sum of the squares of n * x - sums. A sum beyond 64 bits stops the job."""
    size = len(model.sums)
    others = F.struct(*[F.col(c) for c in df.columns if c not in ("whitened", "deviation")])

    @F.pandas_udf("struct<deviation:long,whitened:array<double>>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for lists in batches:
            x = np.array(lists.tolist(), np.int64).reshape(-1, size)
            apart = model.n * x - model.sums
            if (apart.astype(float) ** 2).sum(axis=1).max(initial=0) > 9e18:
                raise OverflowError("a deviation exceeds 64 bits")
            yield pd.DataFrame({"deviation": (apart ** 2).sum(axis=1),
                                "whitened": list(model.project(x))})

    return df.select(others.alias("row"), place(column).alias("at")).select("row.*", "at.*")


def whitened_vectors(df: DataFrame, vector: str = "embedding", k: int = 16, steps: int = 64,
                     origin: int = 1_000_000) -> DataFrame:
    """``df`` without its vectors, with ``whitened`` (array), ``deviation``, ``n``,
    ``explained`` (array, share of each component in the variance) and ``identity_error``.

    Entries are counted in steps of 1 / ``steps`` from ``origin``, so that sums over
    any number of tasks are exact. The components are fitted on every different
    vector once; copies weigh nothing. Rows whose vector is null, or has null or
    non-finite entries, are left out, as are vectors of another than the most common
    length (the shorter one on a tie). Repeated rows stay. Existing columns of the new
    names are replaced. Vectors that are all equal have no components.
    """
    value = F.col(vector).cast("array<double>")
    sound = F.col(vector).isNotNull() & F.forall(
        value, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    made = {"whitened": "array<double>", "deviation": "long", "n": "long",
            "explained": "array<double>", "identity_error": "double"}
    names = [F.col(c) for c in df.columns if c != vector and c not in made]
    rows = df.where(sound & (F.size(vector) > 0)).select(
        F.struct(*names).alias("row"),
        F.transform(value, lambda c: F.floor(c * steps) + origin).alias("x"))
    sizes = rows.groupBy(F.size("x").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return rows.select("row.*", *[F.lit(None).cast(t).alias(c) for c, t in made.items()])
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    different = stored(rows.select("x").distinct(), "different_vectors")
    model = fit_whitening(different, "x", size, k)
    shares = F.array(*[F.lit(float(v)) for v in model.values / (model.trace or 1.0)])
    return project(rows, "x", model).select(
        "row.*", "whitened", "deviation", F.lit(model.n).cast("long").alias("n"),
        shares.cast("array<double>").alias("explained"),
        F.lit(identity_error(different, "x", model)).alias("identity_error"))
