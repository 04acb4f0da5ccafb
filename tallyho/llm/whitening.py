"""Whitened principal components of embedding vectors.

The covariance matrix comes from exact integer sums over all distinct vectors. It is a square of the
vectors' width, so its components are found on the driver by spectral divide and conquer: the polar
factor of the matrix, shifted to lie among its eigenvalues, is +1 on the subspace above the shift and
-1 below it. Its projectors split the matrix in two smaller ones, and so on down to single directions.
The few directions wanted are then sent to the tasks, which whiten every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPS = np.finfo(float).eps

#: Whole numbers up to this size have exact products in double precision, if few enough are added up.
EXACT = 1 << 53


def dense(column: pa.Array) -> np.ndarray:
    """Matrix with a row per list; shorter lists end in zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max(initial=0))), values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


class Moments(NamedTuple):
    """Number of vectors, their sum per dimension and the sum of their outer products, all exact."""

    n: int
    sums: list[int]
    products: list[list[int]]

    def covariance(self) -> np.ndarray:
        """Covariance with divisor n, rounded once from exact numerators."""
        entries = [(self.n * p - a * b) / self.n**2 for row, a in zip(self.products, self.sums) for p, b in zip(row, self.sums)]
        return np.array(entries, float).reshape(len(self.sums), -1 if self.sums else 0)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sum of outer products of the rows of `x`, as Python integers."""
    most = max(1, int(np.abs(x).max(initial=0)))
    rows = EXACT // most**2
    if not rows:
        return x.astype(object).T @ x.astype(object)
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for start in range(0, len(x), rows):
        part = x[start:start + rows].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per entry (i, j) of a task's sums; j is -1 for plain sums, i as well for the count."""
    totals: dict[tuple[int, int], int] = {}
    for batch in batches:
        x = dense(batch.column(0))
        with_count = np.vstack([_products(x), x.astype(object).sum(axis=0)[None, :]]) if x.size else np.zeros((1, 0), object)
        totals[-1, -1] = totals.get((-1, -1), 0) + len(x)
        for i in range(x.shape[1]):
            totals[i, -1] = totals.get((i, -1), 0) + with_count[-1, i]
            for j in range(i + 1):
                totals[i, j] = totals.get((i, j), 0) + with_count[i, j]
    keys = list(totals)
    yield pa.RecordBatch.from_arrays([
        pa.array([i for i, _ in keys], pa.int32()), pa.array([j for _, j in keys], pa.int32()),
        pa.array([Decimal(int(totals[k])) for k in keys], pa.decimal128(38, 0))], names=["i", "j", "value"])


def moments(vectors: DataFrame) -> Moments:
    """Exact sums over the only column of `vectors`, an array of whole numbers.

    Only sums leave the tasks: as many numbers as the square of the vectors' width.
    """
    parts = vectors.mapInArrow(_add_up, "i int, j int, value decimal(38,0)")
    found = {(r.i, r.j): int(r.value) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    width = 1 + max((i for i, _ in found), default=-1)
    return Moments(found.get((-1, -1), 0), [found[i, -1] for i in range(width)],
                   [[found[max(i, j), min(i, j)] for j in range(width)] for i in range(width)])


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    `low` bounds the smallest singular value from below; six or seven steps bring it to 1. Each
    step uses a QR decomposition, so that a nearly singular matrix does no harm.
    """
    d = len(a)
    x, low = a / np.linalg.norm(a), EPS
    while abs(1 - low) > 4 * EPS:
        e = (4 * (1 - low**2) / low**4) ** (1 / 3)
        p = np.sqrt(1 + e) + np.sqrt(8 - 4 * e + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + e))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(d)]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:d] @ basis[d:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
    return x @ (3 * np.eye(d) - x @ x) / 2


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift; None if all eigenvalues are equal."""
    d, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(d))
    start = np.random.default_rng(d).standard_normal((d, d))
    for nudge in (0, 1e-3, -1e-3, 1e-5, -1e-5):  # a shift that is itself an eigenvalue splits nothing
        sign = polar_factor(a - (middle + nudge * spread) * np.eye(d))
        rank = (d + np.trace(sign)) / 2
        above = round(rank)
        if abs(rank - above) < 1e-8 and 0 < above < d:
            projector = (sign + np.eye(d)) / 2
            basis = np.linalg.qr(projector @ start[:, :above])[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :above], basis[:, above:]
    return None


def components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    size = np.linalg.norm(a)
    found: list[np.ndarray] = []
    waiting = [np.eye(len(a))]  # the subspace of the greatest eigenvalues comes last
    while waiting and len(found) < count:
        basis = waiting.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        flat = np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part))) <= len(a) * EPS * size
        halves = None if flat else _split(part)
        if halves is None:
            found += list(basis.T)
        else:
            waiting += [basis @ halves[1], basis @ halves[0]]
    vectors = np.array(found).reshape(-1, len(a))
    values = np.einsum("ij,jk,ik->i", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[order]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Per row the exact sum over dimensions of (n * x - sums) squared."""
    widest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    kind = np.int64 if len(sums) * widest**2 < 1 << 63 else object
    return ((n * x.astype(kind) - np.array(sums, kind)) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """The first `count` whitened components of every vector, fitted on the distinct vectors.

    `vectors` has `id` and `vector` (array of whole numbers); other columns are ignored. Returns per
    vector and component: id, component (from 1, by falling variance), n (distinct vectors), deviation
    (exact sum of (n * x - sum)^2; decimal, null beyond 38 digits), whitened, explained (share of all
    variance) and identity_error (how far the whitened components' covariance is from the identity).

    Null vectors and vectors holding a null are left out, repeated rows all kept. Shorter vectors count
    as if they ended in zeros. Directions without variance are no components, so the result is
    empty where all vectors are equal. Components of equal variance come in any rotation.
    """
    vectors = vectors.select("id", "vector").where("vector is not null and not exists(vector, x -> x is null)")
    fit = moments(vectors.select("vector").distinct())
    covariance = fit.covariance()
    total = float(np.trace(covariance))
    values, directions = components(covariance, count) if total > 0 else (np.zeros(0), np.zeros((0, len(covariance))))
    real = values > len(covariance) * EPS * total
    values, scaled = values[real], directions[real] / np.sqrt(values[real])[:, None]
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0))
    mean = np.array([s / fit.n for s in fit.sums])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = dense(batch.column(1))
            x = np.pad(x, ((0, 0), (0, len(mean) - x.shape[1])))
            deviations = [Decimal(v) if v < 10**38 else None for v in _deviations(x, fit.n, fit.sums)]
            white = (x - mean) @ scaled.T
            offsets = np.arange(len(x) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviations, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))], names=["id", "deviation", "white"])

    schema = f"id {vectors.schema['id'].dataType.simpleString()}, deviation decimal(38,0), white array<double>"
    explained = F.array(*[F.lit(float(v / total)) for v in values]).cast("array<double>")
    return (vectors.mapInArrow(apply, schema).select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four whitened components of every embedding, its entries taken as whole 256ths."""
    vectors = (spark.read.parquet(f"{data_dir}/embeddings.parquet")
               .where("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or "
                      "abs(x) = double('infinity'))")
               .select(F.col("vec_id").alias("id"),
                       F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector")))
    return whiten(vectors).withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
