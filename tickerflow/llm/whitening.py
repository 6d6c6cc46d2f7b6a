"""Embedding whitening: uncorrelated components of equal spread.

1. Tasks add up the vectors, and then the products of what is left after the mean is taken
   off.  Components are fixed-point integers, so that all sums are exact and don't depend on
   how the rows are partitioned.
2. The centred scatter matrix, as large as the vectors are long, is factored on the driver by
   a Cholesky decomposition with pivoting.  One-sided Jacobi rotations make the columns of
   the triangular factor orthogonal: their norms give the eigenvalues, and the columns at
   length one are the components.
3. Every vector is projected on the leading components and divided by their deviations.

A component c counts as floor(1024 * c) + 100,000.  Defined cases: vectors that are null, or
hold a null or a component that is not finite (or of 2**40 and more), take no part; shorter
vectors count as padded with zeros; rows that repeat or have no vec_id count like any other.
Directions in which all vectors agree are no components, so there can be fewer than asked
for, and none without vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored

SCALE = 1024
OFFSET = 100_000
MOST = 2.0**40


def fixed_point(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of integers."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.full((len(vectors), width), OFFSET, np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * values).astype(np.int64) + OFFSET
    return out


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """Doubles if a sum of so many products is exact in them, else Python integers."""
    return values.astype(float if float(np.abs(values).max(initial=0)) ** 2 * max(terms, 1) < 2.0**53 else object)


def _sums(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Exact sum over all rows of the integers that ``part`` makes of a batch; as many as ``part`` returns reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            own = part(fixed_point(batch.column(0), width))
            own = np.vectorize(int, otypes=[object])(own).ravel()
            total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["at", "total"])

    found = vectors.select("embedding").mapInArrow(run, "at int, total decimal(38, 0)").groupBy("at").agg(F.sum("total").alias("total"))
    return np.array([int(row.total) for row in found.orderBy("at").collect()], object)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T`` equal to ``scatter``; triangular once its rows are in pivot order."""
    rest, columns = scatter.copy(), []
    least = np.finfo(float).eps * len(scatter) * np.diag(scatter).max(initial=0)
    while len(columns) < len(scatter):
        pivot = int(np.diag(rest).argmax())
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
    return np.array(columns).reshape(-1, len(scatter)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs turn together."""
    a = factor.copy()
    ring = list(range(a.shape[1])) + [-1] * (a.shape[1] % 2)
    for _ in range(sweeps):
        turned = False
        for _ in range(len(ring) - 1):
            half = len(ring) // 2
            pairs = np.array([(p, q) for p, q in zip(ring[:half], ring[:half - 1:-1]) if min(p, q) >= 0], int).reshape(-1, 2)
            ring = [ring[0], ring[-1], *ring[1:-1]]
            p, q = a[:, pairs[:, 0]], a[:, pairs[:, 1]]
            both, own, other = ((x * y).sum(axis=0) for x, y in ((p, q), (p, p), (q, q)))
            far = np.abs(both) > 1e-14 * np.sqrt(own * other)
            if not far.any():
                continue
            turned = True
            ratio = (other - own) / (2 * np.where(far, both, 1))
            tangent = np.where(far, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, pairs[:, 0]], a[:, pairs[:, 1]] = cosine * (p - tangent * q), cosine * (tangent * p + q)
        if not turned:
            break
    return a


@dataclass(frozen=True)
class Whitening:
    """What turns fixed-point vectors into whitened ones."""

    count: int
    sums: np.ndarray
    #: Eigenvalues of the covariance, falling, and unit eigenvectors as columns.
    variances: np.ndarray
    components: np.ndarray
    #: Share of all variance that each component explains.
    explained: np.ndarray


def usable_vectors(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def fit(vectors: DataFrame, components: int = 8) -> Whitening:
    """Learn the leading components from all usable ``vectors``."""
    size = vectors.agg(F.count("*").alias("count"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width")).first()
    count, width = size["count"], size["width"]
    if not count or not width:
        return Whitening(count, np.zeros(width, object), np.zeros(0), np.zeros((width, 0)), np.zeros(0))
    sums = _sums(vectors, width, lambda x: _exact(x, 1).sum(axis=0))
    centre, left = (sums // count).astype(np.int64), sums % count

    def products(x: np.ndarray) -> np.ndarray:
        x = _exact(x - centre, len(x))
        return x.T @ x

    # The integer centre is off by left / count, which is taken off exactly.
    scatter = _sums(vectors, width, products).reshape(width, width) * count - np.outer(left, left)
    covariance = (scatter / count**2).astype(float)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, columns = variances[order], columns[:, order] / np.sqrt(variances[order])
    return Whitening(count, sums, variances, columns, variances / np.trace(covariance) if len(order) else variances)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (one value for each component) and ``deviation`` of every usable vector.

    ``deviation`` is the squared distance from the mean times the square of the number of
    vectors, which makes it a whole number; it is null beyond 38 digits.
    """
    count, width = model.count, len(model.sums)
    centre, left = (model.sums // max(count, 1)).astype(np.int64), model.sums % max(count, 1)
    weights = model.components / np.sqrt(model.variances)
    rest = int((left * left).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = (left / max(count, 1)).astype(float)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = fixed_point(batch.column(1), width) - centre
            whole = x if float(np.abs(x).max(initial=0)) ** 2 * width < 2.0**62 else x.astype(object)
            squares, crossed = (whole * whole).sum(axis=1), x.astype(object) @ left if width else np.zeros(len(x), int)
            deviations = [count * count * int(a) - 2 * count * int(b) + rest for a, b in zip(squares, crossed)]
            yield pa.record_batch(
                [batch.column(0), pa.array(((x - share) @ weights).tolist(), pa.list_(pa.float64())),
                 pa.array([Decimal(d) if d < 10**38 else None for d in deviations], pa.decimal128(38, 0))],
                ["vec_id", "whitened", "deviation"])

    return vectors.mapInArrow(run, "vec_id bigint, whitened array<double>, deviation decimal(38, 0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of whitened vectors and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    values = [F.get("whitened", F.lit(i)) for i in range(components)]
    found = whitened.agg(*(F.covar_pop(values[i], values[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """One row for each embedding and component, with how well the whitening worked."""
    vectors = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    model = fit(vectors, components)
    found = stored(whiten(vectors, model), "whitened")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(found, len(model.variances))).alias("identity_error"))
