"""Embedding whitening: principal components from a pivoted Cholesky factor, found by one-sided Jacobi rotations."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.session import materialize

COMPONENTS = 8
#: Columns of the factor this much shorter than its longest are rounding noise.
RANK_TOLERANCE = 1e-7
#: Columns count as orthogonal below this cosine.
ORTHOGONAL = 1e-15
MAX_SWEEPS = 60
SCALE, SHIFT = 1024, 100_000
#: Entries from here on don't fit the whole numbers that are summed.
LARGEST = float(1 << 30)
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """``n`` vectors with these sums per dimension; unit components in columns, their variances, and the total one."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def pivoted_cholesky(scatter: np.ndarray, tolerance: float = RANK_TOLERANCE) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter`` and a column per rank, the largest remaining variance first.

    Rows are in the order of ``scatter``; sorted by pivot they form a lower triangle.
    """
    left, columns = np.diag(scatter).astype(float), []
    largest = left.max(initial=0)
    while len(columns) < len(scatter):
        pivot = int(left.argmax())
        if left[pivot] <= tolerance ** 2 * largest:
            break
        column = scatter[:, pivot] - sum(c * c[pivot] for c in columns)
        column = column / np.sqrt(left[pivot])
        column[left == -np.inf] = 0
        columns.append(column)
        left = left - column * column
        left[pivot] = -np.inf
    return np.stack(columns, axis=1) if columns else np.zeros((len(scatter), 0))


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; each round turns disjoint pairs at once."""
    columns = factor.T.copy()
    n = len(columns) + len(columns) % 2
    order = np.arange(n)
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in range(n - 1):
            a, b = order[:n // 2], order[n // 2:][::-1]
            real = (a < len(columns)) & (b < len(columns))
            a, b = a[real], b[real]
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            cosine = np.abs(xy) / np.maximum(np.sqrt(xx * yy), np.finfo(float).tiny)
            worst = max(worst, float(cosine.max(initial=0)))
            ratio = (yy - xx) / np.where(xy == 0, 1, 2 * xy)
            tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
            tangent = np.where(cosine <= ORTHOGONAL, 0, tangent)
            cos = 1 / np.hypot(1, tangent)
            sin = cos * tangent
            columns[a], columns[b] = cos[:, None] * x - sin[:, None] * y, sin[:, None] * x + cos[:, None] * y
        if worst <= 4 * ORTHOGONAL * len(factor):
            break
    return columns.T


def principal_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) and eigenvalues, largest first, without those that are zero but for rounding."""
    columns = one_sided_jacobi(pivoted_cholesky(covariance))
    lengths = np.sqrt((columns * columns).sum(axis=0))
    first = np.argsort(-lengths, kind="stable")[:most]
    first = first[lengths[first] > RANK_TOLERANCE * lengths.max(initial=0)]
    return columns[:, first] / lengths[first], lengths[first] ** 2


def usable_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows are vectors of finite entries, the length of each row, and all entries, one row after another."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    unusable = np.bincount(owner, ~(np.abs(values) < LARGEST), len(lengths)) > 0
    return (lengths > 0) & ~unusable, lengths, values


def whole_numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that are usable and have ``size`` entries, and these entries as whole numbers."""
    usable, lengths, values = usable_vectors(column)
    chosen = usable & (lengths == size)
    return np.flatnonzero(chosen), _scaled(values[np.repeat(chosen, lengths)]).reshape(-1, size)


def _scaled(values: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * values).astype(np.int64) + SHIFT


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length, the number of vectors (dimension -1) and the sum of each dimension over a partition."""
    total = {}
    for batch in batches:
        usable, lengths, _ = usable_vectors(batch["vector"])
        for size in np.unique(lengths[usable]).tolist():
            _, x = whole_numbers(batch["vector"], size)
            total[size] = total.get(size, 0) + np.append(len(x), x.sum(axis=0))
    for size, sums in total.items():
        yield pa.record_batch({"size": np.full(size + 1, size), "at": np.arange(-1, size), "total": sums})


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def _scatter(n: int, sums: np.ndarray):
    """Sums of products of centred entries over a partition, for each pair of dimensions."""
    a, b = np.triu_indices(len(sums))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            x = _centred(whole_numbers(batch["vector"], len(sums))[1], n, sums)
            total += x.T @ x
        yield pa.record_batch({"a": a, "b": b, "product": total[a, b]})

    return scatter


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Mean, leading components and variances of the column ``vector`` over all rows.

    Partitions add up their own rows first; a number per pair of dimensions reaches the driver.
    """
    vectors = vectors.select("vector")
    sums = (vectors.mapInArrow(_add_up, "size long, at long, total long")
            .groupBy("size", "at").agg(F.sum("total").alias("total")).toPandas().sort_values(["size", "at"]))
    if not len(sums):
        return None
    counts = sums[sums["at"] < 0].set_index("size")["total"]
    # the commonest length, the longest of several
    size = counts[counts == counts.max()].index.max()
    total = sums[(sums["size"] == size) & (sums["at"] >= 0)]["total"].to_numpy(np.int64)
    n = int(counts[size])
    products = (vectors.mapInArrow(_scatter(n, total), "a long, b long, product double")
                .groupBy("a", "b").agg(F.sum("product").alias("product")).toPandas())
    covariance = np.zeros((size, size))
    covariance[products["a"], products["b"]] = covariance[products["b"], products["a"]] = products["product"] / n
    components, variances = principal_components(covariance, most)
    return Whitening(n, total, components, variances, float(np.trace(covariance)))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sum over dimensions of ``(n * x - sums) ** 2``, as a decimal of up to 38 digits."""
    off = n * x - sums
    if float(np.abs(off).max(initial=0)) ** 2 * len(sums) < 2.0 ** 62:
        return pa.array((off * off).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(v * v for v in row)) for row in off.tolist()], pa.decimal128(38, 0))


def _project(fit: Whitening):
    scale = fit.components / np.sqrt(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch["vector"], len(fit.sums))
            whitened = _centred(x, fit.n, fit.sums) @ scale
            ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.record_batch({"vec_id": batch["vec_id"].take(pa.array(rows)), "deviation": deviations(x, fit.n, fit.sums),
                                   "whitened": pa.ListArray.from_arrays(ends, whitened.ravel())})

    return project


def identity_error(whitened: DataFrame, n: int, width: int) -> float:
    """Largest absolute difference between the covariance of the column ``whitened`` and the identity."""
    at = [F.col("whitened")[k] for k in range(width)]
    means = whitened.agg(*[F.sum(c) / n for c in at]).first()
    pairs = [(j, k) for j in range(width) for k in range(j, width)]
    found = whitened.agg(*[F.sum((at[j] - means[j]) * (at[k] - means[k])) / n for j, k in pairs]).first()
    return max(abs(value - (j == k)) for value, (j, k) in zip(found, pairs, strict=True))


def whiten(vectors: DataFrame, column: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """Coordinates of each vector along the leading principal components, each with variance 1.

    ``vectors`` has ``vec_id`` and an array of numbers; other columns are ignored.  Entries become whole
    numbers, ``floor(1024 c) + 100000``, so that sums are exact in any order.  Returns a row per vector and
    component (from 1, by falling variance): ``vec_id``, ``component``, ``n`` (vectors that were fitted),
    ``deviation`` (exact squared distance from the mean, times ``n`` squared), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error``, one measure of the whole result.

    Vectors that are null or empty, or hold an entry that is null, not finite or at least 2^30 in size,
    have no rows; nor have those whose length is not the commonest.  Repeated vectors count each time.
    Components without variance are left out, so equal vectors, or a single one, give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col(column).alias("vector"))
    fit = fit_whitening(vectors, most)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], RESULT)
    stored = materialize(vectors.mapInArrow(_project(fit), "vec_id long, deviation decimal(38,0), whitened array<double>"),
                         "whitening")
    error = identity_error(stored, fit.n, len(fit.variances))
    explained = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances])
    return (stored.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
