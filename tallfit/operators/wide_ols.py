"""Least squares with so many features that a p x p factor fits in no task.

The normal equations are solved by conjugate gradients: every iteration is one pass over the cached rows
that multiplies the design by a direction, so tasks and driver hold a few vectors of length p and no
matrix. Features are centred and scaled first, which keeps the number of passes small. For a few
hundred features or fewer, ``tallfit.operators.ols`` needs a single pass and also detects designs
without a unique solution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.operators.arrays import vector_matrix
from tallfit.operators.gradient import GdModel, gradient_pass
from tallfit.operators.partials import task_count

BATCH_BYTES = 32 << 20
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@dataclass
class WideFit:
    """Coefficients (intercept first) of one group and how well they fit."""

    group: object
    n: int
    coefficients: np.ndarray
    sse: float
    sst: float
    iterations: int
    converged: bool


@contextmanager
def _small_batches(spark: SparkSession, width: int):
    """Arrow batches of about ``BATCH_BYTES`` for vectors of ``width`` values."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(max(min(int(before), BATCH_BYTES // (8 * width)), 1)))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def _scaled(rows: DataFrame, centers: dict, scales: dict) -> DataFrame:
    """Rows with ``(x - center) / scale`` in place of features and label; the label comes last in both."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("group").to_pylist()
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            for group in dict.fromkeys(groups):
                at = np.flatnonzero([g == group for g in groups])
                x = vector_matrix(batch.take(pa.array(at)).column("features"))
                full = (np.column_stack([x, labels[at]]) - centers[group]) / scales[group]
                cuts = pa.array(np.arange(0, len(at) * x.shape[1] + 1, x.shape[1], dtype=np.int32))
                features = pa.ListArray.from_arrays(cuts, pa.array(np.ascontiguousarray(full[:, :-1]).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("group").take(pa.array(at)), features, pa.array(full[:, -1])], ["group", "features", "label"])

    schema = T.StructType([rows.schema["group"], T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("label", T.DoubleType())])
    return rows.mapInArrow(kernel, schema)


def _column_sums(rows: DataFrame, widths: dict, squares: bool) -> dict:
    """``group -> (n, sums)`` of the features and the label, or of their squares."""
    both = F.concat("features", F.array("label"))
    values = F.transform(both, lambda v: v * v) if squares else both
    # With zero weights and a label of -1 the residual of every row is 1.
    ones = rows.select("group", values.alias("features"), F.lit(-1.0).alias("label"))
    models = [GdModel((g,), g, 0.0, np.zeros(p + 1)) for g, p in widths.items()]
    found = gradient_pass(ones, dict(enumerate(models)))
    return {models[i].group: (n, total) for i, (n, _, total) in found.items()}


def _standard(rows: DataFrame, widths: dict) -> tuple[dict, dict, dict]:
    """Means and standard deviations of each group's features and label, and its number of rows."""
    sums = _column_sums(rows, widths, squares=False)
    centers = {g: total / n for g, (n, total) in sums.items()}
    centred = _scaled(rows, centers, {g: np.ones(p + 1) for g, p in widths.items()})
    spread = {g: np.sqrt(total / n) for g, (n, total) in _column_sums(centred, widths, squares=True).items()}
    # What rounding leaves of a constant isn't spread.
    scales = {g: np.where(s > 1e-12 * np.abs(centers[g]), s, np.inf) for g, s in spread.items()}
    return centers, scales, {g: n for g, (n, _) in sums.items()}


def fit_wide(rows: DataFrame, tol: float = 1e-10, max_iter: int = 1000) -> list[WideFit]:
    """Fit ``label`` on ``features`` with an intercept for every ``group`` of ``rows``, all in the same passes.

    Vectors of a group are equally long and finite. A fit has converged once the gradient fell to ``tol``
    of its first size. Constant features get the coefficient 0; where the solution isn't unique, the
    one with the smallest scaled coefficients is found. A group without rows has no fit.
    """
    rows = rows.select("group", F.col("features").cast("array<double>").alias("features"), F.col("label").cast("double").alias("label"))
    widths = {r["group"]: r["p"] for r in rows.groupBy("group").agg(F.max(F.size("features")).alias("p")).collect()}
    if not widths:
        return []
    with _small_batches(rows.sparkSession, max(widths.values()) + 1):
        centers, scales, sums = _standard(rows, widths)
        ready = _scaled(rows, centers, scales).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            solved = _conjugate_gradients(ready, widths, tol, max_iter)
        finally:
            ready.unpersist()
    out = []
    for g, (w, sse, iterations, converged) in solved.items():
        scale, n = scales[g], sums[g]
        unit = 0.0 if np.isinf(scale[-1]) else scale[-1]
        slopes = w * unit / scale[:-1]
        intercept = centers[g][-1] - slopes @ centers[g][:-1]
        out.append(WideFit(g, n, np.append(intercept, slopes), sse * unit**2, n * unit**2, iterations, converged))
    return out


def _conjugate_gradients(
    rows: DataFrame, widths: dict, tol: float, max_iter: int, penalties: dict | None = None, expand: Callable | None = None,
) -> dict:
    """``group -> (weights, squared error, iterations, converged)``; ``penalties`` times the squared weights are added to the error."""
    models = {i: GdModel((g,), g, 0.0, np.zeros(p)) for i, (g, p) in enumerate(widths.items())}
    extra = {i: penalties[m.group] if penalties else 0.0 for i, m in models.items()}
    tasks = task_count(rows)

    def products(at: dict[int, np.ndarray]) -> dict:
        return gradient_pass(rows, {i: GdModel(models[i].key, models[i].group, 0.0, v) for i, v in at.items()}, tasks, expand)

    start = {i: -grad for i, (_, _, grad) in products({i: m.weights for i, m in models.items()}).items()}
    left = {i: b.copy() for i, b in start.items()}
    towards = {i: b.copy() for i, b in start.items()}
    live = {i for i, b in start.items() if b @ b > 0}
    while live:
        for i, (_, _, grad) in products({i: towards[i] for i in live}).items():
            m, p, r = models[i], towards[i], left[i]
            curved = grad + start[i] + extra[i] * p
            step = (r @ r) / (p @ curved)
            m.weights = m.weights + step * p
            left[i] = r - step * curved
            towards[i] = left[i] + (left[i] @ left[i]) / (r @ r) * p
            m.t += 1
            m.done = bool(np.sqrt(left[i] @ left[i]) <= tol * np.sqrt(start[i] @ start[i]))
        live = {i for i in live if not models[i].done and models[i].t < max_iter}
    last = products({i: m.weights for i, m in models.items()})
    return {m.group: (m.weights, last[i][1], m.t, m.done or m.t == 0) for i, m in models.items()}


def with_products(x: np.ndarray) -> np.ndarray:
    """A column of ones, the columns of ``x``, and the products of all pairs of them, squares included."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([np.ones((len(x), 1)), x, x[:, i] * x[:, j]])


def fit_interactions(rows: DataFrame, penalty: float = 0.1, tol: float = 1e-10, max_iter: int = 5000) -> list[WideFit]:
    """Fit ``label`` on standardised features and their pairwise products, for every ``group`` of ``rows``.

    ``penalty`` times the number of rows times the squared coefficients, but for the intercept, is added to
    the squared error, so that one solution exists however few rows there are. The products are made
    anew in every pass and never stored. Coefficients are in order of ``with_products``.
    """
    rows = rows.select("group", F.col("features").cast("array<double>").alias("features"), F.col("label").cast("double").alias("label"))
    widths = {r["group"]: r["p"] for r in rows.groupBy("group").agg(F.max(F.size("features")).alias("p")).collect()}
    if not widths:
        return []
    with _small_batches(rows.sparkSession, max(widths.values()) + 1):
        centers, scales, sums = _standard(rows, widths)
        for g in widths:
            scales[g][-1] = 1.0
        ready = _scaled(rows, centers, scales).persist(StorageLevel.MEMORY_AND_DISK)
        wide = {g: 1 + p + p * (p + 1) // 2 for g, p in widths.items()}
        penalties = {g: np.append(0.0, np.full(q - 1, penalty * sums[g])) for g, q in wide.items()}
        try:
            solved = _conjugate_gradients(ready, wide, tol, max_iter, penalties, with_products)
        finally:
            ready.unpersist()
    out = []
    for g, (w, sse, iterations, converged) in solved.items():
        w[0] += centers[g][-1]
        out.append(WideFit(g, sums[g], w, sse, float("nan"), iterations, converged))
    return out
