"""Full-batch gradient descent for no-intercept linear models, many models at once.

Recurrence, per model with ``m`` training rows::

    w(0) = 0
    w(t) = w(t-1) - (step / sqrt(t)) * mean((w(t-1).x - y) * x)
    stop at t = max_iter, or at the first t >= 2 with
         ||w(t) - w(t-1)|| < tol * max(||w(t)||, 1)

Each iteration is one Spark job over the cached training rows. A ``mapInArrow``
kernel reduces every task's rows to one partial gradient and squared error per model
it touches (NumPy matrix products over Arrow batches); the partials are merged by
``tallfit.operators.partials`` (taken as they are when provably few, else summed
over ``(model, coordinate)`` on the executors), and the driver keeps only
``models x p`` numbers, which it uses to take the step. Many models (data sets, step
sizes, folds) advance in the same pass: a row feeds every live model of its group.

With ``progress_dir`` the state of every model is written after each completed
iteration, and a new run resumes from the last complete record, so a stopped job
continues without losing or repeating an iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.operators.arrays import uniform_vector_matrix, vector_matrix
from tallfit.operators.partials import merge_partials, task_count

_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("model", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("grad", T.ArrayType(T.DoubleType())),
    ]
)


@dataclass
class GdModel:
    """State of one model: its group key, settings and current weights."""

    key: tuple
    group: object
    step: float
    weights: np.ndarray
    t: int = 0
    done: bool = False
    trace: list = field(default_factory=list)


# Values of a wider design made from the features at once.
_EXPANDED = 4_000_000


def _partial_kernel(weights: dict, arrow_schema: pa.Schema, expand: Callable[[np.ndarray], np.ndarray] | None = None):
    """Per task: sum over rows of (w.x - y) x and (w.x - y)^2 for every live model."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            groups = batch.column("group").to_pandas()
            whole = uniform_vector_matrix(batch.column("features"))
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            for g, idx in groups.groupby(groups, sort=False).indices.items():
                models = weights.get(g)
                if not models:
                    continue
                x = whole[idx] if whole is not None else vector_matrix(batch.take(pa.array(idx)).column("features"))
                y = labels[idx]
                for model, w in models:
                    with np.errstate(all="ignore"):
                        if expand is None:
                            r = x @ w - y
                            grad, sse = x.T @ r, float(r @ r)
                        else:
                            grad, sse, step = np.zeros_like(w), 0.0, max(_EXPANDED // len(w), 1)
                            for a in range(0, len(x), step):
                                wide = expand(x[a : a + step])
                                r = wide @ w - y[a : a + step]
                                grad, sse = grad + wide.T @ r, sse + float(r @ r)
                    slot = acc.setdefault(model, [0, 0.0, np.zeros_like(w)])
                    slot[0] += len(idx)
                    slot[1] += sse
                    slot[2] = slot[2] + grad
        if acc:
            yield pa.RecordBatch.from_pydict(
                {
                    "model": list(acc),
                    "n": [s[0] for s in acc.values()],
                    "sse": [s[1] for s in acc.values()],
                    "grad": [s[2].tolist() for s in acc.values()],
                },
                schema=arrow_schema,
            )

    return kernel


def gradient_pass(
    rows: DataFrame, live: dict[int, GdModel], tasks: int | None = None, expand: Callable[[np.ndarray], np.ndarray] | None = None,
) -> dict[int, tuple[int, float, np.ndarray]]:
    """One pass: ``model -> (n, sum of squared residuals, sum of residual * x)``.

    With ``expand``, x are the columns that it makes of the features, a few rows at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    weights: dict = {}
    for i, m in live.items():
        weights.setdefault(m.group, []).append((i, m.weights))
    partial = rows.mapInArrow(_partial_kernel(weights, to_arrow_schema(_PARTIAL_SCHEMA), expand), _PARTIAL_SCHEMA)
    # Coordinate 0 carries the row count and 1 the squared error.
    stacked = partial.select("model", F.concat(F.array(F.col("n").cast("double"), F.col("sse")), F.col("grad")).alias("v"))
    width = 2 + max(len(m.weights) for m in live.values())
    tasks = tasks if tasks is not None else task_count(rows)
    merged = merge_partials(stacked, ["model"], "v", tasks * len(live), width)
    return {k[0]: (int(round(v[0])), float(v[1]), v[2:]) for k, v in merged.items()}


def _norm(v: np.ndarray) -> float:
    with np.errstate(all="ignore"):
        return float(np.sqrt(v @ v))


def _finite_or_none(v: float) -> float | None:
    return v if v is not None and math.isfinite(v) else None


def run_descent(
    rows: DataFrame,
    models: list[GdModel],
    max_iter: int = 100,
    tol: float = 1e-3,
    progress=None,
) -> list[GdModel]:
    """Advance every model until it stops; ``rows`` has ``group``, ``features``, ``label``.

    Each model's ``trace`` gets one entry per completed t: ``(t, step, weight_norm,
    change, mse)``, where ``mse`` is that of ``w(t)`` over the rows (filled in by the
    following pass, and by a final pass for the last weights).
    """
    rows = rows.select("group", "features", "label").sortWithinPartitions("group").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        by_id = dict(enumerate(models))
        tasks = task_count(rows)
        while True:
            live = {i: m for i, m in by_id.items() if not m.done and m.t < max_iter}
            if not live:
                break
            stats = gradient_pass(rows, live, tasks)
            for i, m in live.items():
                n, sse, grad = stats.get(i, (0, 0.0, np.zeros_like(m.weights)))
                if m.trace and m.trace[-1][4] is None:
                    m.trace[-1] = m.trace[-1][:4] + ((sse / n) if n else None,)
                if n == 0:
                    m.done = True
                    continue
                t = m.t + 1
                rate = m.step / math.sqrt(t)
                with np.errstate(all="ignore"):
                    new = m.weights - rate * (grad / n)
                change = _norm(new - m.weights)
                m.weights, m.t = new, t
                m.trace.append((t, rate, _norm(new), change, None))
                if t >= 2 and change < tol * max(_norm(new), 1.0):
                    m.done = True
            if progress is not None:
                progress(by_id)
        pending = {i: m for i, m in by_id.items() if not m.trace or m.trace[-1][4] is None}
        if pending:
            stats = gradient_pass(rows, pending, tasks)
            for i, m in pending.items():
                n, sse, _ = stats.get(i, (0, 0.0, None))
                mse = (sse / n) if n else None
                if m.trace:
                    m.trace[-1] = m.trace[-1][:4] + (mse,)
        return models
    finally:
        rows.unpersist()


def initial_models(groups: Sequence[tuple], step: float) -> list[GdModel]:
    """Zero-weight models for ``(group, p)`` pairs, keyed by their group."""
    return [
        GdModel(key=(g,), group=g, step=step, weights=np.zeros(p), trace=[(0, None, 0.0, None, None)])
        for g, p in groups
    ]


def trace_rows(models: list[GdModel]) -> list[tuple]:
    """``(key..., t, step, weight_norm, change, mse)`` for t = 0 ... final of every model."""
    return [(*m.key, *entry) for m in models for entry in m.trace]


def finite(v) -> float | None:
    """``v`` as a float, or None when missing or not finite."""
    return _finite_or_none(None if v is None else float(v))
