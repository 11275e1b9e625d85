"""Lloyd's k-means for many center sets ("runs") over one cached point table.

A run has a group key (the data set whose points it clusters) and k centers. Every
iteration is one Spark job over the cached points:

* a ``mapInArrow`` kernel labels each point of a task with the nearest live center of
  every run of its group and accumulates, per (run, cluster), the count, the summed
  squared and unsquared distances and the coordinate sums;
* the tasks' partial sums, one matrix per run and ``_PART`` clusters, are collected as
  they are while they are few, else summed by run and part on the executors first. A
  group holding a third of all points spreads over all tasks and never lands in one;
* the driver receives ``runs x k x (d + 3)`` numbers, replaces each center by the
  mean of its points and tests convergence.

For the iterations the points are cached as blocks of one group each, whose vectors are
one string of bytes, so that no pass converts them value by value. An iteration reads them in
about as many tasks as there are cores, since starting a task costs more than summing a small part.

Points are never shuffled or collected. Distances subtract coordinates first and add
the squares from the first dimension to the last, exactly like the JVM expression
``aggregate(zip_with(a, b, (x, y) -> (x - y) * (x - y)), 0, +)``; the label is the
first center at the smallest rooted distance, so ties go to the lowest cluster and
labels computed here and in Spark SQL agree bit for bit. A matrix product first rules out
the centers that are farther by more than it can be wrong; runs with few centers share it.

Empty clusters either retire (``on_empty='retire'``: the center becomes NULL for
good and never wins a point again) or keep their center (``'keep'``). A run stops
after the first iteration in which no center that stays live moved more than
``tol``, or after ``max_iter`` iterations. Labels reported for the last iteration come
from the centers at its start, i.e. before the final update.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.operators.arrays import uniform_vector_matrix, vector_matrix
from tallfit.operators.partials import task_count

RETIRE = "retire"
KEEP = "keep"

_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("stats", T.BinaryType()),
    ]
)

# Points labeled at once inside the kernel, and at most in one cached block.
_BLOCK = 4096
# Bytes of points a task holds back to fill blocks.
_HELD_BYTES = 64 << 20
# Clusters whose sums travel together.
_PART = 512
# Most partial values collected per iteration without a merge stage (8 bytes each).
_DIRECT_VALUES = 250_000
# Bytes of points that one task of an iteration reads at most, on average.
_TASK_BYTES = 256 << 20
# From this many centers on, a run has matrix products of its own. Each compares _CELLS pairs at once.
_MANY = 24
_CELLS = 1 << 17


@dataclass
class KMeansRun:
    """One clustering: its group, current centers (None when retired) and history.

    ``seed`` records the random start a run came from and ``source`` what it belongs
    to (a cluster count, a data set, a file), so callers can pick and report runs.
    """

    run: int
    group: object
    centers: list
    t: int = 0
    converged: bool = False
    done: bool = False
    counts: list = field(default_factory=list)
    start_centers: list = field(default_factory=list)
    trace: list = field(default_factory=list)
    sse: float | None = None
    sum_distance: float | None = None
    seed: int | None = None
    source: object = None


def nearest(x: np.ndarray, centers: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label and squared distance of each row of ``x`` to the nearest live center.

    Squares are added dimension by dimension (left to right) and compared after the
    square root; the first of equal distances counts. Rows with no live center get
    label -1.
    """
    usable = np.flatnonzero(live & ~np.isnan(centers).any(axis=1))
    if not len(usable):
        return np.full(x.shape[0], -1), np.full(x.shape[0], np.nan)
    if len(usable) < _MANY:
        return _nearest_of_few(np.ascontiguousarray(x.T), centers, usable)
    own = centers[usable]
    step = max(32, _CELLS // len(usable))
    room = np.empty((min(step, len(x)), len(usable)))
    label = np.zeros(len(x), dtype=int)
    with np.errstate(all="ignore"):
        lengths = (own * own).sum(axis=1)
        factors = np.vstack([-2.0 * own.T, lengths])
        terms = np.column_stack([x, np.ones(len(x))])
        error = _doubt((x * x).sum(axis=1), lengths, x.shape[1])
        for a in range(0, len(x), step):
            part = slice(a, a + step)
            # Squared distances less the point's own squared length, which is the same for all centers.
            near = np.matmul(terms[part], factors, out=room[: len(x) - a])
            label[part] = _first_nearest(x[part], own, near, error[part])
        return usable[label], _squares(x, own, np.arange(len(x)), label)


def _doubt(own: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """More than the rounding errors of both ways to compare two distances, per point of squared length ``own``."""
    return 8 * (width + 4) * np.finfo(float).eps * (own + lengths.max()) + 1e-300


def _squares(x: np.ndarray, centers: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Squared distance of each pair of a row of ``x`` and a center."""
    out = np.zeros(len(rows))
    for j in range(x.shape[1]):
        diff = x[rows, j] - centers[labels, j]
        out += diff * diff
    return out


def _nearest_of_few(cols: np.ndarray, centers: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One center after the other against all points, whose coordinates are the rows of ``cols``."""
    label = np.full(cols.shape[1], usable[0])
    squared = best = None
    diff = np.empty(cols.shape[1])
    for c in usable:
        acc = np.zeros(cols.shape[1])
        for col, value in zip(cols, centers[c]):
            np.subtract(col, value, out=diff)
            np.multiply(diff, diff, out=diff)
            np.add(acc, diff, out=acc)
        dist = np.sqrt(acc)
        if best is None:
            squared, best = acc, dist
            continue
        closer = dist < best
        np.copyto(label, c, where=closer)
        np.copyto(squared, acc, where=closer)
        np.copyto(best, dist, where=closer)
    return label, squared


def _first_nearest(x: np.ndarray, centers: np.ndarray, near: np.ndarray, error: np.ndarray) -> np.ndarray:
    """Index of the nearest center by ``near``, or by exact distances where several are as near but for ``error``."""
    rows = np.arange(len(x))
    label = near.argmin(axis=1)
    least = near[rows, label]
    near[rows, label] = np.inf
    unsure = np.flatnonzero(~(near.min(axis=1) > least + error))
    if not len(unsure):
        return label
    near[unsure, label[unsure]] = least[unsure]
    row, center = np.nonzero(~(near[unsure] > (least + error)[unsure, None]))
    dist = np.sqrt(_squares(x, centers, unsure[row], center))
    firsts = np.flatnonzero(np.diff(row, prepend=-1))
    tied = np.flatnonzero(dist == np.minimum.reduceat(dist, firsts)[row])
    found, first = np.unique(row[tied], return_index=True)
    label[unsure[found]] = center[tied[first]]
    return label


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray, pa.Array | None]]:
    """``(group, vectors, ids)`` of the rows of each batch, one for each width of a group's vectors."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        groups = batch.column("group").to_pandas()
        whole = uniform_vector_matrix(batch.column("features"))
        widths = pa.compute.list_value_length(batch.column("features")).to_numpy(zero_copy_only=False)
        ids = batch.column("id") if "id" in batch.schema.names else None
        for g, idx in groups.groupby(groups, sort=False).indices.items():
            for width in np.unique(widths[idx]):
                own = idx[widths[idx] == width]
                rows = pa.array(own)
                x = whole[own] if whole is not None else vector_matrix(batch.column("features").take(rows))
                yield g, x, None if ids is None else ids.take(rows)


def _packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray, pa.Array | None]]:
    """``(group, vectors, ids)`` of the rows that ``pack_points`` made."""
    for batch in batches:
        ids = batch.column("ids") if "ids" in batch.schema.names else None
        for i, (g, width, data) in enumerate(zip(*(batch.column(name) for name in ("group", "width", "features")))):
            x = np.frombuffer(data.as_buffer(), dtype=np.float64)
            own = None if ids is None else ids[i].values
            yield g.as_py(), x.reshape(-1 if own is None else len(own), width.as_py()), own


def pack_points(points: DataFrame) -> DataFrame:
    """``group, width, features``: up to ``_BLOCK`` vectors of one group per row, as float64 bytes one after the other.

    If ``points`` has a column ``id``, ``ids`` lists those of the row's vectors.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    named = "id" in points.columns
    schema = T.StructType([points.schema["group"], T.StructField("width", T.IntegerType()), T.StructField("features", T.BinaryType())])
    if named:
        schema.add("ids", T.ArrayType(points.schema["id"].dataType))
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        size = 0

        def rows(key) -> pa.RecordBatch:
            vectors, ids = zip(*held.pop(key)[1])
            x = np.concatenate(vectors)
            starts = range(0, len(x), _BLOCK)
            columns = {
                "group": [key[0]] * len(starts), "width": [key[1]] * len(starts),
                "features": [x[a : a + _BLOCK].tobytes() for a in starts],
            }
            if named:
                ends = pa.array([*starts, len(x)], pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(ends, pa.concat_arrays(ids), type=arrow_schema.field("ids").type)
            return pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

        for g, x, ids in _blocks(batches):
            if not x.shape[1] and not named:
                continue
            key = (g, x.shape[1])
            own = held.setdefault(key, [0, []])
            while own[0] + len(x) >= _BLOCK:
                # Only the last block of a group stays short.
                room = _BLOCK - own[0]
                own[1].append((x[:room], ids and ids[:room]))
                size -= sum(part.nbytes for part, _ in own[1][:-1])
                yield rows(key)
                x, ids = x[room:], ids and ids[room:]
                own = held.setdefault(key, [0, []])
            if not len(x):
                del held[key]
                continue
            own[0] += len(x)
            own[1].append((x, ids))
            size += x.nbytes
            if size > _HELD_BYTES:
                yield from map(rows, list(held))
                size = 0
        yield from map(rows, list(held))

    return points.select("group", "features", *["id"] * named).mapInArrow(pack, schema)


def label_packed(packed: DataFrame, runs: list[KMeansRun]) -> DataFrame:
    """``run, id, cluster, distance``: the nearest center of every run of its group for each point.

    ``packed`` is what ``pack_points`` made of points with ids. Cluster and distance are NULL for a run without centers.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([
        T.StructField("run", T.LongType()), T.StructField("id", packed.schema["ids"].dataType.elementType),
        T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType()),
    ])
    arrow_schema = to_arrow_schema(schema)
    by_group: dict = {}
    for r in runs:
        width = next((len(c) for c in r.centers if c is not None), 0)
        by_group.setdefault(r.group, []).append((r.run, *_center_matrix(r.centers, width)))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared: dict = {}
        for g, x, ids in _packed_blocks(batches):
            own = by_group.get(g, [])
            if g not in shared:
                shared[g] = _SharedProduct([r for r in own if r[2].sum() < _MANY])
            together = shared[g].runs
            labels = {r[0]: label for r, label in zip(together, shared[g].labels(x) if together else [])}
            for run, centers, live in own:
                if run in labels:
                    label, squared = labels[run], _squares(x, centers, np.arange(len(x)), labels[run])
                else:
                    label, squared = nearest(x, centers, live)
                none = label < 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(x), run, np.int64)), ids,
                    pa.array(label.astype(np.int32), mask=none), pa.array(np.sqrt(squared), mask=none),
                ], schema=arrow_schema)

    return packed.select("group", "width", "features", "ids").mapInArrow(kernel, schema)


def _add_labeled(stats: np.ndarray, cols: np.ndarray, label: np.ndarray, d2: np.ndarray | None) -> None:
    """Add counts, errors and coordinate sums of labeled points to ``stats``, one pass per statistic.

    Points are added in their order, so runs that form the same clusters get the same sums to the last bit.
    """
    errors = (None, None) if d2 is None else (d2, np.sqrt(d2))
    for i, weights in enumerate((None, *errors, *cols)):
        if i == 0 or weights is not None:
            stats[i] += np.bincount(label, weights=weights, minlength=stats.shape[1])


class _SharedProduct:
    """Runs of one group, each with few centers, whose points are labeled together."""

    def __init__(self, runs: list):
        self.runs, start = [], 0
        for run, centers, live in runs:
            usable = np.flatnonzero(live & ~np.isnan(centers).any(axis=1))
            if len(usable):
                self.runs.append((run, centers, usable, slice(start, start + len(usable))))
                start += len(usable)
        own = np.concatenate([centers[usable] for _, centers, usable, _ in self.runs] or [np.empty((0, 1))])
        with np.errstate(over="ignore"):
            self.lengths = (own * own).sum(axis=1)
        self.factors = np.column_stack([-2.0 * own, self.lengths])
        self.step = min(_BLOCK, max(32, _CELLS // max(start, 1)))

    def labels(self, x: np.ndarray) -> np.ndarray:
        """The nearest center of each run (rows) for each of the points ``x``."""
        out = np.empty((len(self.runs), len(x)), dtype=np.intp)
        for a in range(0, len(x), self.step):
            part = x[a : a + self.step]
            terms = np.ones((len(part), x.shape[1] + 1))
            terms[:, :-1] = part
            with np.errstate(over="ignore", invalid="ignore"):
                error = _doubt(np.einsum("ij,ij->i", part, part), self.lengths, x.shape[1])
                # Squared distances less the point's own squared length, which is the same for all centers.
                table = self.factors @ terms.T
                for label, (_, centers, usable, place) in zip(out[:, a : a + self.step], self.runs):
                    near = table[place]
                    near = (near <= near.min(axis=0) + error).astype(float)
                    # How many centers may be the nearest, and which one it is if there is only one.
                    count, found = np.vstack([np.ones(len(usable)), usable]) @ near
                    sure = (count == 1) & np.isfinite(error)
                    label[:] = np.where(sure, found, 0)
                    unsure = np.flatnonzero(~sure)
                    if len(unsure):
                        label[unsure] = _nearest_of_few(np.ascontiguousarray(part[unsure].T), centers, usable)[0]
        return out

    def add(self, acc: dict, x: np.ndarray, errors: bool) -> None:
        """Add the statistics of the points ``x`` to those of each run in ``acc``."""
        for a in range(0, len(x) if self.runs else 0, _BLOCK):
            part = x[a : a + _BLOCK]
            cols = np.ascontiguousarray(part.T)
            for label, (run, centers, _, _) in zip(self.labels(part), self.runs):
                d2 = _squares(part, centers, np.arange(len(part)), label) if errors else None
                _add_labeled(acc[run], cols, label, d2)


def _lloyd_kernel(runs_by_group: dict, arrow_schema: pa.Schema, blocks, errors: bool = True):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, np.ndarray] = {}
        shared: dict = {}
        for g, x, _ in blocks(batches):
            runs = runs_by_group.get(g)
            if not runs or not x.size:
                continue
            if g not in shared:
                shared[g] = _SharedProduct([r for r in runs if r[2].sum() < _MANY])
                acc.update((run, np.zeros((3 + x.shape[1], len(centers)))) for run, centers, _ in runs)
            shared[g].add(acc, x, errors)
            for run, centers, live in runs:
                if live.sum() >= _MANY:
                    for start in range(0, len(x), _BLOCK):
                        part = x[start : start + _BLOCK]
                        label, d2 = nearest(part, centers, live)
                        if label[0] >= 0:
                            _add_labeled(acc[run], part.T, label, d2)
        for run, stats in acc.items():
            parts = range(0, stats.shape[1], _PART)
            yield pa.RecordBatch.from_pydict(
                {
                    "run": [run] * len(parts),
                    "part": list(range(len(parts))),
                    "stats": [stats[:, a : a + _PART].T.tobytes() for a in parts],
                },
                schema=arrow_schema,
            )

    return kernel


def _add_partials(partials: pa.Table) -> pa.Table:
    """One row with the sum of the rows' ``stats``."""
    total = np.sum([np.frombuffer(v.as_buffer(), dtype=np.float64) for v in partials.column("stats")], axis=0)
    return partials.slice(0, 1).set_column(2, "stats", pa.array([total.tobytes()], pa.binary())).cast(partials.schema)


def _center_matrix(centers: list, dim: int) -> tuple[np.ndarray, np.ndarray]:
    mat = np.zeros((len(centers), dim))
    live = np.zeros(len(centers), dtype=bool)
    for i, c in enumerate(centers):
        if c is not None:
            mat[i] = c
            live[i] = True
    return mat, live


def run_stats(
    points: DataFrame, runs: list[KMeansRun], dims: dict, tasks: int | None = None, errors: bool = True,
) -> dict[int, np.ndarray]:
    """One pass: per run a matrix with a row ``n, sse, sum_distance, coordinate sums`` per cluster.

    ``points`` has ``group`` and ``features`` or is what ``pack_points`` returns; ``dims`` maps a
    group to its width; ``tasks`` bounds how many tasks hold points of a run, when the caller knows it.
    Without ``errors``, ``sse`` and ``sum_distance`` are not to be used.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    by_group: dict = {}
    for r in runs:
        mat, live = _center_matrix(r.centers, dims[r.group])
        by_group.setdefault(r.group, []).append((r.run, mat, live))
    blocks = _packed_blocks if "width" in points.columns else _blocks
    partial = points.mapInArrow(_lloyd_kernel(by_group, to_arrow_schema(_PARTIAL_SCHEMA), blocks, errors), _PARTIAL_SCHEMA)
    tasks = tasks if tasks is not None else task_count(points)
    if tasks * sum(len(r.centers) * (3 + dims[r.group]) for r in runs) > _DIRECT_VALUES:
        partial = partial.groupBy("run", "part").applyInArrow(_add_partials, _PARTIAL_SCHEMA)
    out = {r.run: np.zeros((len(r.centers), 3 + dims[r.group])) for r in runs}
    merged = partial.toArrow()
    for run, part, stats in zip(*(merged.column(name) for name in ("run", "part", "stats"))):
        own = out[run.as_py()][part.as_py() * _PART :][:_PART]
        own += np.frombuffer(stats.as_buffer(), dtype=np.float64).reshape(own.shape)
    return out


def cluster_stats(points: DataFrame, runs: list[KMeansRun], dims: dict) -> dict:
    """One pass: ``(run, cluster) -> (n, sse, sum_distance, coordinate sums)`` of clusters that hold points."""
    stats = run_stats(points, runs, dims)
    return {(run, c): (int(v[0]), float(v[1]), float(v[2]), v[3:]) for run, rows in stats.items() for c, v in enumerate(rows) if v[0]}


def lloyd_update(run: KMeansRun, stats: np.ndarray, on_empty: str, tol: float, errors: bool = True) -> None:
    """Apply one iteration's statistics (of ``run_stats``) to ``run``: new centers, counts, trace entry."""
    old, live = _center_matrix(run.centers, stats.shape[1] - 3)
    held = live & (stats[:, 0] > 0)
    new = old.copy()
    new[held] = stats[held, 3:] / stats[held, :1]
    kept = live if on_empty == KEEP else held
    shifts = np.sqrt(((new - old) ** 2).sum(axis=1))[kept]
    run.start_centers = run.centers
    run.centers = [center if keep else None for center, keep in zip(new, kept)]
    run.counts = stats[:, 0].astype(int).tolist()
    run.t += 1
    max_shift = float(shifts.max()) if len(shifts) else None
    run.trace.append((run.t, float(stats[:, 1].sum()) if errors else None, max_shift, int(kept.sum())))
    run.converged = max_shift is None or max_shift <= tol
    run.done = run.converged


def _in_few_tasks(packed: DataFrame) -> DataFrame:
    """The cached rows of ``pack_points`` in as many tasks as there are cores, or a multiple if they are many bytes."""
    size = packed.agg(F.sum(F.length("features"))).first()[0] or 0
    cores = packed.sparkSession.sparkContext.defaultParallelism
    return packed.coalesce(cores * max(1, math.ceil(size / (cores * _TASK_BYTES))))


def fit_runs(
    points: DataFrame,
    runs: list[KMeansRun],
    dims: dict,
    tol: float = 1e-6,
    max_iter: int = 100,
    on_empty: str = RETIRE,
    progress=None,
    errors: bool = True,
) -> list[KMeansRun]:
    """Iterate every run until it converges or reaches ``max_iter``.

    ``points`` has ``group`` and ``features``; it is read once, and kept in packed form for the
    iterations. It may also be what ``pack_points`` returns, which the caller then keeps. ``progress(runs)`` is called after each completed iteration. Without ``errors`` the
    runs' traces lack the squared errors, which saves a part of the work.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    own = None if "width" in points.columns else pack_points(points.select("group", "features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pts = _in_few_tasks((points if own is None else own).select("group", "width", "features"))
        tasks = task_count(pts)
        while True:
            live = [r for r in runs if not r.done and r.t < max_iter]
            if not live:
                break
            stats = run_stats(pts, live, dims, tasks, errors)
            for r in live:
                lloyd_update(r, stats[r.run], on_empty, tol, errors)
                if r.t >= max_iter:
                    r.done = True
            if progress is not None:
                progress(runs)
        return runs
    finally:
        if own is not None:
            own.unpersist()


def evaluate(points: DataFrame, runs: list[KMeansRun], dims: dict) -> None:
    """Label points with each run's final centers; set ``counts``, ``sse``, ``sum_distance``.

    The errors don't depend on the order of the clusters, so runs that end in the same clusters tie.
    """
    stats = run_stats(points.select("group", "features"), runs, dims)
    for r in runs:
        r.counts = stats[r.run][:, 0].astype(int).tolist()
        r.sse, r.sum_distance = (math.fsum(v) for v in stats[r.run][:, 1:3].T)


def centers_schema(key_name: str = "run") -> T.StructType:
    """Schema of a final-centers table: key, cluster, center (NULL when retired)."""
    return T.StructType(
        [
            T.StructField(key_name, T.LongType()),
            T.StructField("cluster", T.IntegerType()),
            T.StructField("center", T.ArrayType(T.DoubleType())),
        ]
    )


def as_list(center) -> list | None:
    """A center as a list of floats, or None."""
    return None if center is None else [float(v) for v in center]


def finite(v) -> float | None:
    """``v`` as a float, or None when missing or not finite."""
    return None if v is None or not math.isfinite(v) else float(v)
