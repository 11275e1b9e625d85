"""K-means jobs over the point sets and their given center sets.

Center sets (``center_sets``: ``set_id, dataset_id, cluster, center``) are model
state: k centers each, a few per data set. They are loaded on the driver after a
size check and handed to the iteration kernel of ``tallfit.operators.kmeans``; the
points stay in Spark. Its kernel also labels the points for the per-point outputs (labels,
distances, outliers).
"""

from __future__ import annotations

import contextlib

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.functions.hashing import seeded_uniform
from tallfit.functions.timeutil import utc_instant
from tallfit.functions.vectors import center_distances, euclidean, nearest_index, squared_distance
from tallfit.operators.center_tables import fit_center_table, nearest_centers
from tallfit.operators.joins import bounded_broadcast
from tallfit.operators.kmeans import (
    KEEP,
    RETIRE,
    KMeansRun,
    as_list,
    cluster_stats,
    evaluate,
    fit_runs,
    label_packed,
    lloyd_update,
    pack_points,
    run_stats,
)
from tallfit.operators.progress import IterationLog
from tallfit.plans.features import embedding_rows
from tallfit.session import new_output_dir
from tallfit.sources.outputs import read_existing, write_table
from tallfit.sources.points import VALID_POINTS_SQL, valid_points
from tallfit.sources.tables import read_table

# Largest center table loaded as model state (rows of set_id, cluster).
MAX_CENTER_ROWS = 1_000_000

TOL = 1e-6
MAX_ITER = 100

_CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)


class CenterSets:
    """Given center sets with their data set widths, split into usable and skipped."""

    def __init__(self, spark: SparkSession, data_dir: str, k: int | None = None):
        cs = read_table(spark, data_dir, "center_sets", "set_id", "dataset_id", "cluster", "center").dropDuplicates(
            ["set_id", "cluster"]
        )
        dims = read_table(spark, data_dir, "datasets", "dataset_id", "dim")
        rows = cs.join(F.broadcast(dims), "dataset_id")
        if rows.count() > MAX_CENTER_ROWS:
            raise ValueError("center table is too large to hold as model state")
        self.dims: dict = {}
        sets: dict = {}
        for r in rows.collect():
            self.dims[r["dataset_id"]] = r["dim"]
            entry = sets.setdefault(r["set_id"], {"dataset_id": r["dataset_id"], "centers": {}})
            entry["centers"][r["cluster"]] = r["center"]
        self.sets = {}
        for set_id, entry in sorted(sets.items()):
            k_set = max(entry["centers"]) + 1
            if k is not None and k_set != k:
                continue
            centers = [entry["centers"].get(c) for c in range(k_set)]
            self.sets[set_id] = (entry["dataset_id"], centers)

    def width(self, dataset_id) -> int:
        return self.dims[dataset_id]

    def usable(self) -> dict:
        """Sets whose centers all have the data set's width."""
        return {
            s: (d, c) for s, (d, c) in self.sets.items()
            if all(x is not None and len(x) == self.dims[d] for x in c)
        }

    def skipped(self) -> list:
        """Set ids with a missing or wrong-length center."""
        usable = self.usable()
        return [s for s in self.sets if s not in usable]

    def runs(self, only_usable: bool = True) -> list[KMeansRun]:
        """One run per set; with ``only_usable=False`` wrong-length centers are ignored (NULL)."""
        chosen = self.usable() if only_usable else self.sets
        out = []
        for s, (d, centers) in chosen.items():
            cs = [np.asarray(c, dtype=np.float64) if c is not None and len(c) == self.dims[d] else None for c in centers]
            out.append(KMeansRun(run=s, group=d, centers=cs))
        return out

    def frame(self, spark: SparkSession, only_usable: bool = False) -> DataFrame:
        """``set_id, dataset_id, centers`` with wrong-length centers as NULL entries."""
        chosen = self.usable() if only_usable else self.sets
        rows = [
            (int(s), int(d), [c if c is not None and len(c) == self.dims[d] else None for c in centers])
            for s, (d, centers) in chosen.items()
        ]
        return spark.createDataFrame(rows, _CENTERS_SCHEMA)


@contextlib.contextmanager
def cached_points(points: DataFrame, group: str | None = "group"):
    """Persist a point table for the duration of a job, grouped rows kept together.

    The ``group`` column, when present, is sorted within each partition first (no
    shuffle), so the k-means kernel sees few groups per Arrow batch.
    """
    ordered = points.sortWithinPartitions(group) if group in points.columns else points
    cached = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()


def _kernel_view(points: DataFrame, group: str = "dataset_id") -> DataFrame:
    return points.select(F.col(group).alias("group"), "features")


def final_centers_frame(spark: SparkSession, runs: list[KMeansRun]) -> DataFrame:
    """``set_id, dataset_id, centers`` of the runs' final (or current) centers."""
    rows = [(int(r.run), int(r.group), [as_list(c) for c in r.centers]) for r in runs]
    return spark.createDataFrame(rows, _CENTERS_SCHEMA)


def packed_points(points: DataFrame) -> DataFrame:
    """Points with their ids in the packed form that k-means reads."""
    return pack_points(points.select(F.col("dataset_id").alias("group"), F.col("point_id").alias("id"), "features"))


def label_points(packed: DataFrame, centers: DataFrame) -> DataFrame:
    """Each of the ``packed_points`` against each center set of its data set: ``set_id, point_id, cluster, distance``.

    ``centers`` (one row per set) is model state. The nearest center is the first at the smallest
    distance, and NULL centers never win.
    """
    runs = [
        KMeansRun(run=r["set_id"], group=r["dataset_id"], centers=[None if c is None else np.asarray(c) for c in r["centers"]])
        for r in centers.collect()
    ]
    return label_packed(packed, runs).select(F.col("run").alias("set_id"), F.col("id").alias("point_id"), "cluster", "distance")


def run_rows(runs: list[KMeansRun], counts: bool = True) -> list[tuple]:
    """``(set_id, cluster, dataset_id, n, center, iterations, converged)`` per cluster."""
    out = []
    for r in runs:
        for c, center in enumerate(r.centers):
            n = r.counts[c] if counts and c < len(r.counts) else 0
            out.append((int(r.run), c, int(r.group), int(n), as_list(center), int(r.t), bool(r.converged)))
    return out


_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


def _fit_given_sets(spark: SparkSession, data_dir: str, log: IterationLog | None = None, k: int | None = None,
                    points: DataFrame | None = None, errors: bool = False):
    sets = CenterSets(spark, data_dir, k)
    runs = sets.runs()
    pts = points if points is not None else valid_points(spark, data_dir)
    view = pts if "width" in pts.columns else _kernel_view(pts)
    progress = None
    if log is not None:
        _resume(runs, log)
        progress = _kmeans_progress(spark, log)
    fit_runs(view, runs, sets.dims, TOL, MAX_ITER, RETIRE, progress, errors)
    return sets, runs


def _center_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given centers as ``run, group, cluster, center`` with ``usable``: all of the set's centers are there and fit."""
    given = read_table(spark, data_dir, "center_sets", "set_id", "dataset_id", "cluster", "center").dropDuplicates(["set_id", "cluster"])
    dims = read_table(spark, data_dir, "datasets", "dataset_id", "dim")
    own = Window.partitionBy("set_id")
    fits = F.coalesce(F.size("center") == F.col("dim"), F.lit(False))
    usable = F.min(fits).over(own) & (F.count("*").over(own) == F.max("cluster").over(own) + 1)
    return given.join(F.broadcast(dims), "dataset_id").select(
        F.col("set_id").alias("run"), F.col("dataset_id").alias("group"), "cluster", "center", usable.alias("usable"))


def _many_centers(spark: SparkSession, data_dir: str, max_rows: int) -> bool:
    return read_table(spark, data_dir, "center_sets", "set_id").count() > max_rows


def _table_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_points(spark, data_dir).select(F.col("dataset_id").alias("group"), F.col("point_id").alias("id"), "features")


def kmeans_per_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_center_rows: int = MAX_CENTER_ROWS) -> DataFrame:
    """K-means from every usable center set over the valid points of its data set.

    All sets iterate in the same Spark jobs. Empty clusters retire; a set stops after
    the first iteration in which no live center moved more than 1e-6, or after 100.
    Writes the final centers (``out_dir/centers``) and the skipped sets
    (``out_dir/skipped``); returns one row per set and cluster. With more than
    ``max_center_rows`` centers these stay a table and never pass through the driver.
    """
    out_dir = out_dir or new_output_dir(spark, "kmeans_per_dataset")
    if _many_centers(spark, data_dir, max_center_rows):
        given = write_table(_center_table(spark, data_dir), f"{out_dir}/given")
        given.where("not usable").select(F.col("run").alias("set_id")).distinct().write.mode("overwrite").parquet(f"{out_dir}/skipped")
        fitted = fit_center_table(_table_points(spark, data_dir), given.where("usable"), TOL, MAX_ITER, RETIRE)
        named = fitted.select(F.col("run").alias("set_id"), "cluster", F.col("group").alias("dataset_id"), "n", "center", "iterations", "converged")
        return write_table(named, f"{out_dir}/centers")
    sets, runs = _fit_given_sets(spark, data_dir)
    spark.createDataFrame([(int(s),) for s in sets.skipped()], "set_id bigint").write.mode("overwrite").parquet(
        f"{out_dir}/skipped"
    )
    result = spark.createDataFrame(run_rows(runs), _RESULT_SCHEMA)
    return write_table(result, f"{out_dir}/centers")


_KM_STATE = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("done", T.BooleanType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("start_centers", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)


def _resume(runs: list[KMeansRun], log: IterationLog) -> None:
    latest = log.latest()
    if latest is None:
        return
    state = {r["set_id"]: r for r in latest[1].collect()}
    for run in runs:
        s = state.get(run.run)
        if s is None:
            continue
        run.t, run.done, run.converged = s["t"], s["done"], s["converged"]
        run.centers = [None if c is None else np.asarray(c) for c in s["centers"]]
        run.start_centers = [None if c is None else np.asarray(c) for c in s["start_centers"] or []]
        run.counts = list(s["counts"] or [])


def _kmeans_progress(spark: SparkSession, log: IterationLog):
    def record(runs: list[KMeansRun]) -> None:
        rows = [
            (int(r.run), int(r.t), bool(r.done), bool(r.converged), [as_list(c) for c in r.centers],
             [as_list(c) for c in r.start_centers], [int(n) for n in r.counts])
            for r in runs
        ]
        log.record(max(r.t for r in runs), spark.createDataFrame(rows, _KM_STATE))

    return record


def kmeans_restart_after_stop(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """``kmeans_per_dataset`` that records every set's state after each iteration.

    Started again with the same ``work_dir`` after a stop, it resumes from the last
    completed iteration; started after it finished, it returns the stored result
    without iterating. The final centers are written once.
    """
    work_dir = work_dir or new_output_dir(spark, "kmeans_restartable")
    final = f"{work_dir}/centers"
    if _exists(spark, final):
        return spark.read.schema(_RESULT_SCHEMA).parquet(final)
    return _restartable(spark, data_dir, work_dir, final)


def _exists(spark: SparkSession, path: str) -> bool:
    """True once the table at ``path`` was written in full, which a marker beside it says."""
    return read_existing(spark, f"{path}-complete") is not None


def _restartable(spark: SparkSession, data_dir: str, work_dir: str, final: str) -> DataFrame:
    log = IterationLog(spark, f"{work_dir}/progress")
    _, runs = _fit_given_sets(spark, data_dir, log=log)
    out = write_table(spark.createDataFrame(run_rows(runs), _RESULT_SCHEMA), final)
    spark.range(1).write.mode("overwrite").parquet(f"{final}-complete")
    return out


def point_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every valid point to its nearest final center, per usable center set."""
    with cached_points(packed_points(valid_points(spark, data_dir)), None) as cached:
        _, runs = _fit_given_sets(spark, data_dir, points=cached)
        labeled = label_points(cached, final_centers_frame(spark, runs))
        out = labeled.select(
            "set_id", "point_id", "cluster", "distance",
            (F.col("distance") * F.col("distance")).alias("squared_distance"),
        )
        return write_table(out, new_output_dir(spark, "point_error"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean and largest distance and squared error of each final cluster."""
    errors = point_error(spark, data_dir)
    return errors.groupBy("set_id", "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.sum("squared_distance").alias("sum_squared_distance"),
    )


def kmeans_farthest_points(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Per center set, the ``top`` points farthest from their nearest final center.

    The rank filter is applied per task before the shuffle (a window group limit), so
    only ``top`` rows per set leave each task.
    """
    errors = point_error(spark, data_dir)
    order = Window.partitionBy("set_id").orderBy(F.col("distance").desc(), F.col("point_id"))
    ranked = errors.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return ranked.select("set_id", F.col("position").cast("int"), "point_id", "cluster", "distance")


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of every center set's final clusters over all points, and the best set.

    Distances are squared, so a point's mean distance to a whole cluster follows from the cluster's
    mean and spread, and no pair of points is formed. Sets with fewer than two clusters that hold
    points are left out; of equally good sets the one with the smallest ``set_id`` is best.
    """
    with cached_points(valid_points(spark, data_dir).select("dataset_id", "features"), "dataset_id") as cached:
        sets, runs = _fit_given_sets(spark, data_dir, points=cached)
        stats = cluster_stats(_kernel_view(cached), runs, sets.dims)
        rows = []
        for r in runs:
            clusters = []
            for c, center in enumerate(r.centers):
                n, sse, _, sums = stats.get((r.run, c), (0, 0.0, 0.0, None))
                if n:
                    mean = sums / n
                    clusters.append((n, as_list(mean), max(float(sse / n - ((mean - center) ** 2).sum()), 0.0)))
                else:
                    clusters.append(None)
            if sum(c is not None for c in clusters) > 1:
                rows.append((int(r.run), int(r.group), [as_list(c) for c in r.centers], clusters))
        table = spark.createDataFrame(
            rows, "set_id bigint, dataset_id bigint, centers array<array<double>>, "
            "clusters array<struct<n:bigint,mean:array<double>,spread:double>>",
        )
        joined = cached.join(bounded_broadcast(table), "dataset_id")
        own = joined.withColumn("_own", nearest_index(center_distances(F.col("features"), F.col("centers"))))
        far = own.withColumn("_far", F.transform("clusters", lambda c: squared_distance(F.col("features"), c["mean"]) + c["spread"]))
        size = F.get("clusters", F.col("_own"))["n"]
        a = F.get("_far", F.col("_own")) * size / (size - 1)
        b = F.array_min(F.filter("_far", lambda d, i: i != F.col("_own")))
        value = F.when((size > 1) & (F.greatest("_a", "_b") > 0), (F.col("_b") - F.col("_a")) / F.greatest("_a", "_b")).otherwise(0.0)
        scored = far.withColumns({"_a": F.when(size > 1, a), "_b": b}).withColumn("_value", value)
        means = scored.groupBy("set_id", "dataset_id").agg(
            F.first(F.size(F.filter("clusters", lambda c: c.isNotNull()))).alias("clusters"),
            F.count(F.lit(1)).alias("n"), F.avg("_value").alias("silhouette"),
        )
        means = write_table(means, new_output_dir(spark, "silhouette"))
    sets_of = Window.partitionBy("dataset_id")
    good = F.col("silhouette") > F.max("silhouette").over(sets_of) - 1e-9
    ranked = means.withColumn("_good", F.when(good, F.col("set_id")))
    return ranked.withColumn("best", F.coalesce(F.col("set_id") == F.min("_good").over(sets_of), F.lit(False))).drop("_good")


_TRACE_SCHEMA = "set_id bigint, t int, assigned_sse double, max_shift double, live_centers int"


def kmeans_iteration_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable set and iteration: squared error at the start, largest move, live centers."""
    _, runs = _fit_given_sets(spark, data_dir, errors=True)
    rows = [(int(r.run), int(t), float(sse), mx, int(live)) for r in runs for (t, sse, mx, live) in r.trace]
    return spark.createDataFrame(rows, _TRACE_SCHEMA)


def nearest_center_assignment(spark: SparkSession, data_dir: str, max_center_rows: int = MAX_CENTER_ROWS) -> DataFrame:
    """Nearest center of each set (wrong-length centers ignored) for every valid point.

    With more than ``max_center_rows`` centers these stay a table, which the points meet in blocks.
    """
    if _many_centers(spark, data_dir, max_center_rows):
        near = nearest_centers(_table_points(spark, data_dir), _center_table(spark, data_dir))
        return near.select(F.col("run").alias("set_id"), F.col("id").alias("point_id"), "cluster", "distance")
    sets = CenterSets(spark, data_dir)
    return label_points(packed_points(valid_points(spark, data_dir)), sets.frame(spark))


def point_center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every valid point to every center of each set of its data set.

    NULL where the center's length differs from the point's.
    """
    cs = read_table(spark, data_dir, "center_sets", "set_id", "dataset_id", "cluster", "center").dropDuplicates(
        ["set_id", "cluster"]
    )
    pts = valid_points(spark, data_dir)
    joined = pts.join(bounded_broadcast(cs), "dataset_id")
    return joined.select("set_id", "point_id", "cluster", euclidean(F.col("features"), F.col("center")).alias("distance"))


def _one_step(spark: SparkSession, data_dir: str):
    sets = CenterSets(spark, data_dir)
    runs = sets.runs(only_usable=False)
    view = _kernel_view(valid_points(spark, data_dir))
    return sets, runs, run_stats(view, runs, sets.dims)


def lloyd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means update from every given set: new centers, counts, moves, convergence."""
    _, runs, stats = _one_step(spark, data_dir)
    rows = []
    for r in runs:
        lloyd_update(r, stats[r.run], RETIRE, TOL)
        for c, (old, new) in enumerate(zip(r.start_centers, r.centers)):
            shift = None if old is None or new is None else float(np.sqrt(((new - old) ** 2).sum()))
            rows.append((int(r.run), c, int(r.counts[c]), as_list(new), shift, bool(r.converged)))
    return spark.createDataFrame(rows, "set_id bigint, cluster int, n bigint, center array<double>, shift double, converged boolean")


def cluster_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and per-dimension coordinate sums of each cluster under the given centers."""
    _, runs, stats = _one_step(spark, data_dir)
    rows = []
    for r in runs:
        for c, (n, _, _, *sums) in enumerate(stats[r.run]):
            if n > 0:
                rows.extend((int(r.run), c, j, int(n), float(v)) for j, v in enumerate(sums))
    return spark.createDataFrame(rows, "set_id bigint, cluster int, dim int, n bigint, total double")


def kmeans_assign_new_points(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-03-23 00:00:00", k: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit on points loaded before ``cutoff``, save the centers, label later points.

    The fitted centers are written as a model table (``out_dir/model``) and read back
    before labeling, so labels come from the stored model.
    """
    out_dir = out_dir or new_output_dir(spark, "kmeans_model")
    pts = valid_points(spark, data_dir)
    before = F.col("loaded_at") < utc_instant(cutoff)
    _, runs = _fit_given_sets(spark, data_dir, k=k, points=pts.where(before))
    final_centers_frame(spark, runs).write.mode("overwrite").parquet(f"{out_dir}/model")
    model = spark.read.parquet(f"{out_dir}/model")
    return label_points(packed_points(pts.where(~before)), model)


def fit_starts(points: DataFrame, starts: DataFrame, max_center_rows: int = MAX_CENTER_ROWS) -> DataFrame:
    """K-means of ``points`` (``group, id, features``) from the centers in ``starts`` (``run, group, cluster, center``).

    Returns what ``fit_center_table`` does. Up to ``max_center_rows`` centers are kept on the driver.
    """
    if starts.count() > max_center_rows:
        return fit_center_table(points, starts, TOL, MAX_ITER, RETIRE)
    given: dict[tuple, list] = {}
    for r in sorted(starts.collect(), key=lambda r: (r["run"], r["cluster"])):
        given.setdefault((r["run"], r["group"]), []).append(np.asarray(r["center"]))
    runs = [KMeansRun(run=run, group=g, centers=centers) for (run, g), centers in given.items()]
    fit_runs(points, runs, {r.group: len(r.centers[0]) for r in runs}, TOL, MAX_ITER, RETIRE)
    rows = [
        (r.run, r.group, c, int(r.counts[c]), as_list(r.centers[c]), as_list(r.start_centers[c]), int(r.t), bool(r.converged))
        for r in runs for c in range(len(r.centers))
    ]
    return points.sparkSession.createDataFrame(
        rows, "run bigint, group bigint, cluster int, n bigint, center array<double>, start array<double>, iterations int, converged boolean")


def point_codebook(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_center_rows: int = MAX_CENTER_ROWS) -> DataFrame:
    """Each valid point's code in a codebook of about the square root of n centers per data set, and its squared error.

    K-means starts from the points with the smallest ids. The codebooks are written to
    ``out_dir/codebook``; with more than ``max_center_rows`` centers they never pass through the driver.
    """
    out_dir = out_dir or new_output_dir(spark, "point_codebook")
    # With the points of a set side by side, a task sums over the codebooks of one or two sets, not of all.
    points = write_table(_table_points(spark, data_dir).repartitionByRange("group", "id"), f"{out_dir}/points")
    sizes = points.groupBy("group").agg(F.ceil(F.sqrt(F.count("*"))).alias("k"))
    place = F.row_number().over(Window.partitionBy("group").orderBy("id"))
    # No set has more centers than the largest one, which lets each task keep its first points only.
    largest = sizes.agg(F.max("k")).first()[0] or 0
    first = points.withColumn("place", place).where(F.col("place") <= largest).join(sizes, "group").where("place <= k")
    starts = write_table(first.select(
        F.col("group").alias("run"), "group", (F.col("place") - 1).cast("int").alias("cluster"), F.col("features").alias("center")), f"{out_dir}/starts")
    fitted = fit_starts(points, starts, max_center_rows).select("run", "group", "cluster", "center")
    codebook = write_table(fitted, f"{out_dir}/codebook")
    near = nearest_centers(points, codebook)
    return near.select(
        F.col("id").alias("point_id"), F.col("run").alias("dataset_id"), F.col("cluster").alias("code"), (F.col("distance") * F.col("distance")).alias("squared_error"))


def embedding_kmeans_first_four(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Four clusters of the 64-dimensional embeddings, started from the four first vectors."""
    rows = embedding_rows(spark, data_dir)
    seeds = rows.orderBy("vec_id").limit(k).collect()
    run = KMeansRun(run=0, group=0, centers=[np.asarray(r["features"]) for r in seeds])
    view = rows.select(F.lit(0).alias("group"), "features")
    fit_runs(view, [run], {0: 64}, TOL, MAX_ITER, RETIRE)
    out = [(c, int(run.counts[c]), as_list(center), int(run.t), bool(run.converged))
           for c, center in enumerate(run.centers)]
    return spark.createDataFrame(out, "cluster int, n bigint, center array<double>, iterations int, converged boolean")


def seeded_starts(vectors: DataFrame, key: str, id_col: str, runs: DataFrame, k, hash_parts) -> DataFrame:
    """Per row of ``runs``: the ``k`` vectors of its group with the smallest seeded hash.

    ``runs`` holds the group ``key`` and the run columns; ``k`` is an int or a column
    of ``runs``. A vector's rank key is ``u(hash_parts..., id)`` (ties to the smaller
    id), and the chosen vectors become clusters 0 ... k-1 in that order. Only ids are
    ranked, and a window group limit keeps at most ``k`` of them per run in every task
    before the shuffle; the vectors of the few chosen ids are looked up afterwards.
    """
    run_cols = [c for c in runs.columns if c != key]
    paired = vectors.select(key, id_col).join(F.broadcast(runs), key)
    u = seeded_uniform(*[F.col(c) for c in hash_parts], F.col(id_col))
    order = Window.partitionBy(key, *run_cols).orderBy(u, F.col(id_col))
    limit = F.col(k) if isinstance(k, str) else F.lit(k)
    chosen = paired.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= limit)
    return vectors.join(bounded_broadcast(chosen), [key, id_col]).select(
        key, *run_cols, (F.col("_rank") - 1).cast("int").alias("cluster"), "features"
    )


def kmeans_best_of_restarts(spark: SparkSession, data_dir: str, k: int = 5, n_runs: int = 10) -> DataFrame:
    """Per point set: ten seeded random starts with k = 5; keep the lowest squared error.

    Empty clusters keep their center and runs stop when no center moves more than
    1e-4. All data sets and runs iterate together in the same Spark jobs.
    """
    pts = valid_points(spark, data_dir)
    with cached_points(pts.select("point_id", "dataset_id", "features"), "dataset_id") as cached:
        datasets = [r["dataset_id"] for r in cached.select("dataset_id").distinct().collect()]
        run_table = spark.createDataFrame([(d, r) for d in datasets for r in range(n_runs)], "dataset_id bigint, r int")
        starts = seeded_starts(cached, "dataset_id", "point_id", run_table, k, ["dataset_id", "r"]).collect()
        grouped: dict = {}
        for s in starts:
            grouped.setdefault((s["dataset_id"], s["r"]), {})[s["cluster"]] = np.asarray(s["features"])
        runs, dims = [], {}
        for i, ((d, r), cs) in enumerate(sorted(grouped.items())):
            centers = [cs[c] for c in sorted(cs)]
            dims[d] = len(centers[0])
            runs.append(KMeansRun(run=i, group=d, centers=centers, seed=r))
        view = cached.select(F.col("dataset_id").alias("group"), "features")
        fit_runs(view, runs, dims, 1e-4, MAX_ITER, KEEP, errors=False)
        evaluate(view, runs, dims)
    best: dict = {}
    for r in runs:
        cur = best.get(r.group)
        if cur is None or (r.sse, r.seed) < (cur.sse, cur.seed):
            best[r.group] = r
    rows = [
        (int(d), c, int(r.seed), as_list(center), int(r.counts[c]), float(r.sse))
        for d, r in sorted(best.items()) for c, center in enumerate(r.centers)
    ]
    return spark.createDataFrame(rows, "dataset_id bigint, cluster int, best_run int, center array<double>, n bigint, sse double")


def approx_kmeans_sample(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Approximate k-means centers of each point set from a seeded sample.

    Every data set is sampled at ``fraction``, whatever its size (a point is kept when
    ``u(seed, point_id) < fraction``, so the sample does not depend on partitioning, and
    copies of a point are left out before they are shuffled); every usable center set is
    then fitted on its sample only. Returns the final centers with the sample size, by
    which small samples can be told, and each cluster's count in the last iteration.
    Data sets without a sampled point give no rows.
    """
    sample = valid_points(spark, data_dir).where(seeded_uniform(F.lit(seed), F.col("point_id")) < fraction)
    _, runs = _fit_given_sets(spark, data_dir, points=sample)
    rows = run_rows(runs)
    sizes = {row["dataset_id"]: row["count"] for row in sample.groupBy("dataset_id").count().collect()}
    out = [(s, c, d, sizes.get(d, 0), n, center, t, conv) for (s, c, d, n, center, t, conv) in rows if d in sizes]
    return spark.createDataFrame(
        out,
        "set_id bigint, cluster int, dataset_id bigint, n_sample bigint, n bigint, center array<double>, "
        "iterations int, converged boolean",
    )


# Check SQL (DuckDB): distance from every valid point to every center of its sets.
POINT_CENTER_DISTANCES_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}),
c AS (SELECT DISTINCT set_id, dataset_id, cluster, center FROM center_sets)
SELECT c.set_id, v.point_id, c.cluster,
       CASE WHEN len(c.center) = len(v.features) THEN list_distance(v.features, c.center) END AS distance
FROM v JOIN c USING (dataset_id)
"""

# Check SQL (DuckDB): nearest center of each set, wrong-length centers ignored,
# ties to the lowest cluster.
NEAREST_CENTER_ASSIGNMENT_SQL = f"""
WITH d AS ({POINT_CENTER_DISTANCES_SQL}),
r AS (
    SELECT *, row_number() OVER (PARTITION BY set_id, point_id ORDER BY distance, cluster) AS rk
    FROM d WHERE distance IS NOT NULL
)
SELECT set_id, point_id, cluster, distance FROM r WHERE rk = 1
"""
