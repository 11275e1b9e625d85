"""Streaming jobs over point loads: de-duplicating sink, labeling, online k-means.

Point loads are landed in ``loaded_at`` order and read as a stream. A stateful
``dropDuplicates`` on ``point_id`` keeps each point once across micro-batches and
restarts; the file sink with a checkpoint commits each micro-batch exactly once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.functions.vectors import center_distances, nearest_index
from tallfit.operators.joins import bounded_broadcast
from tallfit.operators.kmeans import KMeansRun, as_list, cluster_stats
from tallfit.plans.clustering import CenterSets
from tallfit.session import new_output_dir
from tallfit.sources.points import POINT_COLUMNS, invalid_reason
from tallfit.sources.outputs import read_existing
from tallfit.sources.tables import dataset_dims, read_table
from tallfit.streaming.replay import land_in_arrival_order, run_until_done, stream_source


def _landed_points(spark: SparkSession, data_dir: str, work_dir: str, n_files: int) -> tuple[str, T.StructType]:
    points = read_table(spark, data_dir, "points", *POINT_COLUMNS)
    landing = f"{work_dir}/landing"
    land_in_arrival_order(points, "loaded_at", landing, n_files)
    return landing, points.schema


def dedupe_sink_query(spark: SparkSession, schema, landing: str, sink: str, checkpoint: str):
    """Start the exactly-once de-duplicating copy of a point stream into ``sink``."""
    rows = stream_source(spark, schema, landing).dropDuplicates(["point_id"])
    return (
        rows.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def stream_points_dedupe_sink(spark: SparkSession, data_dir: str, work_dir: str | None = None, n_files: int = 5) -> DataFrame:
    """Stream point loads into a sink holding each ``point_id`` exactly once.

    Run again with the same ``work_dir`` after a stop, the query resumes after the
    last committed micro-batch; the file sink's commit log keeps replays out.
    """
    work_dir = work_dir or new_output_dir(spark, "stream_points_sink")
    landing, schema = _landed_points(spark, data_dir, work_dir, n_files)
    sink = f"{work_dir}/sink"
    run_until_done(dedupe_sink_query(spark, schema, landing, sink, f"{work_dir}/checkpoint"))
    run_until_done(dedupe_sink_query(spark, schema, landing, sink, f"{work_dir}/checkpoint"))
    return spark.read.schema(schema).parquet(sink)


def stream_assign_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 5, n_files: int = 5
) -> DataFrame:
    """Label arriving points with the nearest center of every usable k = 5 set of their data set.

    Points are de-duplicated by ``point_id`` in the stream, validated against the
    catalog (a stream-static join with the broadcast catalog) and joined to the
    broadcast table of center sets; labels go to a parquet sink once per point.
    """
    work_dir = work_dir or new_output_dir(spark, "stream_assign_points")
    landing, schema = _landed_points(spark, data_dir, work_dir, n_files)
    sets = CenterSets(spark, data_dir, k)
    centers = bounded_broadcast(sets.frame(spark, only_usable=True))
    dims = dataset_dims(spark, data_dir)
    rows = stream_source(spark, schema, landing).dropDuplicates(["point_id"]).join(dims, "dataset_id")
    valid = rows.where(invalid_reason(F.col("features"), F.col("dim")).isNull())
    ds = center_distances(F.col("features"), F.col("centers"))
    labeled = valid.join(centers, "dataset_id").select(
        "set_id", "point_id", nearest_index(ds).alias("cluster"), F.array_min(ds).alias("distance")
    )
    sink = f"{work_dir}/labels"
    query = (
        labeled.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()
    )
    run_until_done(query)
    return spark.read.schema(labeled.schema).parquet(sink)


_STATE_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("batches", T.LongType()),
    ]
)


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, decay: float = 0.5, k: int = 5,
    n_files: int = 5,
) -> DataFrame:
    """Online k-means: each micro-batch of points moves the centers, old batches fade.

    Starting from every usable k = 5 center set (weight 0), a batch with ``m`` points
    nearest to a center with weight ``w`` and batch mean ``b`` moves it to
    ``(decay * w * c + m * b) / (decay * w + m)`` and sets its weight to
    ``decay * w + m``; ``decay = 1`` weighs all batches alike, smaller values forget
    older batches faster. Per-batch cluster sums come from the shared k-means
    kernel; the centers after each batch are stored under ``work_dir/state``, keyed
    by batch id, so a restarted query continues from the last committed batch.
    """
    work_dir = work_dir or new_output_dir(spark, "stream_kmeans_update")
    landing, schema = _landed_points(spark, data_dir, work_dir, n_files)
    sets = CenterSets(spark, data_dir, k)
    dims = dataset_dims(spark, data_dir)
    state_dir = f"{work_dir}/state"

    def initial():
        runs = sets.runs()
        return {r.run: (r.group, [np.asarray(c) for c in r.centers], [0.0] * len(r.centers), 0) for r in runs}

    def load(before: int):
        snaps = read_existing(spark, state_dir)
        last = None if snaps is None else snaps.where(F.col("batch") < before).agg(F.max("batch")).first()[0]
        if last is None:
            return initial()
        state: dict = {}
        for r in spark.read.parquet(f"{state_dir}/batch={last:09d}").collect():
            g, cs, ws, nb = state.setdefault(r["set_id"], (r["dataset_id"], [None] * k, [0.0] * k, r["batches"]))
            cs[r["cluster"]] = np.asarray(r["center"])
            ws[r["cluster"]] = r["weight"]
        return state

    def update(batch: DataFrame, batch_id: int) -> None:
        state = load(batch_id)
        runs = [KMeansRun(run=s, group=g, centers=cs) for s, (g, cs, _, _) in state.items()]
        view = batch.select(F.col("dataset_id").alias("group"), "features")
        stats = cluster_stats(view, runs, sets.dims)
        rows = []
        for s, (g, cs, ws, nb) in state.items():
            for c in range(len(cs)):
                m, _, _, sums = stats.get((s, c), (0, 0.0, 0.0, None))
                w = decay * ws[c]
                center = cs[c] if m == 0 else (w * cs[c] + sums) / (w + m)
                rows.append((int(s), c, int(g), float(w + m), as_list(center), int(nb + 1)))
        spark.createDataFrame(rows, _STATE_SCHEMA).write.mode("overwrite").parquet(
            f"{state_dir}/batch={batch_id:09d}"
        )

    rows = stream_source(spark, schema, landing).dropDuplicates(["point_id"]).join(dims, "dataset_id")
    valid = rows.where(invalid_reason(F.col("features"), F.col("dim")).isNull()).select("dataset_id", "features")
    query = (
        valid.writeStream.foreachBatch(update).option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True).start()
    )
    run_until_done(query)
    snaps = spark.read.parquet(state_dir)
    last = snaps.agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{state_dir}/batch={last:09d}")
