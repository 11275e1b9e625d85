"""Streaming and incremental regressions over timed (x, y) readings.

* ``stream_pair_fit``: a running fit per stream. Redelivered readings are dropped by
  a stateful de-duplication on ``obs_id``; the per-stream moments live in the state
  store and every micro-batch publishes a new snapshot of the fit table.
* ``stream_windowed_fit``: fits per stream and hourly event-time window, keeping a
  reading only when it arrived at most two hours after its window closed. A
  watermark on the event time lets Spark finalize and evict windows.
* ``daily_fit_upsert``: batch-incremental upsert of daily fits, recomputing only the
  days that each arriving batch touches.

Fit snapshots are written per micro-batch id, so a batch replayed after a failure
rewrites the same snapshot (idempotent sink).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.functions.timeutil import utc_day, utc_hour_start, utc_midnight
from tallfit.operators.joins import bounded_broadcast
from tallfit.operators.simple import simple_regression, with_coefficients, with_statistics, xy_moments
from tallfit.session import new_output_dir
from tallfit.sources.outputs import read_existing
from tallfit.sources.tables import read_table
from tallfit.streaming.replay import arrivals, land_in_arrival_order, run_until_done, stop_after_batches, stream_source

OBS_COLUMNS = ["obs_id", "dataset_id", "observed_at", "received_at", "x", "y"]

# Readings are kept for their hourly window when they arrive within this delay after it.
ALLOWED_LATENESS = "2 hours"
# One from the start of its hour is then this old.
OLDEST_ON_ARRIVAL = "3 hours"


def _fits(moments: DataFrame, *keys) -> DataFrame:
    return with_statistics(with_coefficients(moments)).select(*keys, "n", "slope", "intercept", "r2")


def _snapshot_writer(sink_dir: str, keys: list[str], incremental: bool):
    """foreachBatch function keeping ``sink_dir/batch=<id>`` snapshots of keyed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{sink_dir}/batch={batch_id:09d}"
        if incremental and batch_id > 0:
            prev = _latest_snapshot(spark, sink_dir, before=batch_id)
            if prev is not None:
                batch = prev.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        batch.write.mode("overwrite").parquet(path)

    return write


def _latest_snapshot(spark: SparkSession, sink_dir: str, before: int | None = None) -> DataFrame | None:
    snaps = read_existing(spark, sink_dir)
    if snaps is None:
        return None
    ids = snaps.select("batch").distinct()
    if before is not None:
        ids = ids.where(F.col("batch") < before)
    last = ids.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return spark.read.parquet(f"{sink_dir}/batch={last:09d}")


def start_pair_fit(spark: SparkSession, schema: T.StructType, landing_dir: str, work_dir: str, trigger: dict):
    """Start the running-fit query over ``landing_dir``; state and snapshots in ``work_dir``."""
    rows = stream_source(spark, schema, landing_dir)
    clean = rows.dropDuplicates(["obs_id"]).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = xy_moments(clean, ["dataset_id"])
    return (
        moments.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(f"{work_dir}/fits", ["dataset_id"], incremental=False))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def read_pair_fit(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest published fits of the running-fit query."""
    snap = _latest_snapshot(spark, f"{work_dir}/fits")
    return _fits(snap.drop("batch") if "batch" in snap.columns else snap, "dataset_id")


def stream_pair_fit(spark: SparkSession, data_dir: str, work_dir: str | None = None, n_files: int = 6) -> DataFrame:
    """Running simple regression per stream, read as a stream of arrival files.

    The readings are landed in arrival order (``received_at``) as ``n_files`` ranges
    and consumed one range per micro-batch; after each batch the fit table covers
    exactly the readings read so far. Returns the fits after the last batch.
    """
    work_dir = work_dir or new_output_dir(spark, "stream_pair_fit")
    obs = read_table(spark, data_dir, "observations", *OBS_COLUMNS)
    land_in_arrival_order(obs, "received_at", f"{work_dir}/landing", n_files)
    run_until_done(start_pair_fit(spark, obs.schema, f"{work_dir}/landing", work_dir, {"availableNow": True}))
    return read_pair_fit(spark, work_dir)


def stream_pair_fit_restart(spark: SparkSession, data_dir: str, work_dir: str | None = None, n_files: int = 6) -> DataFrame:
    """``stream_pair_fit`` stopped and restarted along the way; ends with the same fits.

    Arrival files land in three waves. The query is started, stopped after its first
    micro-batch, restarted to drain the first wave, then restarted after each later
    wave with the same checkpoint, so it resumes after the last committed batch.
    """
    work_dir = work_dir or new_output_dir(spark, "stream_pair_fit_restart")
    obs = read_table(spark, data_dir, "observations", *OBS_COLUMNS)
    landing = f"{work_dir}/landing"
    waves = [n_files // 3, n_files // 3, n_files - 2 * (n_files // 3)]
    bounds = obs.select(F.percentile_approx(F.col("received_at").cast("double"),
                                            [i / n_files for i in range(1, n_files)], 10_000)).first()[0]
    edges = [None, *bounds, None]
    first = 0
    for w, size in enumerate(waves):
        lo, hi = edges[first], edges[first + size]
        key = F.col("received_at").cast("double")
        part = obs
        if lo is not None:
            part = part.where(key > F.lit(lo))
        if hi is not None:
            part = part.where(key <= F.lit(hi))
        land_in_arrival_order(part, "received_at", landing, size, start=first)
        first += size
        if w == 0:
            q = start_pair_fit(spark, obs.schema, landing, work_dir, {"processingTime": "100 milliseconds"})
            stop_after_batches(q, 1)
        run_until_done(start_pair_fit(spark, obs.schema, landing, work_dir, {"availableNow": True}))
    return read_pair_fit(spark, work_dir)


def _window_rows(rows: DataFrame) -> DataFrame:
    start = utc_hour_start("observed_at")
    return rows.withColumn("window_start", start).withColumn(
        "on_time",
        F.col("received_at") <= start + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {ALLOWED_LATENESS}"),
    )


def stream_windowed_fit(spark: SparkSession, data_dir: str, work_dir: str | None = None, n_files: int = 6) -> DataFrame:
    """Fits per stream and UTC hour of event time, with readings up to two hours late.

    A reading counts for its window only if ``received_at <= window end + 2 h``; later
    ones are dropped and counted per data set (``work_dir/late``). Such a reading may be
    up to three hours old when it arrives, which is the watermark's delay; each range of
    arrival times is one micro-batch, whatever the number of its files, so the watermark
    never runs ahead of a reading that counts. Updated windows are merged into keyed
    snapshots after every micro-batch.
    """
    work_dir = work_dir or new_output_dir(spark, "stream_windowed_fit")
    obs = read_table(spark, data_dir, "observations", *OBS_COLUMNS)
    landing = f"{work_dir}/landing"
    for _ in arrivals(obs, "received_at", landing, n_files):
        run_until_done(_windowed_fit_query(spark, obs.schema, landing, work_dir))
    late_rows = _window_rows(stream_source(spark, obs.schema, landing).dropDuplicates(["obs_id"])).where(
        ~F.col("on_time")
    )
    late_q = (
        late_rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("late_rows"))
        .writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(f"{work_dir}/late", ["dataset_id"], incremental=False))
        .option("checkpointLocation", f"{work_dir}/checkpoint_late")
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(late_q)
    snap = _latest_snapshot(spark, f"{work_dir}/fits").drop("batch")
    return _fits(snap, "dataset_id", "window_start").select("dataset_id", "window_start", "n", "slope", "intercept")


def _windowed_fit_query(spark: SparkSession, schema, landing: str, work_dir: str):
    """Take in all readings that have landed since the last run as one micro-batch."""
    rows = _window_rows(
        stream_source(spark, schema, landing, all_at_once=True).withWatermark("observed_at", OLDEST_ON_ARRIVAL)
        .dropDuplicates(["obs_id"])
    )
    kept = rows.where(F.col("on_time") & F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = xy_moments(kept, ["dataset_id", F.window("observed_at", "1 hour").alias("w")]).select(
        "dataset_id", F.col("w.start").alias("window_start"), *[c for c in
        ["n", "sum_x", "sum_x2", "sum_y", "mean_x", "mean_y", "sxx", "syy", "sxy"]]
    )
    return (
        moments.writeStream.outputMode("update")
        .foreachBatch(_snapshot_writer(f"{work_dir}/fits", ["dataset_id", "window_start"], incremental=True))
        .option("checkpointLocation", f"{work_dir}/checkpoint_fits")
        .trigger(availableNow=True)
        .start()
    )


def stream_late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream and UTC day: readings, readings too late for their hourly window, worst delay."""
    obs = read_table(spark, data_dir, "observations", "obs_id", "dataset_id", "observed_at", "received_at")
    rows = _window_rows(obs.dropDuplicates(["obs_id"]))
    delay = (F.unix_micros("received_at") - F.unix_micros("observed_at")) / F.lit(1e6)
    return rows.groupBy("dataset_id", utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((~F.col("on_time")).cast("long")).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


_DAY_FIT_SCHEMA = "dataset_id bigint, day date, n bigint, slope double, intercept double, r2 double"


def daily_fit_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batch_days: int = 7
) -> DataFrame:
    """Maintain daily per-stream fits, upserting the days each arriving batch touches.

    Readings arrive in ``received_at`` order, ``batch_days`` days per batch. Each batch
    is appended to the received store (new ``obs_id`` only), the (stream, day) keys it
    touches are recomputed from the store, and only those rows are written to the target,
    as its next version; a key's row is the one of its latest version. Replaying a batch
    adds no readings and recomputes the same days, so the final target equals the fit
    of all readings at once.
    """
    work_dir = work_dir or new_output_dir(spark, "daily_fit_upsert")
    obs = read_table(spark, data_dir, "observations", *OBS_COLUMNS)
    store, target_dir = f"{work_dir}/received", f"{work_dir}/target"
    bounds = obs.agg(F.min(utc_day("received_at")), F.max(utc_day("received_at"))).first()
    day, last = bounds
    earlier = read_existing(spark, target_dir)
    version = 0 if earlier is None else 1 + earlier.agg(F.max("version")).first()[0]
    while day is not None and day <= last:
        end = day + dt.timedelta(days=batch_days)
        batch = obs.where((F.col("received_at") >= utc_midnight(day)) & (F.col("received_at") < utc_midnight(end)))
        touched = bounded_broadcast(
            batch.select("dataset_id", utc_day("observed_at").alias("day")).distinct()
        )
        stored = read_existing(spark, store)
        if stored is None:
            seen = spark.createDataFrame([], "obs_id bigint")
        else:
            # Copies of a reading share its day, so only touched days need checking.
            seen = stored.join(touched, ["dataset_id", "day"], "left_semi").select("obs_id")
        fresh_rows = batch.dropDuplicates(["obs_id"]).join(seen, "obs_id", "left_anti")
        fresh_rows.withColumn("day", utc_day("observed_at")).write.mode("append").partitionBy("day").parquet(store)
        # The store is partitioned by day, so the join below reads only touched days.
        received = spark.read.parquet(store)
        fresh = simple_regression(
            received.join(touched, ["dataset_id", "day"]), "x", "y", by=["dataset_id", "day"], residual_pass=False
        ).select("dataset_id", "day", "n", "slope", "intercept", "r2")
        fresh.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(target_dir)
        version += 1
        day = end
    versions = read_existing(spark, target_dir)
    if versions is None:
        return spark.createDataFrame([], _DAY_FIT_SCHEMA)
    latest = F.max_by(F.struct("n", "slope", "intercept", "r2"), "version").alias("fit")
    return versions.groupBy("dataset_id", "day").agg(latest).select("dataset_id", "day", "fit.*")


# Check SQL (DuckDB) for the late-row report (hours and days in UTC).
STREAM_LATE_ROW_REPORT_SQL = """
WITH o AS (
    SELECT DISTINCT obs_id, dataset_id, timezone('UTC', observed_at) AS obs, timezone('UTC', received_at) AS rec
    FROM observations
)
SELECT dataset_id, CAST(obs AS DATE) AS day, count(*) AS n_rows,
       sum(CASE WHEN rec > date_trunc('hour', obs) + INTERVAL 3 HOUR THEN 1 ELSE 0 END) AS late,
       max((epoch_us(rec) - epoch_us(obs)) / 1e6) AS max_delay_seconds
FROM o GROUP BY dataset_id, CAST(obs AS DATE)
"""

# Check SQL (DuckDB) for the daily fits: the fit of every (stream, UTC day) at once.
DAILY_FIT_UPSERT_SQL = """
WITH o AS (SELECT DISTINCT * FROM observations),
m AS (
    SELECT dataset_id, CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS n,
           regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my
    FROM o WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
), f AS (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope FROM m)
SELECT dataset_id, day, n, slope, my - slope * mx AS intercept,
       CASE WHEN syy <> 0 THEN slope * slope * sxx / syy END AS r2
FROM f
"""

# Check SQL (DuckDB): hourly fits over readings that arrived in time for their window.
STREAM_WINDOWED_FIT_SQL = """
WITH o AS (
    SELECT DISTINCT obs_id, dataset_id, x, y,
           time_bucket(INTERVAL 1 HOUR, timezone('UTC', observed_at)) AS window_start,
           timezone('UTC', received_at) AS rec
    FROM observations
),
k AS (SELECT * FROM o WHERE rec <= window_start + INTERVAL 3 HOUR AND x IS NOT NULL AND y IS NOT NULL),
m AS (
    SELECT dataset_id, window_start, count(*) AS n, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy,
           avg(x) AS mx, avg(y) AS my
    FROM k GROUP BY dataset_id, window_start
), f AS (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope FROM m)
SELECT dataset_id, window_start, n, slope, my - slope * mx AS intercept FROM f
"""
