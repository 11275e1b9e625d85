"""Lines fitted to each day of a stream, kept as moments that take in readings in any order.

Every micro-batch stores the moments of its own readings per stream and day, in a folder of its own, and
lines are fitted to the merged moments. A late reading thus costs as much as one in time, and a batch
that is replayed after a failure writes the same files again. On top of this:

* ``stream_reading_alerts`` judges each reading by the line of the day before;
* ``fit_error_by_age`` tests each day's line on all later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.functions.timeutil import utc_day
from tallfit.operators.simple import fitted, merge_moments, with_coefficients, with_statistics, xy_moments
from tallfit.session import new_output_dir
from tallfit.sources.outputs import read_existing
from tallfit.sources.tables import read_table
from tallfit.streaming.pairs import OBS_COLUMNS
from tallfit.streaming.replay import land_in_arrival_order, run_until_done, stream_source

KEYS = ["dataset_id", "day"]
ALERT_ERRORS = 3.0


def _readings(spark: SparkSession, schema, landing_dir: str) -> DataFrame:
    """New complete readings with the UTC ``day`` on which they were observed."""
    rows = stream_source(spark, schema, landing_dir).dropDuplicates(["obs_id"])
    return rows.where("x is not null and y is not null").withColumn("day", utc_day("observed_at"))


def _up_to(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What this batch and those before it stored at ``path``; a batch that is replayed sees no later ones."""
    stored = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    return spark.read.schema(stored).parquet(path).where(F.col("batch") <= batch_id)


def judge_arrivals(work_dir: str):
    """Stores each batch's readings, the moments they add to lines, and verdicts on readings.

    A reading observed on day D counts for the line of day D + 1 if it was received before that day began.
    Besides the new readings, those of a day whose line has just changed are judged again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch={batch_id}"
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{work_dir}/readings/{own}")
        readings = _up_to(spark, f"{work_dir}/readings", batch.schema, batch_id)
        in_time = readings.where((F.col("batch") == batch_id) & (utc_day("received_at") <= F.col("day")))
        added = xy_moments(in_time.withColumn("day", F.date_add("day", 1)), KEYS, ranges=True)
        added.write.mode("overwrite").parquet(f"{work_dir}/moments/{own}")

        moments = _up_to(spark, f"{work_dir}/moments", added.schema, batch_id)
        changed = moments.where(F.col("batch") == batch_id).select(KEYS)
        again = readings.where(F.col("batch") < batch_id).join(changed, KEYS, "left_semi")
        lines = _lines(moments).where("s2 > 0").select(*KEYS, "slope", "intercept", "s2")
        judged = readings.where(F.col("batch") == batch_id).unionByName(again).join(lines, KEYS)
        residual = fitted(F.col("x")) - F.col("y")
        judged = judged.select("obs_id", *KEYS, residual.alias("residual"), (residual / F.sqrt("s2")).alias("z"))
        judged.write.mode("overwrite").parquet(f"{work_dir}/judged/{own}")

    return write


def _lines(moments: DataFrame) -> DataFrame:
    return with_statistics(with_coefficients(merge_moments(moments, KEYS)))


def start_reading_alerts(spark: SparkSession, schema, landing_dir: str, work_dir: str, trigger: dict):
    """Start judging the readings that land in ``landing_dir``; everything is kept in ``work_dir``."""
    stream = _readings(spark, schema, landing_dir).writeStream.foreachBatch(judge_arrivals(work_dir))
    return stream.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(**trigger).start()


def read_reading_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest verdict on every reading: ``obs_id, dataset_id, residual, z, alert``."""
    judged = read_existing(spark, f"{work_dir}/judged")
    if judged is None:
        return spark.createDataFrame([], "obs_id bigint, dataset_id bigint, residual double, z double, alert boolean")
    since = spark.read.parquet(f"{work_dir}/moments").groupBy(KEYS).agg(F.max("batch").alias("since"))
    latest = judged.join(since, KEYS).where(F.col("batch") >= F.col("since"))
    return latest.select("obs_id", "dataset_id", "residual", "z", (F.abs("z") > ALERT_ERRORS).alias("alert"))


def stream_reading_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None, n_files: int = 6) -> DataFrame:
    """Flag readings that lie more than three residual standard errors off their stream's line of the day before.

    The line of day D is fitted to the readings observed on the day before and received before D began.
    Readings without a line, or with one that fits perfectly, are not judged. The readings are
    consumed in ``n_files`` micro-batches; order, batches and restarts do not change the result.
    """
    work_dir = work_dir or new_output_dir(spark, "reading_alerts")
    obs = read_table(spark, data_dir, "observations", *OBS_COLUMNS)
    land_in_arrival_order(obs, "received_at", f"{work_dir}/landing", n_files)
    run_until_done(start_reading_alerts(spark, obs.schema, f"{work_dir}/landing", work_dir, {"availableNow": True}))
    return read_reading_alerts(spark, work_dir)


def errors_by_age(moments: DataFrame) -> DataFrame:
    """``dataset_id, age, lines, n, mse`` of each day's line on all days after it, from the days' moments alone."""
    days = _lines(moments)
    lines = days.where("slope is not null").select("dataset_id", F.col("day").alias("fitted"), "slope", "intercept")
    pairs = days.drop("slope", "intercept").join(lines, "dataset_id").where(F.col("day") > F.col("fitted"))
    slope, off = F.col("slope"), fitted(F.col("mean_x")) - F.col("mean_y")
    squares = F.col("n") * off * off + slope * slope * F.col("sxx") - 2 * slope * F.col("sxy") + F.col("syy")
    by_age = pairs.groupBy("dataset_id", F.date_diff("day", "fitted").alias("age"))
    return by_age.agg(F.count("*").alias("lines"), F.sum("n").alias("n"), (F.sum(F.greatest(squares, F.lit(0.0))) / F.sum("n")).alias("mse"))


def _publish_errors(work_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        added = xy_moments(batch, KEYS, ranges=True)
        added.write.mode("overwrite").parquet(f"{work_dir}/moments/batch={batch_id}")
        errors_by_age(_up_to(batch.sparkSession, f"{work_dir}/moments", added.schema, batch_id)).write.mode("overwrite").parquet(f"{work_dir}/errors/{batch_id:09d}")

    return write


def start_error_by_age(spark: SparkSession, schema, landing_dir: str, work_dir: str, trigger: dict):
    """Start the error report; ``work_dir/errors`` gets one table per micro-batch, named by its number."""
    stream = _readings(spark, schema, landing_dir).writeStream.foreachBatch(_publish_errors(work_dir))
    return stream.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(**trigger).start()


def fit_error_by_age(spark: SparkSession, data_dir: str, work_dir: str | None = None, n_files: int = 6) -> DataFrame:
    """Mean squared error of each stream's daily lines on later days, by the line's age in days.

    Shows how soon a line must be fitted anew. The report is published after every micro-batch, from
    the moments of whole days: no reading is read twice, however late it comes.
    """
    work_dir = work_dir or new_output_dir(spark, "error_by_age")
    obs = read_table(spark, data_dir, "observations", *OBS_COLUMNS)
    land_in_arrival_order(obs, "received_at", f"{work_dir}/landing", n_files)
    run_until_done(start_error_by_age(spark, obs.schema, f"{work_dir}/landing", work_dir, {"availableNow": True}))
    moments = read_existing(spark, f"{work_dir}/moments")
    if moments is None:
        return spark.createDataFrame([], "dataset_id bigint, age int, lines bigint, n bigint, mse double")
    return errors_by_age(moments)


# Check SQL (DuckDB): verdicts on all readings at once.
STREAM_READING_ALERTS_SQL = """
WITH o AS (
    SELECT DISTINCT obs_id, dataset_id, x, y, CAST(timezone('UTC', observed_at) AS DATE) AS day,
           CAST(timezone('UTC', received_at) AS DATE) AS received
    FROM observations WHERE x IS NOT NULL AND y IS NOT NULL
), m AS (
    SELECT dataset_id, day AS before, count(*) AS n, avg(x) AS mx, avg(y) AS my,
           regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
    FROM o WHERE received <= day GROUP BY dataset_id, day
), l AS (
    SELECT dataset_id, before, sxy / sxx AS slope, my - sxy / sxx * mx AS intercept, (syy - sxy * sxy / sxx) / (n - 2) AS s2
    FROM m WHERE n > 2 AND sxx > 0
), r AS (
    SELECT o.obs_id, o.dataset_id, slope * x + intercept - y AS residual, s2
    FROM o JOIN l ON o.dataset_id = l.dataset_id AND o.day = l.before + 1 WHERE s2 > 0
)
SELECT obs_id, dataset_id, residual, residual / sqrt(s2) AS z, abs(residual / sqrt(s2)) > 3 AS alert FROM r
"""

# Check SQL (DuckDB): every day's line tested on every later reading, one by one.
FIT_ERROR_BY_AGE_SQL = """
WITH o AS (
    SELECT DISTINCT obs_id, dataset_id, x, y, CAST(timezone('UTC', observed_at) AS DATE) AS day
    FROM observations WHERE x IS NOT NULL AND y IS NOT NULL
), m AS (
    SELECT dataset_id, day AS fitted, avg(x) AS mx, avg(y) AS my, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy
    FROM o GROUP BY dataset_id, day
), t AS (
    SELECT o.dataset_id, fitted, CAST(o.day - fitted AS INTEGER) AS age, sxy / sxx * (x - mx) + my - y AS error
    FROM o JOIN m ON o.dataset_id = m.dataset_id AND o.day > fitted WHERE sxx > 0
)
SELECT dataset_id, age, count(DISTINCT fitted) AS lines, count(*) AS n, avg(error * error) AS mse FROM t GROUP BY dataset_id, age
"""
