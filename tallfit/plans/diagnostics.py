"""Jobs that ask whether one linear model suits a feature data set, and what its fit rests on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallfit.functions.vectors import center_distances, nearest_index
from tallfit.operators.diagnostics import collinearity, influence
from tallfit.operators.joins import bounded_broadcast
from tallfit.operators.kmeans import RETIRE, KMeansRun, fit_runs
from tallfit.operators.ols import OK, coefficient_rows, ols_models, predict
from tallfit.plans.clustering import MAX_ITER, TOL, final_centers_frame
from tallfit.plans.features import ingest_feature_lines
from tallfit.session import new_output_dir
from tallfit.sources.outputs import write_table


def regression_without_intercept(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients, error and R squared of the label on all features, without a constant term.

    R squared compares the error with the label's spread around its mean, so it can be negative.
    Data sets of less than full rank are listed in ``out_dir/failed``.
    """
    out_dir = out_dir or new_output_dir(spark, "regression_without_intercept")
    records = ingest_feature_lines(spark, data_dir, f"{out_dir}/records")
    models = write_table(ols_models(records, ["dataset_id"], fit_intercept=False), f"{out_dir}/models")
    models.where(F.col("status") != OK).select("dataset_id", "n", "status").write.mode("overwrite").parquet(f"{out_dir}/failed")
    return coefficient_rows(models, ["dataset_id"], first_term=1).select("dataset_id", "term", "coefficient", "n", "sse", "r2")


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation of every feature, and which features the others determine, per data set."""
    return collinearity(ingest_feature_lines(spark, data_dir), ["dataset_id"])


def regression_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, leverage and Cook's distance of every record in its data set's regression."""
    found = influence(ingest_feature_lines(spark, data_dir), ["dataset_id"])
    return found.select("line_id", "dataset_id", "residual", "leverage", "cooks_distance")


def segmented_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 3) -> DataFrame:
    """A regression in each of three clusters of a data set's records, next to the single fit's error.

    K-means over the feature vectors starts from the records with the smallest ``line_id``; data sets
    with fewer records than ``segments`` are left out. Segments that can't be fitted are listed in
    ``out_dir/failed``.
    """
    out_dir = out_dir or new_output_dir(spark, "segmented_regression")
    records = ingest_feature_lines(spark, data_dir, f"{out_dir}/records")
    place = F.row_number().over(Window.partitionBy("dataset_id").orderBy("line_id"))
    first = records.select("dataset_id", "features", place.alias("place")).where(F.col("place") <= segments)
    starts: dict[int, list] = {}
    for r in sorted(first.collect(), key=lambda r: (r["dataset_id"], r["place"])):
        starts.setdefault(r["dataset_id"], []).append(np.asarray(r["features"]))
    runs = [KMeansRun(run=d, group=d, centers=c) for d, c in starts.items() if len(c) == segments]
    fit_runs(records.select(F.col("dataset_id").alias("group"), "features"), runs, {r.group: len(r.centers[0]) for r in runs}, TOL, MAX_ITER, RETIRE)
    centers = bounded_broadcast(final_centers_frame(spark, runs).drop("set_id"))
    near = nearest_index(center_distances(F.col("features"), F.col("centers")))
    cut = write_table(records.join(centers, "dataset_id").withColumn("segment", near).drop("centers"), f"{out_dir}/segments")
    by = ["dataset_id", "segment"]
    models = write_table(ols_models(cut, by), f"{out_dir}/models")
    models.where(F.col("status") != OK).select(*by, "n", "status").write.mode("overwrite").parquet(f"{out_dir}/failed")
    single = predict(cut, ols_models(records, ["dataset_id"]), ["dataset_id"])
    errors = single.groupBy(*by).agg(F.sum((F.col("fitted") - F.col("label")) ** 2).alias("sse_single"))
    return coefficient_rows(models, by).join(errors, by).select(*by, "term", "coefficient", "n", "sse", "sse_single")
