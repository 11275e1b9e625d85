"""Regressions that stay stable where plain least squares fails: ridge fits, and fits with interactions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallfit.operators.ols import merge_factors, qr_factors
from tallfit.operators.wide_ols import fit_interactions
from tallfit.plans.models import model_records
from tallfit.session import new_output_dir
from tallfit.sources.outputs import write_table

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0)
FOLDS = 5
TIE = 1e-9

_SETS = ["source", "dataset_id"]


def solve_ridge(r: np.ndarray, n: int, penalty: float) -> np.ndarray:
    """Coefficients, intercept first, from the factor ``r`` of ``n`` rows ``[1, X, y]``.

    ``penalty * n`` times the squared coefficients of the standardised features is added to the squared
    error. Constant features get 0.
    """
    centred, means = r[1:, 1:], r[0, 1:] / r[0, 0]
    spread = np.sqrt((centred**2).sum(axis=0) / n)[:-1]
    varies = spread > 1e-12 * np.abs(means[:-1])
    x = centred[:, :-1][:, varies] / spread[varies]
    slopes = np.zeros(len(spread))
    slopes[varies] = np.linalg.solve(x.T @ x + penalty * n * np.eye(x.shape[1]), x.T @ centred[:, -1]) / spread[varies]
    return np.append(means[-1] - slopes @ means[:-1], slopes)


def _choose_penalty(frame: pd.DataFrame) -> pd.DataFrame:
    """The cross-validated fit of one data set from the factors of its folds; no line is read again."""
    folds = {fold: merge_factors(part) for fold, part in frame.groupby("fold")}
    if len(folds) < 2:
        # Empty columns of numbers can't be turned into lists.
        return pd.DataFrame(columns=["source", "dataset_id", "coefficients", "penalty", "n", "cv_mse"], dtype=object)
    errors = np.zeros(len(PENALTIES))
    for fold, (held_out, _, _) in folds.items():
        r, n, _ = merge_factors(frame[frame["fold"] != fold])
        for k, penalty in enumerate(PENALTIES):
            # The factor of the held-out lines has the same squared error as the lines themselves.
            errors[k] += ((held_out @ np.append(solve_ridge(r, n, penalty), -1.0)) ** 2).sum()
    r, n, _ = merge_factors(frame)
    errors /= n
    best = int(np.flatnonzero(errors <= errors.min() + TIE)[-1])
    first = frame.iloc[0]
    return pd.DataFrame({
        "source": [first["source"]], "dataset_id": [first["dataset_id"]], "coefficients": [solve_ridge(r, n, PENALTIES[best]).tolist()],
        "penalty": [PENALTIES[best]], "n": [n], "cv_mse": [errors[best]]})


def ridge_regression_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A ridge regression per data set of labeled and feature lines, its penalty chosen by five-fold cross-validation.

    One pass reduces each fold to a small factor, from which all fits and errors follow. Folds are ``line_id
    mod 5``; data sets with a single fold give no rows. Writes the coefficient table (``out_dir/coefficients``).
    """
    out_dir = out_dir or new_output_dir(spark, "ridge_regression")
    records = model_records(spark, data_dir).withColumn("fold", F.pmod("line_id", F.lit(FOLDS)).cast("int"))
    factors = qr_factors(records, [*_SETS, "fold"])
    fits = factors.groupBy(*_SETS).applyInPandas(
        _choose_penalty, "source string, dataset_id bigint, coefficients array<double>, penalty double, n bigint, cv_mse double")
    terms = fits.select(*_SETS, F.posexplode("coefficients").alias("term", "coefficient"), "penalty", "n", "cv_mse")
    return write_table(terms, f"{out_dir}/coefficients")


def feature_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which features act together on the label: a penalised fit on all features, their squares and products per data set.

    ``feature_b`` is 0 for a feature alone, and both are 0 for the intercept. Features are standardised
    first, so their units and zero points don't matter.
    """
    out_dir = out_dir or new_output_dir(spark, "feature_interactions")
    records = write_table(model_records(spark, data_dir), f"{out_dir}/records")
    fits = fit_interactions(records.withColumn("group", F.concat_ws(":", *_SETS)))
    rows = []
    for fit in fits:
        source, dataset_id = fit.group.split(":")
        rows.append((source, int(dataset_id), fit.coefficients.tolist(), fit.n))
    table = spark.createDataFrame(rows, "source string, dataset_id bigint, coefficients array<double>, n bigint")
    # p features make 1 + p + p (p + 1) / 2 terms.
    p = ((F.sqrt(8.0 * F.size("coefficients") + 1) - 3) / 2).cast("int")
    pairs = F.flatten(F.transform(F.sequence(F.lit(1), p), lambda a: F.transform(F.sequence(a, p), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    alone = F.transform(F.sequence(F.lit(0), p), lambda a: F.struct(a.alias("a"), F.lit(0).alias("b")))
    named = F.arrays_zip(F.concat(alone, pairs).alias("terms"), F.col("coefficients"))
    return table.select(*_SETS, "n", F.explode(named).alias("t")).select(
        *_SETS, F.col("t.terms.a").alias("feature_a"), F.col("t.terms.b").alias("feature_b"), F.col("t.coefficients").alias("coefficient"), "n")
