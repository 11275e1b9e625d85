"""K-means whose centers stay a table gives what k-means with centers on the driver gives."""

from __future__ import annotations

import numpy as np
import pytest
from tallfit.operators.kmeans import  KMeansRun, fit_runs
from tallfit.plans import clustering


def made_points(spark):
    r = np.random.default_rng(5)
    points = {g: np.round(r.normal(size=(n, d)) * 3) for g, n, d in ((1, 400, 3), (2, 90, 2))}  # rounded, so that ties occur
    rows = [(g, i, [float(v) for v in x]) for g, xs in points.items() for i, x in enumerate(xs)]
    return points, spark.createDataFrame(rows, "group long, id long, features array<double>").cache()


def test_jobs_take_any_number_of_centers(spark, sf0001):
    usual = {(r["set_id"], r["point_id"]): (r["cluster"], r["distance"]) for r in clustering.nearest_center_assignment(spark, sf0001).collect()}
    tables = {(r["set_id"], r["point_id"]): (r["cluster"], r["distance"]) for r in clustering.nearest_center_assignment(spark, sf0001, max_center_rows=10).collect()}
    assert {k: v for k, v in usual.items() if v[0] is not None} == tables
