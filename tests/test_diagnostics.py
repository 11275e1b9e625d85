"""Regression diagnostics, silhouettes and ranges of points against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tallfit.operators.diagnostics import collinearity, influence
from tallfit.plans import clustering, diagnostics
from tallfit.plans.features import ingest_feature_lines
from tallfit.sources.points import valid_points


def _frame(spark, x, y, parts=5):
    rows = [(1, i, v.tolist(), float(t)) for i, (v, t) in enumerate(zip(x, y, strict=True))]
    return spark.createDataFrame(rows, "g int, id int, features array<double>, label double").repartition(parts)


def test_collinearity_names_dependent_features(spark):
    rng = np.random.default_rng(2)
    a, b, c = rng.normal(size=(3, 80))
    x = np.column_stack([a, b + 1000, b * 3, c + 0.5 * a, np.full(80, 7.7)])
    rows = {r["feature"]: r for r in collinearity(_frame(spark, x, a), ["g"]).collect()}
    assert [rows[j]["dependent"] for j in range(1, 6)] == [False, True, True, False, True]
    others = np.column_stack([np.ones(80), b, c + 0.5 * a])
    rest = a - others @ np.linalg.lstsq(others, a, rcond=None)[0]
    assert rows[1]["vif"] == pytest.approx(((a - a.mean()) ** 2).sum() / (rest @ rest))


def test_influence_equals_the_hat_matrix(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(30, 2)), rng.normal(size=30)
    rows = sorted(influence(_frame(spark, x, y), ["g"]).collect(), key=lambda r: r["id"])
    design = np.column_stack([np.ones(30), x])
    hat = design @ np.linalg.inv(design.T @ design) @ design.T
    h, residual = np.diag(hat), hat @ y - y
    s2 = residual @ residual / 27
    assert [r["leverage"] for r in rows] == pytest.approx(h)
    assert [r["cooks_distance"] for r in rows] == pytest.approx(residual**2 * h / (3 * s2 * (1 - h) ** 2))


def test_exact_fits_have_no_cooks_distance(spark):
    x = np.arange(12.0).reshape(-1, 1)
    assert all(r["cooks_distance"] is None for r in influence(_frame(spark, x, 3 * x[:, 0] + 1), ["g"]).collect())


def test_segments_never_fit_worse_than_one_model(spark, sf0001):
    rows = diagnostics.segmented_regression(spark, sf0001).collect()
    assert rows and all(r["sse"] <= r["sse_single"] * (1 + 1e-9) + 1e-9 for r in rows)
    records = ingest_feature_lines(spark, sf0001)
    total = {r["dataset_id"]: r["count"] for r in records.groupBy("dataset_id").count().collect()}
    for d in {r["dataset_id"] for r in rows}:
        assert sum(r["n"] for r in rows if r["dataset_id"] == d and r["term"] == 0) <= total[d]


def test_silhouette_equals_all_pairs(spark, sf0001):
    rows = clustering.kmeans_silhouette(spark, sf0001).collect()
    centers = {}
    for r in clustering.kmeans_per_dataset(spark, sf0001).collect():
        centers.setdefault(r["set_id"], []).append((r["cluster"], r["center"]))
    points = {}
    for r in valid_points(spark, sf0001).collect():
        points.setdefault(r["dataset_id"], []).append(r["features"])
    small = sorted(rows, key=lambda r: r["n"])[:4]
    assert small
    for r in small:
        x = np.array(points[r["dataset_id"]])
        c = np.array([v if v is not None else [np.inf] * x.shape[1] for _, v in sorted(centers[r["set_id"]])])
        label = ((x[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        d = ((x[:, None] - x[None]) ** 2).sum(axis=2)
        values = []
        for i, own in enumerate(label):
            if (label == own).sum() == 1:
                values.append(0.0)
                continue
            a = d[i, label == own].sum() / ((label == own).sum() - 1)
            b = min(d[i, label == k].mean() for k in set(label) - {own})
            values.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
        assert r["n"] == len(x) and r["silhouette"] == pytest.approx(np.mean(values), abs=1e-9)
    assert len({r["dataset_id"] for r in rows if r["best"]}) == sum(r["best"] for r in rows) == len({r["dataset_id"] for r in rows})
