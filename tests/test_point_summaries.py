"""Principal components and codebooks of every point set against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallfit.plans import clustering
from tallfit.sources.points import valid_points


def sets_of(spark, data_dir):
    sets: dict = {}
    for r in valid_points(spark, data_dir).collect():
        sets.setdefault(r["dataset_id"], []).append((r["point_id"], r["features"]))
    return {d: (np.array([i for i, _ in sorted(v)]), np.array([x for _, x in sorted(v)])) for d, v in sets.items()}


def test_codes_are_the_nearest_centers_of_a_fitted_codebook(spark, sf0001, work_dir):
    sets = sets_of(spark, sf0001)
    usual = {r["point_id"]: r for r in clustering.point_codebook(spark, sf0001, f"{work_dir}/a").collect()}
    tables = {r["point_id"]: r for r in clustering.point_codebook(spark, sf0001, f"{work_dir}/b", max_center_rows=5).collect()}
    assert usual.keys() == tables.keys() == {i for ids, _ in sets.values() for i in ids}
    assert all(usual[i]["code"] == tables[i]["code"] for i in usual)
    for d, (ids, x) in sets.items():
        k = math.isqrt(len(x) - 1) + 1
        centers = x[:k].copy()
        for _ in range(100):
            near = np.sqrt(((x[:, None] - centers) ** 2).sum(axis=2))
            label = np.where(np.isnan(near), np.inf, near).argmin(axis=1)
            new = np.array([x[label == c].mean(axis=0) if (label == c).any() else np.full(x.shape[1], np.nan) for c in range(k)])
            moved = np.nanmax(np.sqrt(((new - centers) ** 2).sum(axis=1)))
            centers = new
            if moved <= 1e-6:
                break
        distance = ((x[:, None] - centers) ** 2).sum(axis=2)
        for i, own in zip(ids, distance):
            assert usual[i]["dataset_id"] == d and usual[i]["code"] == np.nanargmin(own)
            assert usual[i]["squared_error"] == pytest.approx(np.nanmin(own), rel=1e-9, abs=1e-12)
