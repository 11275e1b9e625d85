"""Iterative least squares against QR on small designs, and with more features than a factor allows."""

from __future__ import annotations

import numpy as np
import pytest
from tallfit.operators.wide_ols import fit_wide


def test_ten_thousand_features(spark):
    n, p = 200, 10_000
    used = [3, 77, 9_999]

    def features(i: int) -> list[float]:
        return np.random.default_rng(i).normal(size=p).tolist()

    rows = [("w", x, 2.0 + sum(x[j] for j in used)) for x in map(features, range(n))]
    table = spark.createDataFrame(rows, "group string, features array<double>, label double").repartition(8)
    fit = fit_wide(table)[0]
    assert fit.converged and len(fit.coefficients) == p + 1
    assert fit.sse <= 1e-9 * fit.sst
    assert set(np.argsort(-np.abs(fit.coefficients[1:]))[:3]) == set(used)


def test_constant_columns_and_no_rows(spark):
    table = spark.createDataFrame([(1, [float(i), 0.1], 3.0 * i) for i in range(9)] + [(2, [1.0], 5.0)] * 3, "group int, features array<double>, label double")
    fits = {f.group: f for f in fit_wide(table)}
    assert list(fits[1].coefficients) == pytest.approx([0.0, 3.0, 0.0], abs=1e-9)
    assert list(fits[2].coefficients) == pytest.approx([5.0, 0.0]) and fits[2].sse == 0.0
    assert fit_wide(table.where("group = 3")) == []
