"""Quantile bounds, residuals, error comparisons and purity against NumPy."""

import math
from collections import Counter

import numpy as np
import pytest

from tallfit.plans import features, flowers, labeled
from tests.oracle import duckdb_rows
from tests.test_restarts_bruteforce import _labeled_records, _lloyd_keep, u


def _within_rank(values, q, got):
    v = np.sort(values)
    n = len(v)
    lo = max(1, math.ceil(q * n) - math.ceil(0.01 * n))
    hi = min(n, math.ceil(q * n) + math.ceil(0.01 * n))
    return v[lo - 1] <= got <= v[hi - 1]


def test_ols_residuals_and_ols_vs_gd(spark, sf001):
    recs = duckdb_rows(sf001, features.INGEST_FEATURE_LINES_SQL)
    by = {}
    for r in recs:
        by.setdefault(r["dataset_id"], []).append(r)
    got = {r["line_id"]: r for r in features.ols_residuals(spark, sf001).collect()}
    for ds, rows in by.items():
        a = np.array([[1.0, *r["features"]] for r in rows])
        y = np.array([r["label"] for r in rows])
        if np.linalg.matrix_rank(a) < a.shape[1]:
            assert not any(r["line_id"] in got for r in rows)
            continue
        coef = np.linalg.lstsq(a, y, rcond=None)[0]
        for r, fit in zip(rows, a @ coef):
            assert got[r["line_id"]]["residual"] == pytest.approx(fit - r["label"], rel=1e-8, abs=1e-8)
    cmp = {r["dataset_id"]: r for r in labeled.ols_vs_gd_mse(spark, sf001).collect()}
    gd = {r["dataset_id"]: r["mse"] for r in labeled.gradient_descent_regression(spark, sf001).collect()}
    for ds, rows in _labeled_records(sf001).items():
        a = np.array([[1.0, *v] for _, v, _ in rows])
        y = np.array([lab for _, _, lab in rows])
        assert cmp[ds]["n"] == len(rows)
        assert cmp[ds]["mse_gd"] == pytest.approx(gd[ds], rel=1e-9)
        if np.linalg.matrix_rank(a) < a.shape[1]:
            assert cmp[ds]["mse_ols"] is None
        else:
            coef = np.linalg.lstsq(a, y, rcond=None)[0]
            assert cmp[ds]["mse_ols"] == pytest.approx(float(((a @ coef - y) ** 2).mean()), rel=1e-8)


def test_flower_purity_matches_numpy(spark, sf001):
    rows = sorted((r["line_id"], r["features"], r["name"]) for r in flowers.ingest_flower_lines(spark, sf001).collect())
    x = np.array([f for _, f, _ in rows])
    results = []
    for r in range(10):
        start = [f for _, f, _ in sorted(rows, key=lambda p: (u(3, r, p[0]), p[0]))[:3]]
        c, _, sse, _, _ = _lloyd_keep(x, start)
        results.append((sse, r, c))
    _, _, centers = min(results, key=lambda z: (z[0], z[1]))
    counts: dict = {}
    for _, f, name in rows:
        if name is None:
            continue
        d = [math.sqrt(sum((a - b) ** 2 for a, b in zip(f, c))) for c in centers]
        counts.setdefault(int(np.argmin(d)), Counter())[name.lower()] += 1
    got = {r["cluster"]: r for r in flowers.flower_kmeans_purity(spark, sf001).collect()}
    assert set(got) == set(counts)
    for k, cnt in counts.items():
        label, top = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert (got[k]["n"], got[k]["majority_label"], got[k]["n_majority"]) == (sum(cnt.values()), label, top)
