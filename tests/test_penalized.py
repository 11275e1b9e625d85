"""Ridge fits and interactions against direct solutions over all lines."""

from __future__ import annotations

import numpy as np
import pytest

from tallfit.plans import penalized
from tallfit.plans.models import model_records


@pytest.fixture(scope="module")
def lines(spark, sf001):
    sets: dict = {}
    for r in model_records(spark, sf001).collect():
        sets.setdefault((r["source"], r["dataset_id"]), []).append((r["line_id"], r["features"], r["label"]))
    return {k: tuple(map(np.array, zip(*sorted(v)))) for k, v in sets.items()}


def ridge(x, y, penalty):
    s, n = x.std(axis=0), len(x)
    z = np.where(s > 1e-9, (x - x.mean(axis=0)) / np.where(s > 1e-9, s, 1), 0)
    b = np.linalg.lstsq(np.vstack([z, np.sqrt(penalty * n) * np.eye(x.shape[1])]), np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=None)[0]
    b = b / np.where(s > 1e-9, s, np.inf)
    return np.append(y.mean() - b @ x.mean(axis=0), b)


def test_ridge_matches_fits_over_the_lines(spark, sf001, lines):
    found: dict = {}
    for r in penalized.ridge_regression_report(spark, sf001).collect():
        found.setdefault((r["source"], r["dataset_id"]), {})[r["term"]] = r
    assert found.keys() == lines.keys()
    for key, (ids, x, y) in lines.items():
        errors = []
        for penalty in penalized.PENALTIES:
            total = 0.0
            for fold in range(5):
                b = ridge(x[ids % 5 != fold], y[ids % 5 != fold], penalty)
                total += ((b[0] + x[ids % 5 == fold] @ b[1:] - y[ids % 5 == fold]) ** 2).sum()
            errors.append(total / len(x))
        best = max(k for k, e in enumerate(errors) if e <= min(errors) + 1e-9)
        rows = [found[key][t] for t in range(x.shape[1] + 1)]
        assert {(r["penalty"], r["n"]) for r in rows} == {(penalized.PENALTIES[best], len(x))}
        assert rows[0]["cv_mse"] == pytest.approx(errors[best], rel=1e-6)
        assert [r["coefficient"] for r in rows] == pytest.approx(ridge(x, y, penalized.PENALTIES[best]), rel=1e-6, abs=1e-8)


def test_interactions_match_a_direct_solution(spark, sf001, lines):
    found: dict = {}
    for r in penalized.feature_interactions(spark, sf001).collect():
        found.setdefault((r["source"], r["dataset_id"]), {})[r["feature_a"], r["feature_b"]] = (r["coefficient"], r["n"])
    assert found.keys() == lines.keys()
    for key, (_, x, y) in lines.items():
        n, p = x.shape
        z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 1e-9, x.std(axis=0), np.inf)
        terms = [(i, 0) for i in range(1, p + 1)] + [(i, j) for i in range(1, p + 1) for j in range(i, p + 1)]
        wide = np.column_stack([z[:, i - 1] * (z[:, j - 1] if j else 1) for i, j in terms])
        # With centred columns the solution is wide' (wide wide' + 0.1 n I)^-1 y, a system of n equations.
        centred = wide - wide.mean(axis=0)
        b = centred.T @ np.linalg.solve(centred @ centred.T + 0.1 * n * np.eye(n), y - y.mean())
        want = {(0, 0): y.mean() - b @ wide.mean(axis=0)} | dict(zip(terms, b))
        assert found[key].keys() == want.keys()
        scale = np.abs(b).max()
        for term, value in want.items():
            assert found[key][term][0] == pytest.approx(value, rel=1e-6, abs=1e-7 * scale) and found[key][term][1] == n
