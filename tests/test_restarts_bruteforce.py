"""Seeded-restart k-means, descent and k-fold jobs against NumPy over whole tables."""

import hashlib
import math
import re

import duckdb
import numpy as np
import pytest

from tallfit.plans import features, flowers, labeled
from tests.test_ingest_bruteforce import _dims, _fields, _num, _table


def u(*parts):
    return int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:13], 16) / 2**52


def _lloyd_keep(x, c, tol=1e-4, max_iter=100):
    c = [np.asarray(v, float) for v in c]
    for t in range(1, max_iter + 1):
        d = np.sqrt(sum((x[:, j : j + 1] - np.array([ck[j] for ck in c])[None, :]) ** 2 for j in range(x.shape[1])))
        lab = d.argmin(axis=1)
        new = [x[lab == k].mean(axis=0) if (lab == k).any() else c[k] for k in range(len(c))]
        shift = max(np.linalg.norm(a - b) for a, b in zip(new, c))
        c = new
        if shift <= tol:
            break
    d = np.sqrt(sum((x[:, j : j + 1] - np.array([ck[j] for ck in c])[None, :]) ** 2 for j in range(x.shape[1])))
    lab = d.argmin(axis=1)
    best = d[np.arange(len(x)), lab]
    return c, t, float((best**2).sum()), float(best.sum()), np.bincount(lab, minlength=len(c))


def test_error_by_k_matches_numpy(spark, sf001):
    vecs = []
    for line_id, ds, line in _table(sf001, "flower_lines"):
        if line is None or not line.strip(" \t\r\n\f\v"):
            continue
        f = (line[:-1] if line.endswith("\r") else line).split(",")
        if len(f) >= 4:
            v = [_num(t.strip(" \t\r\n\f\v")) for t in f[:4]]
            if all(a is not None for a in v):
                vecs.append((line_id, v))
    vecs.sort()
    x = np.array([v for _, v in vecs])
    got = {r["k"]: r for r in flowers.kmeans_error_by_k(spark, sf001).collect()}
    for k in range(1, 7):
        results = []
        for r in range(10):
            start = [v for _, v in sorted(vecs, key=lambda p: (u(k, r, p[0]), p[0]))[:k]]
            c, t, sse, sd, _ = _lloyd_keep(x, start)
            results.append((sse, r, t, sd))
        sse, r, t, sd = min(results, key=lambda z: (z[0], z[1]))
        assert got[k]["best_run"] == r and got[k]["iterations"] == t
        assert got[k]["sum_squared_distance"] == pytest.approx(sse, rel=1e-9)
        assert got[k]["sum_distance"] == pytest.approx(sd, rel=1e-9)


def _labeled_records(data_dir):
    dims = _dims(data_dir)
    out: dict = {}
    for line_id, ds, line in _table(data_dir, "labeled_lines"):
        if line is None or not line.strip(" \t\r\n\f\v"):
            continue
        t = line.strip(" \t\r\n\f\v")
        if t.count(",") != 1:
            continue
        head, tail = t.split(",")
        lab = _num(head.strip(" \t\r\n\f\v"))
        toks = re.split(r" +", tail.strip(" "))
        vals = [_num(v) for v in toks]
        if lab is not None and len(toks) == dims[ds] and all(v is not None for v in vals):
            out.setdefault(ds, []).append((line_id, vals, lab))
    return out


def test_gradient_descent_matches_numpy(spark, sf001):
    got = {}
    for r in labeled.gradient_descent_regression(spark, sf001).collect():
        got.setdefault(r["dataset_id"], {})[r["term"]] = r
    for ds, recs in _labeled_records(sf001).items():
        x = np.array([v for _, v, _ in recs])
        y = np.array([lab for _, _, lab in recs])
        w = np.zeros(x.shape[1])
        t = 0
        while t < 100:
            t += 1
            new = w - (1e-8 / math.sqrt(t)) * ((x @ w - y) @ x) / len(y)
            change = np.linalg.norm(new - w)
            w = new
            if t >= 2 and change < 1e-3 * max(np.linalg.norm(w), 1.0):
                break
        mse = float(((x @ w - y) ** 2).mean())
        for j in range(x.shape[1]):
            assert got[ds][j + 1]["weight"] == pytest.approx(w[j], rel=1e-9, abs=1e-20)
            assert got[ds][j + 1]["iterations"] == t
            assert got[ds][j + 1]["mse"] == pytest.approx(mse, rel=1e-9)


def test_kfold_matches_numpy(spark, sf001):
    dims = _dims(sf001)
    recs: dict = {}
    for line_id, ds, line in _table(sf001, "feature_lines"):
        if line is None or not line.strip(" \t\r\n\f\v"):
            continue
        f = _fields(line)
        vals = [_num(t) for t in f]
        if len(f) == dims[ds] + 1 and all(v is not None for v in vals):
            recs.setdefault(ds, []).append((line_id, vals[:-1], vals[-1]))
    got = {(r["dataset_id"], r["fold"]): r for r in features.ols_kfold_error(spark, sf001).collect()}
    for ds, rows in recs.items():
        for fold in range(5):
            test = [r for r in rows if r[0] % 5 == fold]
            train = [r for r in rows if r[0] % 5 != fold]
            if not test:
                continue
            g = got[(ds, fold)]
            assert g["n_train"] == len(train) and g["n_test"] == len(test)
            a = np.array([[1.0, *f] for _, f, _ in train])
            y = np.array([lab for _, _, lab in train])
            if np.linalg.matrix_rank(a) < a.shape[1]:
                assert g["mse"] is None
                continue
            coef = np.linalg.lstsq(a, y, rcond=None)[0]
            at = np.array([[1.0, *f] for _, f, _ in test])
            yt = np.array([lab for _, _, lab in test])
            assert g["mse"] == pytest.approx(float(((at @ coef - yt) ** 2).mean()), rel=1e-8)
