"""Least-squares jobs over whole tables against NumPy lstsq."""

import duckdb
import numpy as np
import pytest

from tallfit.plans import features, labeled
from tests.oracle import duckdb_rows


def _fit(x, y):
    a = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    sse = float(((a @ coef - y) ** 2).sum())
    return coef, sse, 1 - sse / float(((y - y.mean()) ** 2).sum()), np.linalg.matrix_rank(a) == a.shape[1]


def test_lineitem_price_ols(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT l_quantity, l_discount, l_tax, l_extendedprice FROM read_parquet('{sf001}/lineitem.parquet') "
        "WHERE l_quantity IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL AND l_extendedprice IS NOT NULL"
    ).fetchall()
    m = np.array(rows)
    coef, sse, r2, _ = _fit(m[:, :3], m[:, 3])
    got = sorted(features.lineitem_price_ols(spark, sf001).collect(), key=lambda r: r["term"])
    assert [r["name"] for r in got] == ["intercept", "l_quantity", "l_discount", "l_tax"]
    assert [r["coefficient"] for r in got] == pytest.approx(coef, rel=1e-8)
    assert got[0]["n"] == len(m) and got[0]["sse"] == pytest.approx(sse, rel=1e-9)
    assert got[0]["r2"] == pytest.approx(r2, rel=1e-6)


def test_multiple_regression_report(spark, sf001):
    recs = duckdb_rows(sf001, features.INGEST_FEATURE_LINES_SQL)
    by_set: dict = {}
    for r in recs:
        by_set.setdefault(r["dataset_id"], []).append((r["features"], r["label"]))
    got: dict = {}
    for r in features.multiple_regression_report(spark, sf001).collect():
        got.setdefault(r["dataset_id"], {})[r["term"]] = r
    for ds, rows in by_set.items():
        x = np.array([f for f, _ in rows])
        y = np.array([lab for _, lab in rows])
        coef, sse, r2, full = _fit(x, y)
        if not full:
            assert ds not in got
            continue
        assert [got[ds][t]["coefficient"] for t in range(len(coef))] == pytest.approx(coef, rel=1e-8, abs=1e-10)
        assert got[ds][0]["sse"] == pytest.approx(sse, rel=1e-8) and got[ds][0]["r2"] == pytest.approx(r2, rel=1e-8)


def test_labeled_holdout(spark, sf001):
    recs = duckdb_rows(sf001, labeled.INGEST_LABELED_LINES_SQL)
    got = {r["dataset_id"]: r for r in labeled.labeled_holdout_mse(spark, sf001).collect()}
    by_set: dict = {}
    for r in recs:
        by_set.setdefault(r["dataset_id"], []).append(r)
    for ds, rows in by_set.items():
        train = [r for r in rows if r["line_id"] % 5 != 0]
        test = [r for r in rows if r["line_id"] % 5 == 0]
        if not test:
            continue
        g = got[ds]
        assert (g["n_train"], g["n_test"]) == (len(train), len(test))
        x = np.array([r["features"] for r in train])
        y = np.array([r["label"] for r in train])
        coef, _, _, full = _fit(x, y) if len(train) else (None, None, None, False)
        if not full:
            assert g["mse_test"] is None
            continue
        a = np.hstack([np.ones((len(test), 1)), np.array([r["features"] for r in test])])
        yt = np.array([r["label"] for r in test])
        assert g["mse_test"] == pytest.approx(float(((a @ coef - yt) ** 2).mean()), rel=1e-8)
