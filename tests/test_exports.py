"""Written exports read back in part-name order: point order, formats, assignments."""

import glob
import math
import os
import struct

import numpy as np
import pytest

from tallfit.plans import labeled
from tests.test_restarts_bruteforce import _labeled_records


def _parts(folder, pattern):
    return sorted(glob.glob(os.path.join(folder, pattern)))


def test_trace_and_step_search_match_numpy(spark, sf001):
    recs = _labeled_records(sf001)
    trace = {}
    for r in labeled.gd_iteration_trace(spark, sf001).collect():
        trace.setdefault(r["dataset_id"], {})[r["t"]] = r
    search = {(r["dataset_id"], r["step_size"]): r for r in labeled.gd_step_size_search(spark, sf001).collect()}
    for ds, rows in recs.items():
        x = np.array([v for _, v, _ in rows])
        y = np.array([lab for _, _, lab in rows])
        w = np.zeros(x.shape[1])
        assert trace[ds][0]["mse"] == pytest.approx(float((y ** 2).mean()), rel=1e-12)
        t = 0
        while t < 100:
            t += 1
            new = w - (1e-8 / math.sqrt(t)) * ((x @ w - y) @ x) / len(y)
            change = np.linalg.norm(new - w)
            w = new
            assert trace[ds][t]["change"] == pytest.approx(change, rel=1e-9)
            assert trace[ds][t]["mse"] == pytest.approx(float(((x @ w - y) ** 2).mean()), rel=1e-12)
            if t >= 2 and change < 1e-3 * max(np.linalg.norm(w), 1.0):
                break
        assert max(trace[ds]) == t
        train = [(v, lab) for lid, v, lab in rows if lid % 5 != 0]
        test = [(v, lab) for lid, v, lab in rows if lid % 5 == 0]
        if not train or not test:
            continue
        xt, yt = np.array([v for v, _ in train]), np.array([lab for _, lab in train])
        xs, ys = np.array([v for v, _ in test]), np.array([lab for _, lab in test])
        results = []
        for step in (1e-8, 1e-4, 1e-2, 0.1, 1.0):
            w = np.zeros(xt.shape[1])
            t = 0
            with np.errstate(all="ignore"):
                while t < 100:
                    t += 1
                    new = w - (step / math.sqrt(t)) * ((xt @ w - yt) @ xt) / len(yt)
                    change = np.linalg.norm(new - w)
                    w = new
                    if t >= 2 and change < 1e-3 * max(np.linalg.norm(w), 1.0):
                        break
                mse = float(((xs @ w - ys) ** 2).mean())
            g = search[(ds, step)]
            assert g["iterations"] == t
            if math.isfinite(mse):
                assert g["mse_test"] == pytest.approx(mse, rel=1e-7)
                results.append((mse, step))
            else:
                assert g["mse_test"] is None
        best = min(results)[1]
        assert [s for (d, s), r in search.items() if d == ds and r["chosen"]] == [best]
