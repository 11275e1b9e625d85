"""Lloyd iterations: ties, empty clusters, label lag, errors and a plain NumPy loop.

Small point sets below are made up for the test.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallfit.operators import kmeans
from tallfit.operators.kmeans import KEEP, RETIRE, KMeansRun, evaluate, fit_runs, label_packed, nearest, pack_points
from tallfit.plans import clustering, flowers


def _points(spark, values, group=0, parts=1):
    rows = [(group, [float(v)] if np.isscalar(v) else [float(x) for x in v]) for v in values]
    return spark.createDataFrame(rows, "group int, features array<double>").repartition(parts)


def _run(centers, group=0):
    return KMeansRun(run=0, group=group, centers=[np.asarray([c], dtype=float) if np.isscalar(c) else np.asarray(c, float) for c in centers])


def test_tie_goes_to_lowest_cluster(spark):
    run = _run([0.0, 2.0])
    fit_runs(_points(spark, [1.0]), [run], {0: 1}, max_iter=1)
    assert run.counts == [1, 0]


def test_empty_cluster_retires(spark):
    run = _run([0.0, 100.0])
    fit_runs(_points(spark, [0.0, 1.0]), [run], {0: 1}, tol=0.0, on_empty=RETIRE)
    assert run.centers[0].tolist() == [0.5] and run.centers[1] is None
    assert run.t == 2 and run.converged


def test_empty_cluster_can_keep_its_center(spark):
    run = _run([0.0, 100.0])
    fit_runs(_points(spark, [0.0, 1.0]), [run], {0: 1}, tol=0.0, on_empty=KEEP)
    assert run.centers[1].tolist() == [100.0]


def test_labels_come_from_centers_before_last_update(spark):
    run = _run([0.0, 2.0])
    fit_runs(_points(spark, [0.0, 2.0, 10.0]), [run], {0: 1}, max_iter=1)
    assert [c.tolist() for c in run.centers] == [[0.0], [6.0]]
    assert run.counts == [1, 2]
    evaluate(_points(spark, [0.0, 2.0, 10.0]), [run], {0: 1})
    assert run.counts == [2, 1]


def test_unsquared_and_squared_error(spark):
    run = _run([0.0])
    pts = _points(spark, [0.0, 4.0])
    fit_runs(pts, [run], {0: 1}, on_empty=KEEP)
    evaluate(pts, [run], {0: 1})
    assert run.sum_distance == pytest.approx(4.0) and run.sse == pytest.approx(8.0)


def _numpy_lloyd(x, centers, tol, max_iter):
    c = centers.copy()
    live = np.ones(len(c), bool)
    for t in range(1, max_iter + 1):
        d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
        d[:, ~live] = np.inf
        lab = d.argmin(axis=1)
        new = c.copy()
        shifts = []
        for k in range(len(c)):
            sel = lab == k
            if not live[k]:
                continue
            if sel.any():
                new[k] = x[sel].mean(axis=0)
                shifts.append(np.linalg.norm(new[k] - c[k]))
            else:
                live[k] = False
        c = new
        if not shifts or max(shifts) <= tol:
            return c, live, t, np.bincount(lab, minlength=len(c))
    return c, live, max_iter, np.bincount(lab, minlength=len(c))


@pytest.mark.parametrize("parts", [1, 6])
def test_matches_plain_lloyd_loop(spark, parts):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(loc=m, size=(150, 3)) for m in (0, 5, 9)])
    start = x[[0, 1, 2, 3]]
    want_c, live, want_t, want_n = _numpy_lloyd(x, start, 1e-6, 100)
    run = KMeansRun(run=0, group=0, centers=[r.copy() for r in start])
    fit_runs(_points(spark, x.tolist(), parts=parts), [run], {0: 3}, tol=1e-6)
    assert run.t == want_t
    assert run.counts == want_n.tolist()
    for got, want, alive in zip(run.centers, want_c, live):
        if alive:
            assert got == pytest.approx(want, rel=1e-9)
        else:
            assert got is None


def test_embedding_clusters_known_sizes(spark, sf001):
    rows = clustering.embedding_kmeans_first_four(spark, sf001).orderBy("cluster").collect()
    assert [r["n"] for r in rows] == [146, 105, 135, 114]
    assert rows[0]["iterations"] == 19 and rows[0]["converged"]


def test_squared_error_never_rises(spark, sf001):
    trace = clustering.kmeans_iteration_trace(spark, sf001).collect()
    by_set = {}
    for r in sorted(trace, key=lambda r: (r["set_id"], r["t"])):
        by_set.setdefault(r["set_id"], []).append(r["assigned_sse"])
    for values in by_set.values():
        assert all(b <= a * (1 + 1e-9) for a, b in zip(values, values[1:]))


def test_restartable_run_equals_straight_run(spark, sf001, work_dir):
    straight = clustering.kmeans_per_dataset(spark, sf001).orderBy("set_id", "cluster").collect()
    first = clustering.kmeans_restart_after_stop(spark, sf001, work_dir).orderBy("set_id", "cluster").collect()
    again = clustering.kmeans_restart_after_stop(spark, sf001, work_dir).orderBy("set_id", "cluster").collect()
    assert [tuple(r) for r in straight] == [tuple(r) for r in first] == [tuple(r) for r in again]


def test_nearest_center_agrees_with_distances(spark, sf001):
    near = clustering.nearest_center_assignment(spark, sf001)
    dist = clustering.point_center_distances(spark, sf001)
    best = dist.where(F.col("distance").isNotNull()).groupBy("set_id", "point_id").agg(
        F.min("distance").alias("m")
    )
    joined = near.join(best, ["set_id", "point_id"])
    assert joined.where(F.col("distance") != F.col("m")).count() == 0


def test_error_by_k_is_reproducible(spark, sf001):
    a = flowers.kmeans_error_by_k(spark, sf001, ks=[2, 3], n_runs=3).collect()
    b = flowers.kmeans_error_by_k(spark, sf001, ks=[2, 3], n_runs=3).collect()
    assert a == b


def test_sample_of_everything_equals_full_fit(spark, sf001):
    full = {(r["set_id"], r["cluster"]): r for r in clustering.kmeans_per_dataset(spark, sf001).collect()}
    sampled = clustering.approx_kmeans_sample(spark, sf001, fraction=1.0).collect()
    assert {r["set_id"] for r in sampled} == {s for (s, _), r in full.items() if r["n"]}
    for r in sampled:
        f = full[(r["set_id"], r["cluster"])]
        assert (r["n"], r["iterations"], r["converged"]) == (f["n"], f["iterations"], f["converged"])
        assert r["center"] == f["center"] or r["center"] == pytest.approx(f["center"], rel=1e-12)


def test_online_update_with_one_batch_is_one_lloyd_step(spark, sf001):
    from tallfit.streaming import points as stream_points

    online = {(r["set_id"], r["cluster"]): r for r in
              stream_points.stream_kmeans_update(spark, sf001, decay=1.0, n_files=1).collect()}
    step = {(r["set_id"], r["cluster"]): r for r in clustering.lloyd_step(spark, sf001).collect()}
    assert online
    for key, r in online.items():
        s = step[key]
        assert r["weight"] == s["n"]
        if s["n"] > 0:
            assert r["center"] == pytest.approx(s["center"], rel=1e-9)


@pytest.mark.parametrize("kind", ["spread", "tied", "offset", "tiny", "huge"])
def test_nearest_of_many_centers_is_exact(kind):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    x = {"spread": x, "tied": np.round(x), "offset": x + 1e9, "tiny": x * 1e-170, "huge": x * 1e170}[kind]
    centers, live = x[rng.integers(0, 300, 200)], rng.random(200) > 0.1
    label, squared = nearest(x, centers, live)
    with np.errstate(over="ignore"):
        exact = sum((x[:, None, j] - centers[None, :, j]) ** 2 for j in range(4))
    ranked = np.where(live, np.sqrt(exact), np.nan)
    first = [np.flatnonzero(row == np.nanmin(row))[0] for row in ranked]
    assert label.tolist() == first and squared.tolist() == exact[np.arange(300), first].tolist()


def test_iterations_read_few_rows_for_many_points(spark):
    rows = [(g, [float(i), float(g)]) for i in range(5000) for g in (1, 2)]
    packed = pack_points(spark.createDataFrame(rows, "group bigint, features array<double>").coalesce(1)).collect()
    assert len(packed) == 4
    found = sorted((r["group"], v.tolist()) for r in packed for v in np.frombuffer(r["features"]).reshape(-1, r["width"]))
    assert found == sorted(rows)


def test_partial_sums_merged_before_the_driver_are_the_same(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(3000, 2))
    runs = [_run(x[:700]), _run(x[:700])]
    fit_runs(_points(spark, x.tolist(), parts=3), runs[:1], {0: 2}, max_iter=3)
    monkeypatch.setattr(kmeans, "_DIRECT_VALUES", 0)
    fit_runs(_points(spark, x.tolist(), parts=3), runs[1:], {0: 2}, max_iter=3)
    assert runs[0].counts == runs[1].counts and sum(runs[0].counts) == 3000
    assert np.allclose([c for c in runs[0].centers if c is not None], [c for c in runs[1].centers if c is not None])


@pytest.mark.parametrize("kind", ["spread", "tied", "offset", "tiny", "huge"])
def test_runs_labeled_together_are_exact(kind):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(5000, 3))
    x = {"spread": x, "tied": np.round(x), "offset": x + 1e9, "tiny": x * 1e-170, "huge": x * 1e160}[kind]
    runs = [(run, x[rng.integers(0, 5000, 4 + run)], np.arange(4 + run) != 1) for run in range(3)]
    acc = {run: np.zeros((6, len(centers))) for run, centers, _ in runs}
    kmeans._SharedProduct(runs).add(acc, x, errors=True)
    for run, centers, live in runs:
        with np.errstate(over="ignore"):
            exact = sum((x[:, None, j] - centers[None, :, j]) ** 2 for j in range(3))
        label = np.where(live, np.sqrt(exact), np.nan)
        label = np.array([np.flatnonzero(row == np.nanmin(row))[0] for row in label])
        own = exact[np.arange(5000), label]
        want = [np.bincount(label, weights=w, minlength=len(centers)) for w in (None, own, np.sqrt(own), *x.T)]
        assert acc[run][0].tolist() == want[0].tolist()
        assert np.allclose(acc[run], want, rtol=1e-9, atol=1e-9 * np.abs(x).max())


def test_iterations_start_no_more_tasks_than_cores(spark, monkeypatch):
    used = []
    stats = kmeans.run_stats

    def counted(points, *args):
        used.append(points.rdd.getNumPartitions())
        return stats(points, *args)

    monkeypatch.setattr(kmeans, "run_stats", counted)
    run = _run([0.0, 50.0])
    fit_runs(_points(spark, range(100), parts=40), [run], {0: 1}, max_iter=2)
    assert sum(run.counts) == 100
    assert len(used) == 2 and max(used) <= spark.sparkContext.defaultParallelism


def test_runs_with_the_same_clusters_in_another_order_tie(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(loc=m, size=(60, 2)) for m in (0, 11, 23, 37, 52)])
    orders = [rng.permutation(5) for _ in range(12)]
    runs = [KMeansRun(run=i, group=0, centers=list(x[order * 60])) for i, order in enumerate(orders)]
    pts = _points(spark, x.tolist(), parts=3).cache()
    fit_runs(pts, runs, {0: 2}, errors=False)
    evaluate(pts, runs, {0: 2})
    pts.unpersist()
    assert len({r.sse for r in runs}) == 1 and len({r.sum_distance for r in runs}) == 1


def test_points_packed_once_serve_iterations_and_labels(spark):
    rng = np.random.default_rng(9)
    x = {g: rng.integers(0, 30, size=(5000, width)).astype(float) for g, width in ((1, 2), (2, 3))}
    rows = [(g, None if i == 7 else 10 * i + g, v.tolist()) for i in range(5000) for g, v in ((1, x[1][i]), (2, x[2][i]))]
    packed = pack_points(spark.createDataFrame(rows, "group bigint, id bigint, features array<double>").repartition(3)).cache()
    runs = [KMeansRun(run=k, group=g, centers=list(x[g][:k])) for k, g in ((3, 1), (5, 2), (30, 2))]
    plain = [KMeansRun(run=r.run, group=r.group, centers=r.centers) for r in runs]
    fit_runs(packed, runs, {1: 2, 2: 3}, max_iter=3)
    assert packed.is_cached
    fit_runs(spark.createDataFrame([(g, v) for g, _, v in rows], "group bigint, features array<double>"), plain, {1: 2, 2: 3}, max_iter=3)
    assert [r.counts for r in runs] == [r.counts for r in plain]
    runs[0].centers[1] = None
    lost = KMeansRun(run=99, group=1, centers=[None, None])
    got = {(r["run"], r["id"]): (r["cluster"], r["distance"]) for r in label_packed(packed, [*runs, lost]).collect()}
    packed.unpersist()
    want = {}
    for r in [*runs, lost]:
        for g, i, v in rows:
            if g == r.group:
                dist = [None if c is None else sum((a - b) ** 2 for a, b in zip(v, c.tolist())) ** 0.5 for c in r.centers]
                near = min((d for d in dist if d is not None), default=None)
                want[r.run, i] = (None if near is None else dist.index(near), near)
    assert got.keys() == want.keys()
    assert all(got[key][0] == cluster for key, (cluster, _) in want.items())
    assert all(got[key][1] == (near if near is None else pytest.approx(near, rel=1e-12)) for key, (_, near) in want.items())
