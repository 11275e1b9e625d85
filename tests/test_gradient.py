"""Full-batch gradient descent: hand values, a NumPy recurrence and resuming."""

import math

import numpy as np
import pytest

from tallfit.operators.gradient import initial_models, run_descent


def _numpy_descent(x, y, step, max_iter=100, tol=1e-3):
    w = np.zeros(x.shape[1])
    t = 0
    while t < max_iter:
        t += 1
        new = w - (step / math.sqrt(t)) * ((x @ w - y) @ x) / len(y)
        change = np.linalg.norm(new - w)
        w = new
        if t >= 2 and change < tol * max(np.linalg.norm(w), 1.0):
            break
    return w, t


def _rows(spark, x, y, group=0):
    return spark.createDataFrame(
        [(group, xi.tolist(), float(yi)) for xi, yi in zip(x, y)], "group int, features array<double>, label double"
    )


def test_one_step_hand_values(spark):
    df = _rows(spark, np.array([[1.0], [2.0]]), np.array([2.0, 4.0]))
    (m,) = run_descent(df, initial_models([(0, 1)], 0.1), max_iter=1)
    assert m.weights.tolist() == pytest.approx([0.5])
    assert m.trace[-1][4] == pytest.approx(5.625)


@pytest.mark.parametrize("step", [1e-8, 0.05])
def test_matches_numpy_recurrence(spark, step):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 4))
    y = x @ np.array([1.0, -2.0, 0.5, 3.0]) + rng.normal(size=200)
    (m,) = run_descent(_rows(spark, x, y).repartition(5), initial_models([(0, 4)], step))
    w, t = _numpy_descent(x, y, step)
    assert m.t == t
    assert m.weights == pytest.approx(w, rel=1e-9, abs=1e-15)


def test_models_advance_together_and_stop_separately(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(100, 3))
    y = x @ np.array([1.0, 2.0, 3.0])
    df = _rows(spark, x, y, 0).unionByName(_rows(spark, x * 10, y, 1))
    models = run_descent(df, initial_models([(0, 3), (1, 3)], 0.01))
    for m, scale in zip(models, [1, 10]):
        w, t = _numpy_descent(x * scale, y, 0.01)
        assert m.t == t and m.weights == pytest.approx(w, rel=1e-9)


def test_resume_from_recorded_state_gives_same_model(spark, sf001, work_dir):
    from tallfit.plans import labeled

    full = labeled.gradient_descent_regression(spark, sf001).orderBy("dataset_id", "term").collect()
    again = labeled.gradient_descent_restart_after_stop(spark, sf001, work_dir).orderBy("dataset_id", "term").collect()
    resumed = labeled.gradient_descent_restart_after_stop(spark, sf001, work_dir).orderBy("dataset_id", "term").collect()
    assert [tuple(r) for r in full] == [tuple(r) for r in again] == [tuple(r) for r in resumed]


def test_stop_after_one_iteration_then_resume(spark, sf001, work_dir):
    from tallfit.operators.progress import IterationLog
    from tallfit.plans import labeled

    records = labeled.ingest_labeled_lines(spark, sf001, f"{work_dir}/records")
    widths = labeled._widths(spark, sf001)
    straight = labeled.descend_per_dataset(spark, records, widths)
    log = IterationLog(spark, f"{work_dir}/progress")
    labeled.descend_per_dataset(spark, records, widths, max_iter=1, log=log)
    resumed = labeled.descend_per_dataset(spark, records, widths, log=log)
    for a, b in zip(straight, resumed):
        assert a.t == b.t
        assert a.weights.tolist() == b.weights.tolist()
