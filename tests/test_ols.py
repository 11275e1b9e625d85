"""Multiple least squares by tall-skinny QR against exact cases and NumPy."""

import numpy as np
import pytest
from tallfit.plans import features


def test_embedding_label_ols_known_values(spark, sf001):
    rows = features.embedding_label_ols(spark, sf001).collect()
    assert len(rows) == 65
    assert rows[0]["sse"] == pytest.approx(3647.832710, rel=1e-8)
    assert rows[0]["r2"] == pytest.approx(0.121893, rel=1e-5)


def test_multiple_regression_report_skips_twin_columns(spark, sf001):
    rows = features.multiple_regression_report(spark, sf001).collect()
    sets = {r["dataset_id"] for r in rows}
    assert 320023 not in sets and {320004, 320011} <= sets
