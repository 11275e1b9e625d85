"""Plan checks: no row-at-a-time Python UDFs, broadcast joins against model state."""

from tallfit.plans import clustering


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labeling_broadcasts_centers(spark, sf001):
    plan = _plan(clustering.nearest_center_assignment(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
