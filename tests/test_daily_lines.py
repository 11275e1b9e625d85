"""Daily lines of a stream: any order of arrival, batches and restarts give the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tallfit.sources.tables import read_table
from tallfit.streaming import daily_lines as lines
from tallfit.streaming.pairs import OBS_COLUMNS
from tallfit.streaming.replay import run_until_done, stop_after_batches
from tests.oracle import assert_same_rows, duckdb_rows


def test_alerts_match_check_sql(spark, sf001):
    found = lines.stream_reading_alerts(spark, sf001).collect()
    assert any(r["alert"] for r in found)
    assert_same_rows(found, duckdb_rows(sf001, lines.STREAM_READING_ALERTS_SQL), ["obs_id"], rel=1e-6)


@pytest.mark.parametrize("order", ["observed_at desc", "xxhash64(obs_id)", "x"])
def test_alerts_do_not_depend_on_order_or_restarts(spark, sf0001, work_dir, order):
    obs = read_table(spark, sf0001, "observations", *OBS_COLUMNS)
    landing = f"{work_dir}/landing"
    ranked = obs.withColumn("part", F.expr(f"ntile(4) over (order by {order})")).cache()
    for part in range(1, 5):
        ranked.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{landing}/{part}")
        if part == 2:
            query = lines.start_reading_alerts(spark, obs.schema, landing, work_dir, {"processingTime": "100 milliseconds"})
            stop_after_batches(query, 1)
    run_until_done(lines.start_reading_alerts(spark, obs.schema, landing, work_dir, {"availableNow": True}))
    found = lines.read_reading_alerts(spark, work_dir).collect()
    assert_same_rows(found, duckdb_rows(sf0001, lines.STREAM_READING_ALERTS_SQL), ["obs_id"], rel=1e-6)


def test_a_replayed_batch_changes_nothing(spark, sf0001, work_dir):
    obs = read_table(spark, sf0001, "observations", *OBS_COLUMNS).dropDuplicates(["obs_id"]).where("x is not null and y is not null")
    obs = obs.withColumn("day", lines.utc_day("observed_at")).cache()
    judge = lines.judge_arrivals(work_dir)
    halves = [obs.where(F.col("obs_id") % 2 == k) for k in (1, 0)]
    for batch_id in (0, 1, 0, 1, 1):
        judge(halves[batch_id], batch_id)
    found = lines.read_reading_alerts(spark, work_dir).collect()
    assert_same_rows(found, duckdb_rows(sf0001, lines.STREAM_READING_ALERTS_SQL), ["obs_id"], rel=1e-6)


def test_error_by_age_matches_check_sql(spark, sf001, work_dir):
    found = lines.fit_error_by_age(spark, sf001, work_dir).collect()
    assert_same_rows(found, duckdb_rows(sf001, lines.FIT_ERROR_BY_AGE_SQL), ["dataset_id", "age"], rel=1e-6)
    published = spark.read.option("recursiveFileLookup", "true").parquet(f"{work_dir}/errors").select(F.input_file_name().alias("file")).distinct().collect()
    assert len({r["file"].rsplit("/", 2)[1] for r in published}) == 6


def test_no_readings(spark, work_dir):
    assert lines.read_reading_alerts(spark, work_dir).count() == 0
