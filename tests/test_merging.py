"""Results that must not depend on how rows are spread over tasks, files, blocks or time zones."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallfit.sources.outputs import read_existing
from tallfit.streaming import pairs


@pytest.mark.parametrize("ranges", [2, 6])
def test_every_admitted_reading_counts_in_its_window(spark, sf0001, tmp_path, ranges):
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    obs.repartition(8).write.parquet(str(tmp_path / "observations.parquet"))
    start = F.date_trunc("hour", "observed_at")
    kept = obs.dropDuplicates(["obs_id"]).where(F.col("received_at") <= start + F.expr("interval 3 hours")).where("x is not null and y is not null")
    want = {(r[0], r[1]): r[2] for r in kept.groupBy("dataset_id", start).count().collect()}
    found = pairs.stream_windowed_fit(spark, str(tmp_path), n_files=ranges).collect()
    assert {(r["dataset_id"], r["window_start"]): r["n"] for r in found} == want


def test_a_table_that_cannot_be_read_is_not_empty(spark, tmp_path):
    assert read_existing(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(os.urandom(64))
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        read_existing(spark, str(tmp_path / "bad")).count()
