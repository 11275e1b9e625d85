"""Promoted models and requested points: results, written files and reruns."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallfit.plans import models


def test_only_better_models_are_promoted_and_once(spark, sf0001, work_dir):
    rows = models.promote_better_models(spark, sf0001, work_dir).collect()
    stored = spark.read.parquet(f"{work_dir}/models").collect()
    again = models.promote_better_models(spark, sf0001, work_dir).collect()
    assert rows and len(again) == len(rows) and not any(r["promoted"] for r in again)
    assert spark.read.parquet(f"{work_dir}/models").count() == len(stored)
    saved = {r["model_id"] for r in spark.read.parquet(f"{sf0001}/linear_models.parquet").collect()}
    promoted = [r for r in rows if r["promoted"]]
    assert len(stored) == len(saved) + len(promoted)
    for r in rows:
        assert r["promoted"] == (r["mse_new"] is not None and (r["mse_current"] is None or r["mse_current"] > r["mse_new"]))
        latest = max((m for m in stored if m["dataset_id"] == r["dataset_id"]), key=lambda m: (m["saved_at"], m["model_id"]), default=None)
        assert r["promoted"] == (latest is not None and latest["model_id"] not in saved)


def test_new_lines_bring_better_models(spark, sf0001, work_dir, tmp_path):
    # The same tables, but with other labels, as if new lines had come in.
    for name in ("labeled_lines", "feature_lines", "linear_models", "datasets"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "labeled_lines":
            table = table.withColumn("line", F.expr("concat('1', line)"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    first = {r["dataset_id"]: r for r in models.promote_better_models(spark, sf0001, work_dir).collect()}
    n_first = spark.read.parquet(f"{work_dir}/models").count()
    second = models.promote_better_models(spark, str(tmp_path), work_dir).collect()
    labeled = [r for r in second if r["source"] == "labeled"]
    assert any(r["promoted"] for r in labeled) and not any(r["promoted"] for r in second if r["source"] == "features")
    assert all(r["current_model_id"] != first[r["dataset_id"]]["current_model_id"] for r in labeled if first[r["dataset_id"]]["promoted"])
    assert spark.read.parquet(f"{work_dir}/models").count() == n_first + sum(r["promoted"] for r in labeled)
