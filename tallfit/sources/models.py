"""Linear model tables: saving, loading, choosing current versions and scoring.

A model row holds ``dataset_id``, ``intercept`` and ``weights`` (plus training
settings). Predictions are ``intercept + weights . x``, computed in the JVM, and
are NULL when the weights and the features differ in length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallfit.functions.vectors import dot
from tallfit.operators.joins import bounded_broadcast


def save_models(models: DataFrame, path: str) -> None:
    """Write a model table, replacing an earlier one at ``path``."""
    models.write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table written by ``save_models``."""
    return spark.read.parquet(path)


def current_versions(models: DataFrame, key: str = "dataset_id") -> DataFrame:
    """The current model per ``key``: latest ``saved_at``, ties to the larger ``model_id``.

    A grouped ``max_by`` keeps one bounded buffer per key, with partial aggregation
    before the shuffle, and ``versions`` counts the distinct model ids seen.
    """
    order = F.struct("saved_at", "model_id")
    latest = models.groupBy(key).agg(
        F.max_by("model_id", order).alias("model_id"),
        F.max(order).getField("saved_at").alias("saved_at"),
        F.count_distinct("model_id").alias("versions"),
    )
    return latest


def score(records: DataFrame, models: DataFrame, key: str = "dataset_id", features: str = "features") -> DataFrame:
    """Add ``prediction = intercept + weights . features`` from each record's model.

    ``models`` holds at most one row per ``key`` and is broadcast after a size check.
    """
    m = bounded_broadcast(models.select(key, "model_id", "intercept", "weights"))
    joined = records.join(m, key)
    return joined.withColumn(
        "prediction", F.col("intercept") + dot(F.col("weights"), F.col(features))
    ).drop("intercept", "weights")
