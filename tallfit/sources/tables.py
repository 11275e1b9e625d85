"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallfit.operators.joins import bounded_broadcast
from tallfit.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name``; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def dataset_dims(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """``(dataset_id, dim)`` of the catalog, broadcast after a size check.

    The catalog has one row per data set, so it is small next to any row table.
    """
    cat = read_table(spark, data_dir, "datasets", "dataset_id", "dim", "kind")
    if kind is not None:
        cat = cat.where(F.col("kind") == kind)
    return bounded_broadcast(cat.select("dataset_id", "dim"))
