"""Point tables: de-duplication and validation against the data set catalog.

A point row is ``(point_id, dataset_id, features, loaded_at)``. Copies of a point
(same ``point_id``) are identical, so one is kept. A point is valid when its vector
is present, has the catalog's ``dim`` entries and every entry is finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallfit.functions.vectors import all_finite
from tallfit.sources.tables import dataset_dims, read_table

POINT_COLUMNS = ["point_id", "dataset_id", "features", "loaded_at"]


class InvalidPoints(ValueError):
    """Raised when validation meets invalid points and was asked to fail."""


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per ``point_id`` (a hash shuffle on the id, which is spread evenly)."""
    return points.dropDuplicates(["point_id"])


def invalid_reason(features: Column, dim: Column) -> Column:
    """'null', 'length' or 'not_finite' for an invalid vector, NULL for a valid one."""
    return (
        F.when(features.isNull(), F.lit("null"))
        .when(F.size(features) != dim, F.lit("length"))
        .when(~all_finite(features), F.lit("not_finite"))
    )


def checked_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct points with ``dim`` and ``reason`` (NULL when valid)."""
    pts = distinct_points(read_table(spark, data_dir, "points", *POINT_COLUMNS))
    dims = dataset_dims(spark, data_dir)
    joined = pts.join(dims, "dataset_id", "left")
    return joined.withColumn("reason", invalid_reason(F.col("features"), F.col("dim")))


def valid_points(spark: SparkSession, data_dir: str, with_dim: bool = False) -> DataFrame:
    """Distinct valid points: ``point_id, dataset_id, features, loaded_at`` (and ``dim``)."""
    cols = POINT_COLUMNS + (["dim"] if with_dim else [])
    return checked_points(spark, data_dir).where(F.col("reason").isNull()).select(*cols)


def validate_points(checked: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Valid rows of ``checked``; with ``on_invalid='fail'`` raise if any row is invalid."""
    if on_invalid == "fail":
        bad = checked.where(F.col("reason").isNotNull()).limit(1).count()
        if bad:
            raise InvalidPoints("point table holds invalid vectors")
    elif on_invalid != "drop":
        raise ValueError("on_invalid must be 'fail' or 'drop'")
    return checked.where(F.col("reason").isNull())


# Check SQL (DuckDB): distinct points whose vector has the catalog width and only
# finite values.
VALID_POINTS_SQL = """
    SELECT DISTINCT p.point_id, p.dataset_id, p.features
    FROM points p JOIN datasets d USING (dataset_id)
    WHERE p.features IS NOT NULL AND len(p.features) = d.dim
      AND coalesce(list_bool_and(list_transform(p.features, lambda v: coalesce(isfinite(v), false))), true)
"""
