"""Vector arithmetic on ``array<double>`` columns with higher-order functions.

All helpers stay inside the JVM. Arrays of different lengths give NULL, because
``zip_with`` pads the shorter side with NULL and NULL propagates through the sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallfit.functions.numbers import is_finite


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def as_double_array(vector: Column) -> Column:
    """Widen a numeric array (for example ``array<float>``) to ``array<double>``."""
    return vector.cast("array<double>")


def dot(a: Column, b: Column) -> Column:
    """Inner product; NULL when the lengths differ."""
    return _sum(F.zip_with(a, b, lambda x, y: x * y))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance, subtracting coordinates before squaring."""
    return _sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance; NULL when the lengths differ or either side is NULL."""
    return F.sqrt(squared_distance(a, b))


def norm(a: Column) -> Column:
    """Euclidean norm."""
    return F.sqrt(_sum(F.transform(a, lambda x: x * x)))


def all_finite(vector: Column) -> Column:
    """True when every entry is a finite, non-NULL double."""
    return F.coalesce(F.forall(vector, is_finite), F.lit(False))


def format_fixed4(vector: Column) -> Column:
    """Comma-joined values with exactly four decimals, rounded half-even."""
    return F.array_join(
        F.transform(vector, lambda v: F.call_function("format_number", v, F.lit("0.0000"))), ","
    )


def center_distances(features: Column, centers: Column) -> Column:
    """Euclidean distance from ``features`` to each center of an ``array<array<double>>``.

    Retired (NULL) centers and centers of another length give NULL entries.
    """
    return F.transform(centers, lambda c: euclidean(features, c))


def nearest_index(distances: Column) -> Column:
    """0-based index of the smallest non-NULL distance; the first one on ties."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
