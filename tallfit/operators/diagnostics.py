"""What a multiple regression rests on: features that repeat each other, and records that bend it.

Both come from the R factors of ``tallfit.operators.ols``, so the records are read once for the
factors and, for influence, once more to be scored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.functions.vectors import dot
from tallfit.operators.joins import bounded_broadcast, join_on_keys
from tallfit.operators.ols import MODEL_FIELDS, OK, map_factors, qr_factors, solve_model

# Relative length below which what is left of a column is rounding.
_ROUNDING = 1e-12
# Share of a feature's variance that the others must leave unexplained.
_UNEXPLAINED = 1e-12
# Groups whose factors are sent to every task; each holds (features + 1)^2 values.
_MAX_BROADCAST_GROUPS = 1000


def _inflation(r: np.ndarray) -> list[float | None]:
    """Variance inflation factor of each feature; None where the others determine it."""
    x = r[1:, 1:-1]  # without the first row, the columns are centred
    size = np.linalg.norm(x, axis=0)
    moving = size > _ROUNDING * np.linalg.norm(r[:, 1:-1], axis=0)
    x = np.where(moving, x / np.where(moving, size, 1), 0)
    out: list[float | None] = []
    for j in range(x.shape[1]):
        others = x.copy()
        others[:, j] = 0
        rest = x[:, j] - others @ np.linalg.lstsq(others, x[:, j], rcond=_ROUNDING)[0]
        left = float(rest @ rest)
        out.append(1 / left if moving[j] and left >= _UNEXPLAINED else None)
    return out


def collinearity(df: DataFrame, by: Sequence[str] = (), features: str = "features") -> DataFrame:
    """How far the other features explain each feature, per group of ``by``.

    One row per group and ``feature`` (from 1): ``n``, ``dependent`` (constant, or a combination of a
    constant and the others) and ``vif``, the variance inflation factor, null where dependent.
    Vectors must be complete and of one length per group.
    """
    factors = qr_factors(df.withColumn("_label", F.lit(0.0)), by, features, "_label")
    fields = [T.StructField("n", T.LongType()), T.StructField("vif", T.ArrayType(T.DoubleType()))]
    found = map_factors(factors, by, fields, lambda r, n: {"n": n, "vif": _inflation(r)})
    rows = found.select(*by, "n", F.posexplode("vif").alias("feature", "vif"))
    return rows.select(*by, (F.col("feature") + 1).cast("int").alias("feature"), "n", F.col("vif").isNull().alias("dependent"), "vif")


def influence(df: DataFrame, by: Sequence[str] = (), features: str = "features", label: str = "label") -> DataFrame:
    """``df`` with ``residual`` (fitted - label), ``leverage`` and ``cooks_distance`` in its group's fit.

    With R the factor of the design, a record's leverage is the squared length of its design row
    times the inverse of R. Cook's distance is null if the fit is exact or rests on the record alone.
    Groups of less than full rank give no rows.
    """

    def solve(r: np.ndarray, n: int) -> dict:
        model = solve_model(r, n)
        exact = model["sse"] is not None and model["sse"] <= _ROUNDING**2 * float((r[:, -1] ** 2).sum())
        root = np.linalg.inv(r[:-1, :-1]).T.tolist() if model["status"] == OK else None
        return model | {"sse": 0.0 if exact else model["sse"], "root": root}

    root = T.StructField("root", T.ArrayType(T.ArrayType(T.DoubleType())))
    models = map_factors(qr_factors(df, by, features, label), by, [*MODEL_FIELDS, root], solve).where(F.col("status") == OK)
    models = models.select(*by, F.col("n").alias("_n"), F.col("sse").alias("_sse"), F.col("coefficients").alias("_coef"), F.col("root").alias("_root"))
    joined = join_on_keys(df, bounded_broadcast(models, _MAX_BROADCAST_GROUPS), list(by))
    row = F.concat(F.array(F.lit(1.0)), F.col(features))
    leverage = F.aggregate("_root", F.lit(0.0), lambda total, column: total + F.pow(dot(column, F.col("_row")), F.lit(2)))
    scored = joined.withColumn("_row", row).withColumns({"residual": dot(F.col("_coef"), F.col("_row")) - F.col(label), "leverage": leverage})
    terms, h = F.size("_coef"), F.col("leverage")
    s2 = F.col("_sse") / F.nullif(F.col("_n") - terms, F.lit(0))
    distance = F.when((s2 > 0) & (h <= 0.999999999), F.pow("residual", F.lit(2)) * h / (terms * s2 * F.pow(1 - h, F.lit(2))))
    return scored.withColumn("cooks_distance", distance).drop("_n", "_sse", "_coef", "_root", "_row")
