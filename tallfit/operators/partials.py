"""Merging per-task partial sums of iterative jobs.

Each iteration of k-means or gradient descent emits, per task, one row per model
(or model and cluster) holding a vector of partial sums. When the number of such
rows is provably small - at most ``tasks x keys`` rows of ``width`` values, under
``DIRECT_LIMIT`` values - they are collected as they are and added up on the driver,
which saves the shuffle stage of every iteration. Otherwise a grouped sum over
``(key, coordinate)`` merges them on the executors first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most partial values collected without a merge stage (8 bytes each).
DIRECT_LIMIT = 4_000_000


def merge_partials(partial: DataFrame, keys: list[str], vector: str, max_rows: int, width: int) -> dict:
    """Sum ``vector`` per ``keys``; returns ``{key tuple: numpy vector}``.

    ``max_rows`` bounds the rows of ``partial`` (tasks times keys), ``width`` the
    vector length; together they decide whether the driver can take the rows as they
    are.
    """
    out: dict = {}
    if max_rows * width <= DIRECT_LIMIT:
        for row in partial.collect():
            k = tuple(row[c] for c in keys)
            v = np.asarray(row[vector], dtype=np.float64)
            out[k] = v if k not in out else out[k] + v
        return out
    long = partial.select(*keys, F.posexplode(vector).alias("_j", "_v"))
    merged = long.groupBy(*keys, "_j").agg(F.sum("_v").alias("_v")).collect()
    parts: dict = {}
    for row in merged:
        parts.setdefault(tuple(row[c] for c in keys), {})[row["_j"]] = row["_v"]
    for k, values in parts.items():
        out[k] = np.array([values[j] for j in range(len(values))])
    return out


def task_count(df: DataFrame) -> int:
    """Number of partitions (tasks) a scan of ``df`` runs."""
    return df.rdd.getNumPartitions()
