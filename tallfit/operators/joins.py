"""Joins against small computed tables, broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables at or below this many rows are replicated to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` if it has at most ``max_rows`` rows; else leave it to a shuffle join.

    Used for per-model state (fits, centers, catalogs) whose row count is bounded by the
    number of models rather than by the data. One action fetches at most
    ``max_rows + 1`` rows: within the bound they become a local table, computed once
    and replicated to every task; above it the table is returned unhinted, so the join
    falls back to a shuffle join (with AQE skew handling).
    """
    rows = collect_bounded(small, max_rows)
    if rows is None:
        return small
    return F.broadcast(small.sparkSession.createDataFrame(rows, small.schema))


def collect_bounded(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> list | None:
    """The rows of ``small`` if there are at most ``max_rows`` of them, else None (one action)."""
    rows = small.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (NULL is a group of its own).

    With no keys this is a join against a one-row table.
    """
    if not keys:
        return left.crossJoin(right)
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_key{i}")
    cond = None
    for i, k in enumerate(keys):
        term = left[k].eqNullSafe(renamed[f"_key{i}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_key{i}" for i in range(len(keys))])
