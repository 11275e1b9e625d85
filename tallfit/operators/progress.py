"""Progress records of iterative jobs, so a stopped job resumes where it left off.

After each completed iteration a job writes its full state (small: one row per model)
to ``<dir>/state/iter=<t>`` and then a marker row to ``<dir>/committed/iter=<t>``.
A restart reads the state of the highest committed iteration; an iteration whose
state write was interrupted has no marker and is simply run again from the previous
state. Nothing is ever deleted, so a later restart sees the same history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class IterationLog:
    """Append-only per-iteration state of one job, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> tuple[int, DataFrame] | None:
        """``(t, state)`` of the last committed iteration, or None for a fresh job."""
        try:
            marks = self.spark.read.parquet(f"{self.path}/committed")
        except AnalysisException:
            return None
        row = marks.agg(F.max("iter").alias("t")).first()
        if row is None or row["t"] is None:
            return None
        t = int(row["t"])
        return t, self.spark.read.parquet(f"{self.path}/state/iter={t}")

    def record(self, t: int, state: DataFrame) -> None:
        """Write the state after iteration ``t``, then mark it committed."""
        state.write.mode("overwrite").parquet(f"{self.path}/state/iter={t}")
        mark = self.spark.createDataFrame([(t,)], T.StructType([T.StructField("t", T.IntegerType())]))
        mark.write.mode("overwrite").parquet(f"{self.path}/committed/iter={t}")
