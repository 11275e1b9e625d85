"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallfit.session import new_output_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``, long).

    ``component`` is the smallest node that can be reached. In each round every node points to its
    smallest neighbour, pointers are followed two steps, and edges are redrawn between the nodes
    pointed to, until none is left; the number of rounds grows with the logarithm of the longest
    path. Every round is written to the checkpoint folder, so a lost executor costs one round at
    most. Edges with a null end and loops link nothing.
    """
    spark = edges.sparkSession
    work = new_output_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    left = written(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    roots, step = None, 0
    while not left.isEmpty():
        both = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(left.select("b", "a"))
        points = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("to"))
        onward = points.select(F.col("node").alias("to"), F.col("to").alias("next"))
        points = written(points.join(onward, "to").select("node", F.col("next").alias("to")), f"points-{step}")
        left = left.join(points.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        left = left.join(points.select(F.col("node").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
        left = written(left.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), f"edges-{step}")
        if roots is None:
            roots = points.withColumnRenamed("to", "component")
        else:
            moved = points.select(F.col("node").alias("component"), "to")
            roots = roots.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        step += 1
    if roots is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return written(roots, "roots")


class Groups:
    """Disjoint groups of the positions ``0 .. n-1`` held by one task."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> None:
        """Put ``i`` and ``others`` into one group; its root is the smallest position."""
        roots = np.unique(self.root[np.append(others, i)])
        self.root[np.isin(self.root, roots)] = roots[0]
