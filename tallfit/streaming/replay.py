"""Landing stored rows as a stream of arrival files, and running streams to the end.

A table kept in arrival order can be replayed through Structured Streaming by
writing it as a sequence of files, each holding a consecutive range of arrival
times. The file source then picks up one range per micro-batch, in order, however many
files hold it. Rows are written unchanged.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def land_in_arrival_order(df: DataFrame, order_col: str, landing_dir: str, n_files: int, start: int = 0) -> list[str]:
    """Write all ranges of ``arrivals`` at once; returns their folders in arrival order."""
    return list(arrivals(df, order_col, landing_dir, n_files, start))


def arrivals(df: DataFrame, order_col: str, landing_dir: str, n_files: int, start: int = 0) -> Iterator[str]:
    """Write ``df`` as ``n_files`` folders of consecutive ``order_col`` ranges, one at each step.

    Folder ``landing_dir/arrival=<i>`` holds the i-th range; the range bounds are
    approximate quantiles of ``order_col``, so no task gathers the data. Yields each
    folder's path once it is written. Each folder is written by its own job, so the
    file source sees them appear in order.
    """
    bounds = (
        df.select(F.percentile_approx(F.col(order_col).cast("double"),
                                      [i / n_files for i in range(1, n_files)], 10_000).alias("b"))
        .first()["b"]
        if n_files > 1 else []
    )
    edges = [None, *bounds, None]
    for i in range(n_files):
        lo, hi = edges[i], edges[i + 1]
        key = F.col(order_col).cast("double")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key > F.lit(lo))
        if hi is not None:
            cond = cond & (key <= F.lit(hi))
        path = f"{landing_dir}/arrival={start + i:05d}"
        df.where(cond).write.mode("overwrite").parquet(path)
        yield path


def run_until_done(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_after_batches(query, batches: int) -> None:
    """Let a running query complete ``batches`` micro-batches, then stop it."""
    while query.isActive:
        progress = query.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= batches:
            break
        time.sleep(0.2)
    query.stop()


def stream_source(spark: SparkSession, schema, landing_dir: str, all_at_once: bool = False) -> DataFrame:
    """Read the landed folders as a stream, about one folder per micro-batch or all that are there.

    Large folders hold many files, one from each task that wrote them. A micro-batch takes as many files
    as the fullest folder has, so the number of micro-batches doesn't grow with the data.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if not all_at_once:
        landed = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing_dir).inputFiles()
        folders = Counter(file.rsplit("/", 1)[0] for file in landed)
        reader = reader.option("maxFilesPerTrigger", max(folders.values(), default=1))
    return reader.parquet(landing_dir)
