"""Session helpers: locating shared storage for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The value comes from ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``). Only a local-mode session without either may
    fall back to a fresh temporary folder, since on a cluster a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tallfit-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/tallfit/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-file-per-table Parquet data."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
