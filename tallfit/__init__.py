"""tallfit: least-squares regression, gradient descent and k-means over Spark DataFrames.

The library fits linear models and clusters point sets whose rows live in Spark
tables of any size. Every pass over the data runs as Spark jobs (aggregations,
joins, shuffles, Arrow-batched kernels); the driver only holds per-model state
whose size is bounded by the number of models, not by the number of rows.

Sub-packages:

* ``functions`` - column expressions: number parsing, vector arithmetic, seeded hashing.
* ``sources``   - readers and writers: text lines, binary point files, point and model tables.
* ``operators`` - the algorithms: simple and multiple regression, gradient descent, k-means.
* ``plans``     - end-to-end jobs over a folder of Parquet tables.
* ``streaming`` - Structured Streaming versions of the fitting and labeling jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python workers run this package's kernels without installing it.

    Functions defined here are pickled by value, so executors only need PySpark and
    NumPy/pandas/Arrow, not a copy of this package on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
