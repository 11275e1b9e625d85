"""Reading point files straight from storage, and generating seeded point sets.

``read_text_lines`` turns text files into the line table the parsers of
``tallfit.sources.text_lines`` take. Spark's text source splits at LF, CRLF and bare
CR, so files written with CR line ends give one row per record. Line ids are unique
but not positions; the parsers need only identity. ``read_numbered_lines`` gives positions.

``read_binary_file_points`` decodes headerless float64 files of any size, each read by
many tasks in byte ranges, and rejects a file whose length is not a whole number of
points. It can start at any point and stop after any number of them.

``generate_points`` draws ``n`` points of ``d`` uniform [0, 1) values from the seeded
hash, so the same seed gives the same points on any cluster layout; ``first_k``
takes the ``k`` smallest ids of each group as initial centers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallfit.functions.hashing import seeded_uniform
from tallfit.operators.joins import bounded_broadcast
from tallfit.session import new_output_dir
from tallfit.sources.binary import RANGE_BYTES, TornFile, read_point_spans
from tallfit.sources.outputs import write_table


def read_text_lines(spark: SparkSession, path: str, dataset_id: int = 0) -> DataFrame:
    """``line_id, dataset_id, file, line`` for every line of the text files at ``path``."""
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(dataset_id).cast("bigint").alias("dataset_id"),
        "file", "line",
    )


def read_numbered_lines(spark: SparkSession, path: str, by: str | None = None) -> DataFrame:
    """``row_index, line`` for every line of the text files at ``path``, counted from 0 over all of them.

    Files follow each other in order of their names. ``by`` names a partition folder (``by=value``) whose
    values are counted apart, and becomes a column. Large files are read by many tasks: each split's
    lines are counted, and what lies before a split is added to its own positions.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    keys = [by] if by else []
    rows = spark.read.text(path).select(*keys, place.alias("split"), F.monotonically_increasing_id().alias("read"), F.col("value").alias("line"))
    rows = write_table(rows, new_output_dir(spark, "numbered-lines"))
    splits = rows.groupBy(*keys, "split").agg(F.count("*").alias("lines"), F.min("read").alias("first"))
    before = Window.partitionBy(*keys).orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).drop("lines", "first")
    return rows.join(offsets.drop(*keys), "split").select(*keys, (F.col("read") + F.col("offset")).alias("row_index"), "line")


def pair_by_row(left: DataFrame, right: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Lines of two outputs of ``read_numbered_lines`` side by side, and the groups whose numbers of lines differ.

    Returns ``(by, row_index, left, right)`` of the groups that pair up, and ``(by, n_left, n_right)`` of
    the others, which give no pair at all.
    """
    counts = left.groupBy(by).agg(F.count("*").alias("n_left")).join(right.groupBy(by).agg(F.count("*").alias("n_right")), by, "full")
    counts = write_table(counts.fillna(0), new_output_dir(left.sparkSession, "row-counts"))
    same = F.col("n_left") == F.col("n_right")
    kept = left.join(bounded_broadcast(counts.where(same).select(by)), by)
    pairs = kept.withColumnRenamed("line", "left").join(right.withColumnRenamed("line", "right"), [by, "row_index"])
    return pairs.select(by, "row_index", "left", "right"), counts.where(~same)


def read_binary_file_points(
    spark: SparkSession, path: str, dim: int, big_endian: bool = True, dataset_id: int = 0, on_torn: str = "fail",
    first: int = 0, count: int | None = None, range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """``file, point_index, dataset_id, features`` of headerless float64 files at ``path``.

    A file whose length is not a multiple of ``8 * dim`` raises ``TornFile``
    (``on_torn='fail'``) or is left out (``'drop'``). With ``first`` and ``count`` only the points
    ``first, first + 1, ...`` of each file are read, ``count`` at most. Files are listed by Spark and
    read by many tasks, ``range_bytes`` each.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    torn = F.col("length") % (8 * dim) != 0
    if on_torn == "fail" and not files.where(torn).isEmpty():
        raise TornFile(f"a file under {path} is not a whole number of {dim}-value points")
    total = (F.col("length") / (8 * dim)).cast("bigint")
    spans = files.where(~torn).select(
        "file", F.lit(dataset_id).alias("dataset_id"), F.lit(dim).alias("dim"), F.lit(big_endian).alias("big_endian"),
        F.lit(first).cast("bigint").alias("low"), (total if count is None else F.least(total, F.lit(first + count))).cast("bigint").alias("high"))
    return read_point_spans(spans, range_bytes)


def as_vector(*columns: str | Column) -> Column:
    """Columns cast to double and packed into one ``array<double>`` vector."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.array(*[c.cast("double") for c in cols])


def generate_points(spark: SparkSession, n: int, dim: int, seed: int, partitions: int | None = None) -> DataFrame:
    """``id, features``: ``n`` points whose value ``j`` is ``u(seed, id, j)``."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    coords = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda j: seeded_uniform(F.lit(seed), F.col("id"), j))
    return ids.select("id", coords.alias("features"))


def first_k(points: DataFrame, k: int, order: str = "id", by: list[str] | None = None) -> DataFrame:
    """The ``min(k, m)`` rows with the smallest ``order`` per group, numbered ``cluster`` 0 ...

    Without ``by`` the whole table is one group. The rank filter is applied per task
    before the shuffle, so only ``k`` rows per group leave each task.
    """
    by = by or []
    if not by:
        # A global top-k: each task keeps its k smallest rows, then the k overall.
        top = points.orderBy(order).limit(k)
        window = Window.orderBy(order)
        return top.withColumn("cluster", (F.row_number().over(window) - 1).cast("int"))
    window = Window.partitionBy(*by).orderBy(order)
    ranked = points.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= k)
    return ranked.withColumn("cluster", (F.col("_rank") - 1).cast("int")).drop("_rank")


def read_csv_points(spark: SparkSession, path: str, n_values: int, on_invalid: str = "fail") -> DataFrame:
    """``features, name`` from headerless comma-separated files of ``n_values`` numbers and a name.

    Spark's CSV reader parses with an explicit schema; ``on_invalid='fail'`` aborts on a
    malformed line (``FAILFAST``), ``'drop'`` leaves such lines out (``DROPMALFORMED``).
    A line with fields beyond the name counts as malformed here; the line parsers of
    ``tallfit.sources.text_lines`` are the lenient alternative that ignores them.
    """
    from pyspark.sql import types as T

    fields = [T.StructField(f"v{i}", T.DoubleType()) for i in range(n_values)]
    schema = T.StructType(fields + [T.StructField("name", T.StringType())])
    mode = "FAILFAST" if on_invalid == "fail" else "DROPMALFORMED"
    rows = spark.read.schema(schema).option("mode", mode).csv(path)
    return rows.select(as_vector(*[f.name for f in fields]).alias("features"), "name")
