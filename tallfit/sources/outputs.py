"""Writing job outputs: clean tables with a quarantine beside them, and plain tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLEAN = "clean"
QUARANTINE = "quarantine"


def write_with_quarantine(
    records: DataFrame,
    out_dir: str,
    clean_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> DataFrame:
    """Write valid records to ``out_dir/status=clean`` and the rest to ``status=quarantine``.

    ``records`` must carry a boolean ``valid`` column. Both parts are written by one job,
    so the parsing runs once. Returns the clean table read back from storage, which
    cuts the lineage: later stages restart from the written files, not from the text.
    """
    cols = sorted(set(clean_columns) | set(quarantine_columns))
    status = F.when(F.col("valid"), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    tagged = records.select(*cols, status.alias("status"))
    tagged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return read_part(records.sparkSession, out_dir, CLEAN, clean_columns, tagged.schema)


def read_part(spark, out_dir: str, status: str, columns: Sequence[str], schema=None) -> DataFrame:
    """Read the clean or quarantine part written by ``write_with_quarantine``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(out_dir).where(F.col("status") == status).select(*columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_existing(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other failure is raised: a table that can't be read just now isn't empty.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
