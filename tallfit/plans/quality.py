"""Data-quality report over the four text-line sources.

For each source table and data set: all rows, repeated deliveries, NULL and blank
lines, and valid and invalid records, using the same parsers as the ingest jobs.
Every count is one grouped aggregation over the distinct lines, so a data set of
any size is counted by every task with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallfit.functions.numbers import SQL_DECIMAL, SQL_NON_BLANK, finite_decimal, non_blank_fields
from tallfit.plans.features import INGEST_FEATURE_LINES_SQL
from tallfit.plans.flowers import INGEST_FLOWER_LINES_SQL
from tallfit.plans.labeled import INGEST_LABELED_LINES_SQL
from tallfit.sources.tables import dataset_dims, read_table
from tallfit.sources.text_lines import (
    distinct_lines,
    is_blank,
    parse_feature_lines,
    parse_flower_lines,
    parse_labeled_lines,
)

_LINE_COLS = ["line_id", "dataset_id", "line"]


def _pair_counts(lines: DataFrame) -> DataFrame:
    pieces = F.filter(F.split(F.col("line"), r"[\r\n]"), lambda p: p.rlike(r"\S"))

    def valid(piece):
        fields = non_blank_fields(piece)
        return (
            (F.size(fields) >= 2)
            & finite_decimal(F.get(fields, 0)).isNotNull()
            & finite_decimal(F.get(fields, 1)).isNotNull()
        )

    n_records = F.size(pieces)
    n_valid = F.size(F.filter(pieces, valid))
    present = F.col("line").isNotNull()
    return lines.select(
        "dataset_id",
        (~present).cast("int").alias("null_line"),
        (present & (n_records == 0)).cast("int").alias("blank_line"),
        F.when(present, n_valid).otherwise(0).alias("valid"),
        F.when(present, n_records - n_valid).otherwise(0).alias("invalid"),
    )


def _line_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    flags = lines.select(
        "line_id", "dataset_id",
        F.col("line").isNull().cast("int").alias("null_line"),
        (F.col("line").isNotNull() & is_blank(F.col("line"))).cast("int").alias("blank_line"),
    )
    status = parsed.select("line_id", F.col("valid").cast("int").alias("valid"),
                           (~F.col("valid")).cast("int").alias("invalid"))
    return flags.join(status, "line_id", "left").select(
        "dataset_id", "null_line", "blank_line",
        F.coalesce("valid", F.lit(0)).alias("valid"), F.coalesce("invalid", F.lit(0)).alias("invalid"),
    )


def _report(source: str, raw: DataFrame, per_line: DataFrame) -> DataFrame:
    totals = raw.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("line_id").alias("_distinct")
    )
    sums = per_line.groupBy("dataset_id").agg(
        F.sum("null_line").alias("null_lines"), F.sum("blank_line").alias("blank_lines"),
        F.sum("valid").alias("valid"), F.sum("invalid").alias("invalid"),
    )
    return totals.join(sums, "dataset_id", "left").select(
        F.lit(source).alias("source"), "dataset_id", "n_rows",
        (F.col("n_rows") - F.col("_distinct")).alias("repeated_rows"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["null_lines", "blank_lines", "valid", "invalid"]],
    )


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, repeat, NULL, blank, valid and invalid counts per text source and data set."""
    dims = dataset_dims(spark, data_dir)
    parts = []
    raw = read_table(spark, data_dir, "pair_lines", *_LINE_COLS)
    parts.append(_report("pair_lines", raw, _pair_counts(distinct_lines(raw))))
    for source, parser, needs_dim in [
        ("feature_lines", parse_feature_lines, True),
        ("labeled_lines", parse_labeled_lines, True),
        ("flower_lines", parse_flower_lines, False),
    ]:
        raw = read_table(spark, data_dir, source, *_LINE_COLS)
        lines = distinct_lines(raw)
        parsed = parser(lines.join(dims, "dataset_id") if needs_dim else lines)
        parts.append(_report(source, raw, _line_counts(lines, parsed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _line_counts_sql(source: str, valid_sql: str) -> str:
    return f"""
    SELECT '{source}' AS source, l.dataset_id,
           count(*) FILTER (WHERE l.line IS NULL) AS null_lines,
           count(*) FILTER (WHERE l.line IS NOT NULL AND NOT regexp_matches(l.line, '{SQL_NON_BLANK}')) AS blank_lines,
           count(v.line_id) AS valid,
           count(*) FILTER (WHERE regexp_matches(l.line, '{SQL_NON_BLANK}') AND v.line_id IS NULL) AS invalid
    FROM (SELECT DISTINCT line_id, dataset_id, line FROM {source}) l
    LEFT JOIN (SELECT line_id FROM ({valid_sql})) v USING (line_id)
    GROUP BY l.dataset_id"""


_PAIR_COUNTS_SQL = rf"""
    SELECT 'pair_lines' AS source, dataset_id,
           count(*) FILTER (WHERE line IS NULL) AS null_lines,
           count(*) FILTER (WHERE line IS NOT NULL AND len(recs) = 0) AS blank_lines,
           coalesce(sum(n_valid), 0) AS valid,
           coalesce(sum(len(recs) - n_valid), 0) AS invalid
    FROM (
        SELECT dataset_id, line, recs,
               len(list_filter(recs, lambda r: len(regexp_extract_all(r, '{SQL_NON_BLANK}+')) >= 2
                   AND regexp_full_match(regexp_extract_all(r, '{SQL_NON_BLANK}+')[1], '{SQL_DECIMAL}')
                   AND regexp_full_match(regexp_extract_all(r, '{SQL_NON_BLANK}+')[2], '{SQL_DECIMAL}')
                   AND coalesce(isfinite(TRY_CAST(regexp_extract_all(r, '{SQL_NON_BLANK}+')[1] AS DOUBLE)), false)
                   AND coalesce(isfinite(TRY_CAST(regexp_extract_all(r, '{SQL_NON_BLANK}+')[2] AS DOUBLE)), false)))
                   AS n_valid
        FROM (
            SELECT dataset_id, line,
                   CASE WHEN line IS NULL THEN []
                        ELSE list_filter(regexp_split_to_array(line, '[\r\n]'), lambda s: regexp_matches(s, '{SQL_NON_BLANK}'))
                   END AS recs
            FROM (SELECT DISTINCT line_id, dataset_id, line FROM pair_lines)
        )
    )
    GROUP BY dataset_id"""

# Check SQL (DuckDB): the quality report, from the same line rules as the ingest jobs.
LINE_QUALITY_REPORT_SQL = f"""
WITH counts AS (
    {_PAIR_COUNTS_SQL}
    UNION ALL {_line_counts_sql("feature_lines", INGEST_FEATURE_LINES_SQL)}
    UNION ALL {_line_counts_sql("labeled_lines", INGEST_LABELED_LINES_SQL)}
    UNION ALL {_line_counts_sql("flower_lines", INGEST_FLOWER_LINES_SQL)}
),
raw AS (
    SELECT 'pair_lines' AS source, dataset_id, count(*) AS n_rows, count(DISTINCT line_id) AS d FROM pair_lines GROUP BY 2
    UNION ALL SELECT 'feature_lines', dataset_id, count(*), count(DISTINCT line_id) FROM feature_lines GROUP BY 2
    UNION ALL SELECT 'labeled_lines', dataset_id, count(*), count(DISTINCT line_id) FROM labeled_lines GROUP BY 2
    UNION ALL SELECT 'flower_lines', dataset_id, count(*), count(DISTINCT line_id) FROM flower_lines GROUP BY 2
)
SELECT source, dataset_id, n_rows, n_rows - d AS repeated_rows, null_lines, blank_lines, valid, invalid
FROM raw JOIN counts USING (source, dataset_id)
"""
