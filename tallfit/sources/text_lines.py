"""Parsers for text point files stored one line per row.

Each parser takes a DataFrame of lines (``line_id``, ``dataset_id``, ``line`` and, where
the width depends on the data set, a ``dim`` column) and returns one row per record
with a ``valid`` flag. Invalid records keep their text and a ``reason`` so that a job
can write them to a quarantine table next to the clean one.

Repeated deliveries of a line (same ``line_id``) are collapsed with ``distinct_lines``
before parsing; NULL lines and lines of only ASCII white space yield no record.

Formats:

* pairs    - ``x y [ignored ...]`` separated by white space; a stored line may hold
  several records joined by bare CR (files written with CR line ends).
* features - ``f1 ... fp label`` separated by white space.
* labeled  - ``label,f1 f2 ... fp``: one comma, features separated by spaces.
* flowers  - ``f1,f2,f3,f4[,name[,ignored ...]]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallfit.functions.numbers import finite_decimal, non_blank_fields, parse_decimal_array

_EDGE_BLANKS = r"^\s+|\s+$"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; copies of a line are identical, so any one is kept."""
    return lines.dropDuplicates(["line_id"])


def strip_ascii(text: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(text, _EDGE_BLANKS, "")


def is_blank(text: Column) -> Column:
    """True for NULL text or text of only ASCII white space."""
    return text.isNull() | ~text.rlike(r"\S")


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Split lines into records and parse ``x`` and ``y``.

    A line is cut at every CR and LF; non-blank pieces are records numbered ``rec_no``
    from 0. Fields are runs of non-white-space; the first two must be finite decimals.
    Returns ``line_id, rec_no, dataset_id, x, y, valid, reason, text``.
    """
    pieces = F.filter(F.split(F.col("line"), r"[\r\n]"), lambda p: p.rlike(r"\S"))
    records = lines.where(F.col("line").isNotNull()).select(
        "line_id", "dataset_id", F.posexplode(pieces).alias("rec_no", "text")
    )
    fields = non_blank_fields(F.col("text"))
    parsed = records.select(
        "line_id",
        F.col("rec_no").cast("int").alias("rec_no"),
        "dataset_id",
        "text",
        F.size(fields).alias("_n"),
        finite_decimal(F.get(fields, 0)).alias("x"),
        finite_decimal(F.get(fields, 1)).alias("y"),
    )
    reason = (
        F.when(F.col("_n") < 2, F.lit("too_few_fields"))
        .when(F.col("x").isNull() | F.col("y").isNull(), F.lit("bad_number"))
    )
    return parsed.select(
        "line_id", "rec_no", "dataset_id", "x", "y",
        reason.isNull().alias("valid"), reason.alias("reason"), "text",
    )


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Parse ``p`` features then a label; ``p`` comes from the ``dim`` column.

    Returns ``line_id, dataset_id, features, label, valid, reason, text``; blank lines
    are dropped.
    """
    fields = non_blank_fields(F.col("line"))
    values = parse_decimal_array(fields)
    p = F.col("dim")
    reason = (
        F.when(F.size(fields) != p + 1, F.lit("wrong_width"))
        .when(values.isNull(), F.lit("bad_number"))
    )
    return lines.where(~is_blank(F.col("line"))).select(
        "line_id",
        "dataset_id",
        F.when(reason.isNull(), F.slice(values, 1, p)).alias("features"),
        F.when(reason.isNull(), F.get(values, p)).alias("label"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.col("line").alias("text"),
    )


def parse_labeled_lines(lines: DataFrame) -> DataFrame:
    """Parse ``label,f1 f2 ... fp``; ``p`` comes from the ``dim`` column.

    The trimmed line must hold exactly one comma. The label may have surrounding
    blanks; the features are separated by runs of spaces, and every one is kept.
    Returns ``line_id, dataset_id, label, features, valid, reason, text``.
    """
    trimmed = strip_ascii(F.col("line"))
    parts = F.split(trimmed, ",", -1)
    label = finite_decimal(strip_ascii(F.get(parts, 0)))
    tokens = F.split(F.regexp_replace(F.get(parts, 1), r"^ +| +$", ""), " +", -1)
    values = parse_decimal_array(tokens)
    reason = (
        F.when(F.size(parts) != 2, F.lit("comma_count"))
        .when(label.isNull(), F.lit("bad_label"))
        .when(F.size(tokens) != F.col("dim"), F.lit("wrong_width"))
        .when(values.isNull(), F.lit("bad_number"))
    )
    return lines.where(~is_blank(F.col("line"))).select(
        "line_id",
        "dataset_id",
        F.when(reason.isNull(), label).alias("label"),
        F.when(reason.isNull(), values).alias("features"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.col("line").alias("text"),
    )


def parse_flower_lines(lines: DataFrame) -> DataFrame:
    """Parse four comma-separated measurements and an optional kind name.

    A trailing CR is dropped, then the line is split at every comma. The first four
    fields, trimmed, must be finite decimals; the fifth, trimmed, is the name (NULL if
    absent or empty), kept with its case and accents. Further fields are ignored.
    Returns ``line_id, dataset_id, features, name, valid, reason, text``.
    """
    fields = F.split(F.regexp_replace(F.col("line"), "\r$", ""), ",", -1)
    head = F.transform(F.slice(fields, 1, 4), strip_ascii)
    values = parse_decimal_array(head)
    name = strip_ascii(F.get(fields, 4))
    reason = (
        F.when(F.size(fields) < 4, F.lit("too_few_fields"))
        .when(values.isNull(), F.lit("bad_number"))
    )
    return lines.where(~is_blank(F.col("line"))).select(
        "line_id",
        "dataset_id",
        F.when(reason.isNull(), values).alias("features"),
        F.when(reason.isNull() & (name != ""), name).alias("name"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.col("line").alias("text"),
    )
