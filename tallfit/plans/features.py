"""Jobs over feature-line files (``f1 ... fp label``) and other multi-column designs.

Feature lines are parsed once into a clean record table, with a quarantine for
lines of the wrong width or with bad numbers. Multiple regressions run through the
tall-skinny QR of ``tallfit.operators.ols``: one model per data set, solved on the
executors, with rank-deficient designs reported rather than fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallfit.functions.numbers import SQL_DECIMAL, SQL_NON_BLANK
from tallfit.functions.vectors import all_finite, as_double_array
from tallfit.operators.joins import bounded_broadcast
from tallfit.operators.ols import (
    OK,
    coefficient_rows,
    ols_models,
    predict,
    qr_factors,
    solve_factors,
)
from tallfit.operators.simple import simple_regression
from tallfit.session import new_output_dir
from tallfit.sources.files import pair_by_row, read_numbered_lines
from tallfit.sources.outputs import write_table, write_with_quarantine
from tallfit.sources.tables import dataset_dims, read_table
from tallfit.sources.text_lines import distinct_lines, parse_feature_lines

FEATURE_COLUMNS = ["line_id", "dataset_id", "features", "label"]
FEATURE_QUARANTINE = ["line_id", "dataset_id", "text", "reason"]


class RankDeficientDesign(ValueError):
    """Raised when a single-model job meets a design of less than full column rank."""


def feature_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feature lines (valid or not) with the width of their data set."""
    lines = distinct_lines(read_table(spark, data_dir, "feature_lines", "line_id", "dataset_id", "line"))
    dims = dataset_dims(spark, data_dir)
    return parse_feature_lines(lines.join(dims, "dataset_id"))


def ingest_feature_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ``(features, label)`` records per data set; bad lines go to quarantine."""
    out_dir = out_dir or new_output_dir(spark, "feature_records")
    records = feature_line_records(spark, data_dir)
    return write_with_quarantine(records, out_dir, FEATURE_COLUMNS, FEATURE_QUARANTINE)


def records_from_row_files(spark: SparkSession, features_path: str, labels_path: str, out_dir: str | None = None) -> DataFrame:
    """``dataset_id, row_index, features, label`` from features and labels kept in separate text files.

    Line i of a data set's features, values parted by blanks, belongs to line i of its labels; data sets
    lie in folders ``dataset_id=...``. Those with unequal numbers of lines are left out whole and listed
    in ``out_dir/rejected``.
    """
    out_dir = out_dir or new_output_dir(spark, "row_files")
    sides = [read_numbered_lines(spark, path, "dataset_id") for path in (features_path, labels_path)]
    pairs, rejected = pair_by_row(*sides, "dataset_id")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return pairs.select(
        F.col("dataset_id").cast("bigint").alias("dataset_id"), "row_index",
        F.split(F.trim("left"), r"\s+").cast("array<double>").alias("features"), F.trim("right").cast("double").alias("label"))


def multiple_regression_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients, error and R squared of the label on all features, per data set.

    Writes the model table (``models``), the failed data sets (``failed``) and the
    coefficient table (``coefficients``); returns the coefficient table.
    """
    out_dir = out_dir or new_output_dir(spark, "multiple_regression_report")
    records = ingest_feature_lines(spark, data_dir, f"{out_dir}/records")
    models = write_table(ols_models(records, ["dataset_id"]), f"{out_dir}/models")
    models.where(F.col("status") != OK).select("dataset_id", "n", "status").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/failed")
    coef = coefficient_rows(models, ["dataset_id"])
    return write_table(
        coef.select("dataset_id", "term", "coefficient", "n", "sse", "r2"), f"{out_dir}/coefficients"
    )


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual (fitted - label) of every valid feature line."""
    records = ingest_feature_lines(spark, data_dir)
    models = ols_models(records, ["dataset_id"])
    scored = predict(records, models, ["dataset_id"]).where(F.col("fitted").isNotNull())
    return scored.select(
        "line_id", "dataset_id", "label", "fitted",
        (F.col("fitted") - F.col("label")).alias("residual"),
    )


def per_feature_simple_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple regression of the label on each feature alone, per data set.

    Each record is spread into one ``(feature, x, label)`` row per feature inside the
    scan stage; the fits are then one grouped aggregation over ``(dataset_id, feature)``.
    """
    records = ingest_feature_lines(spark, data_dir)
    long = records.select(
        "dataset_id", "label", F.posexplode("features").alias("feature", "x")
    ).withColumn("feature", (F.col("feature") + 1).cast("int"))
    fit = simple_regression(long, "x", "label", by=["dataset_id", "feature"], residual_pass=False)
    return fit.select("dataset_id", "feature", "n", "slope", "intercept", "r2")


def ols_kfold_error(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Out-of-sample error of the least-squares fit per feature data set, by k-fold.

    ``fold = line_id mod folds``. The R factor of each (data set, fold) is computed
    once; the training factor of fold f is the merge of the other folds' factors, so
    no record is read more than once for the fits.
    """
    records = ingest_feature_lines(spark, data_dir).withColumn(
        "fold", (F.col("line_id") % folds).cast("int")
    )
    factors = qr_factors(records, ["dataset_id", "fold"])
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda t: t != F.col("fold"))
    train = factors.withColumn("fold", F.explode(others))
    models = bounded_broadcast(solve_factors(train, ["dataset_id", "fold"]))
    scored = predict(records, models, ["dataset_id", "fold"])
    err = scored.groupBy("dataset_id", "fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("fitted") - F.col("label")) ** 2).alias("mse"),
    )
    out = err.join(models.select("dataset_id", "fold", F.col("n").alias("n_train")), ["dataset_id", "fold"], "left")
    return out.select(
        "dataset_id", "fold",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint"), "mse",
    )


def ols_coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error and t statistic of every coefficient, per feature data set.

    From the same QR fit as the report: ``Cov(b) = s2 (R'R)^-1`` with
    ``s2 = sse / (n - p - 1)``; NULL when no degree of freedom is left.
    Rank-deficient data sets give no rows.
    """
    records = ingest_feature_lines(spark, data_dir)
    models = ols_models(records, ["dataset_id"]).where(F.col("status") == OK)
    z = F.posexplode(F.arrays_zip(F.col("coefficients").alias("c"), F.col("std_errors").alias("s")))
    rows = models.select("dataset_id", "n", F.size("coefficients").alias("_terms"), z.alias("term", "v"))
    return rows.select(
        "dataset_id", F.col("term").cast("int").alias("term"),
        F.col("v.c").alias("coefficient"), F.col("v.s").alias("std_error"),
        F.try_divide(F.col("v.c"), F.col("v.s")).alias("t_stat"),
        (F.col("n") - F.col("_terms")).cast("bigint").alias("df"),
    )


def _single_model(models: DataFrame) -> DataFrame:
    row = models.first()
    if row is None or row["status"] != OK:
        raise RankDeficientDesign("design matrix is rank deficient; no coefficients")
    # The one row is at hand; built from it, the result doesn't fit the model again.
    return coefficient_rows(models.sparkSession.createDataFrame([row], models.schema))


def lineitem_price_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended price on quantity, discount and tax with an intercept, over all lines.

    Fails with ``RankDeficientDesign`` if the design has less than full rank.
    """
    names = ["l_quantity", "l_discount", "l_tax"]
    li = read_table(spark, data_dir, "lineitem", "l_extendedprice", *names)
    complete = li.dropna(subset=["l_extendedprice", *names])
    rows = complete.select(F.array(*names).alias("features"), F.col("l_extendedprice").alias("label"))
    coef = _single_model(ols_models(rows))
    term_names = F.array(*[F.lit(n) for n in ["intercept", *names]])
    return coef.select(
        "term", F.get(term_names, F.col("term")).alias("name"), "coefficient", "n", "sse", "r2"
    )


def embedding_rows(spark: SparkSession, data_dir: str, dim: int = 64) -> DataFrame:
    """Embeddings widened to double, keeping vectors of length ``dim`` with finite values."""
    emb = read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    vec = as_double_array(F.col("embedding"))
    return emb.select("vec_id", vec.alias("features"), F.col("label").cast("double").alias("label")).where(
        F.col("features").isNotNull() & (F.size("features") == dim) & all_finite(F.col("features"))
    )


def embedding_label_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer label of each embedding on its 64 values, with an intercept."""
    rows = embedding_rows(spark, data_dir).where(F.col("label").isNotNull())
    coef = _single_model(ols_models(rows))
    return coef.select("term", "coefficient", "n", "sse", "r2")


# Check SQL (DuckDB): valid feature lines with the width of their data set.
INGEST_FEATURE_LINES_SQL = rf"""
WITH l AS (
    SELECT DISTINCT f.line_id, f.dataset_id, f.line, d.dim
    FROM feature_lines f JOIN datasets d USING (dataset_id)
    WHERE f.line IS NOT NULL AND regexp_matches(f.line, '{SQL_NON_BLANK}')
),
t AS (SELECT line_id, dataset_id, dim, regexp_extract_all(line, '{SQL_NON_BLANK}+') AS fields FROM l),
v AS (
    SELECT line_id, dataset_id, dim,
           list_transform(fields, lambda s: CASE WHEN regexp_full_match(s, '{SQL_DECIMAL}')
                                                 THEN TRY_CAST(s AS DOUBLE) END) AS vals
    FROM t WHERE len(fields) = dim + 1
)
SELECT line_id, dataset_id, vals[1:dim] AS features, vals[dim + 1] AS label
FROM v WHERE list_bool_and(list_transform(vals, lambda x: coalesce(isfinite(x), false)))
"""

# Check SQL (DuckDB): the label on each feature alone, per data set.
PER_FEATURE_SIMPLE_FITS_SQL = f"""
WITH v AS ({INGEST_FEATURE_LINES_SQL}),
long AS (
    SELECT dataset_id, label, unnest(features) AS x, generate_subscripts(features, 1) AS feature FROM v
),
m AS (
    SELECT dataset_id, feature, count(*) AS n, regr_sxx(label, x) AS sxx, regr_syy(label, x) AS syy,
           regr_sxy(label, x) AS sxy, avg(x) AS mx, avg(label) AS my
    FROM long GROUP BY dataset_id, feature
),
f AS (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope FROM m)
SELECT dataset_id, CAST(feature AS INTEGER) AS feature, n, slope, my - slope * mx AS intercept,
       CASE WHEN syy <> 0 THEN slope * slope * sxx / syy END AS r2
FROM f
"""
