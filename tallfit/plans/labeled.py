"""Jobs over labeled-point files (``label,f1 f2 ... fp``) and embeddings.

Labeled lines are parsed once into a clean record table (with a quarantine). The
gradient-descent jobs train no-intercept linear models by full-batch descent
(``tallfit.operators.gradient``), save them as a model table, reload the saved table
and score the records with it, so what is reported is what was stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.functions.numbers import SQL_BLANK, SQL_DECIMAL, SQL_NON_BLANK
from tallfit.operators.gradient import GdModel, finite, initial_models, run_descent, trace_rows
from tallfit.operators.joins import bounded_broadcast
from tallfit.operators.ols import OK, ols_models, predict
from tallfit.operators.progress import IterationLog
from tallfit.plans.features import embedding_rows
from tallfit.session import new_output_dir
from tallfit.sources.models import load_models, save_models, score
from tallfit.sources.outputs import read_existing, write_table, write_with_quarantine
from tallfit.sources.tables import dataset_dims, read_table
from tallfit.sources.text_lines import distinct_lines, parse_labeled_lines

LABELED_COLUMNS = ["line_id", "dataset_id", "label", "features"]
LABELED_QUARANTINE = ["line_id", "dataset_id", "text", "reason"]

# Training settings of the labeled-line descent job.
DEFAULT_STEP = 1e-8
DEFAULT_ITERATIONS = 100
DEFAULT_TOL = 1e-3

# Step sizes compared by the step-size search.
STEP_GRID = (0.00000001, 0.0001, 0.01, 0.1, 1.0)

_WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("step_size", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("trace_mse", T.DoubleType()),
    ]
)


def labeled_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed labeled lines (valid or not) with the width of their data set."""
    lines = distinct_lines(read_table(spark, data_dir, "labeled_lines", "line_id", "dataset_id", "line"))
    return parse_labeled_lines(lines.join(dataset_dims(spark, data_dir), "dataset_id"))


def ingest_labeled_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed labeled points per data set, every feature kept; bad lines quarantined."""
    out_dir = out_dir or new_output_dir(spark, "labeled_records")
    records = labeled_line_records(spark, data_dir)
    return write_with_quarantine(records, out_dir, LABELED_COLUMNS, LABELED_QUARANTINE)


def _widths(spark: SparkSession, data_dir: str, kind: str = "labeled") -> list[tuple[int, int]]:
    dims = read_table(spark, data_dir, "datasets", "dataset_id", "dim", "kind")
    return [(r["dataset_id"], r["dim"]) for r in dims.where(F.col("kind") == kind).collect()]


def _as_rows(records: DataFrame, group: str = "dataset_id") -> DataFrame:
    return records.select(F.col(group).alias("group"), "features", "label")


def _weights_frame(spark: SparkSession, models: list[GdModel]) -> DataFrame:
    rows = [
        (int(m.group), float(m.step), int(m.t), [float(w) for w in m.weights], finite(m.trace[-1][4]))
        for m in models
        if m.t > 0
    ]
    return spark.createDataFrame(rows, _WEIGHT_SCHEMA)


def descend_per_dataset(
    spark: SparkSession,
    records: DataFrame,
    widths: list[tuple[int, int]],
    step: float = DEFAULT_STEP,
    max_iter: int = DEFAULT_ITERATIONS,
    tol: float = DEFAULT_TOL,
    log: IterationLog | None = None,
) -> list[GdModel]:
    """Train one model per data set; with ``log``, record and resume progress."""
    models = initial_models(widths, step)
    progress = None
    if log is not None:
        resumed = log.latest()
        if resumed is not None:
            _, state = resumed
            saved = {r["dataset_id"]: r for r in state.collect()}
            for m in models:
                r = saved.get(m.group)
                if r is not None:
                    m.t, m.done = r["t"], r["done"]
                    m.weights = np.asarray(r["weights"], dtype=np.float64)
                    m.trace = [tuple(e) for e in r["trace"]]
        progress = _progress_writer(spark, log)
    return run_descent(_as_rows(records), models, max_iter, tol, progress)


_STATE_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("done", T.BooleanType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField(
            "trace",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("t", T.IntegerType()),
                        T.StructField("step", T.DoubleType()),
                        T.StructField("weight_norm", T.DoubleType()),
                        T.StructField("change", T.DoubleType()),
                        T.StructField("mse", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


def _progress_writer(spark: SparkSession, log: IterationLog):
    def record(by_id: dict[int, GdModel]) -> None:
        rows = [
            (int(m.group), int(m.t), bool(m.done), [float(w) for w in m.weights],
             [tuple(e) for e in m.trace])
            for m in by_id.values()
        ]
        step = max(m.t for m in by_id.values())
        log.record(step, spark.createDataFrame(rows, _STATE_SCHEMA))

    return record


def _save_score_report(spark: SparkSession, records: DataFrame, models: list[GdModel], out_dir: str) -> DataFrame:
    """Save the trained models, reload them, score the records and report per term."""
    trained = _weights_frame(spark, models)
    table = trained.select(
        F.col("dataset_id").alias("model_id"), "dataset_id", F.lit(0.0).alias("intercept"),
        "weights", "iterations", "step_size",
    )
    save_models(table, f"{out_dir}/models")
    saved = load_models(spark, f"{out_dir}/models")
    scored = score(records, saved)
    mse = scored.groupBy("dataset_id").agg(F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse"))
    terms = saved.select(
        "dataset_id", "iterations", F.posexplode("weights").alias("term", "weight")
    ).withColumn("term", (F.col("term") + 1).cast("int"))
    return terms.join(mse, "dataset_id").select("dataset_id", "term", "weight", "iterations", "mse")


def gradient_descent_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """No-intercept model per labeled data set by full-batch descent (step 1e-8/sqrt(t)).

    Saves the models (weights, intercept 0) under ``out_dir/models``, reloads them and
    reports each weight with the iteration count and the training error of the
    reloaded model.
    """
    out_dir = out_dir or new_output_dir(spark, "gradient_descent_regression")
    records = ingest_labeled_lines(spark, data_dir, f"{out_dir}/records")
    models = descend_per_dataset(spark, records, _widths(spark, data_dir))
    return _save_score_report(spark, records, models, out_dir)


def gradient_descent_restart_after_stop(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """``gradient_descent_regression`` that records its state after every iteration.

    Run it again with the same ``work_dir`` after a stop and it resumes from the last
    completed iteration of every data set (the step of iteration t stays 1e-8/sqrt(t)).
    The final model is saved once, when every data set has stopped; started after that, the
    job returns the stored report.
    """
    work_dir = work_dir or new_output_dir(spark, "gradient_descent_restartable")
    report = f"{work_dir}/report"
    if read_existing(spark, f"{report}-complete") is not None:
        return spark.read.parquet(report)
    records = ingest_labeled_lines(spark, data_dir, f"{work_dir}/records")
    log = IterationLog(spark, f"{work_dir}/progress")
    models = descend_per_dataset(spark, records, _widths(spark, data_dir), log=log)
    out = write_table(_save_score_report(spark, records, models, work_dir), report)
    spark.range(1).write.mode("overwrite").parquet(f"{report}-complete")
    return out


def gd_iteration_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labeled data set and t = 0 ... final: step, |w(t)|, |w(t) - w(t-1)|, mse of w(t)."""
    records = ingest_labeled_lines(spark, data_dir)
    models = [m for m in descend_per_dataset(spark, records, _widths(spark, data_dir)) if m.t > 0]
    schema = _STATE_SCHEMA["trace"].dataType.elementType
    rows = [(int(k), *e) for k, *e in trace_rows(models)]
    schema = T.StructType([T.StructField("dataset_id", T.LongType()), *schema.fields])
    return spark.createDataFrame(rows, schema)


def embedding_gd_fit(spark: SparkSession, data_dir: str, step: float = 1.0, max_iter: int = 5) -> DataFrame:
    """No-intercept model of label on the 64 embedding values: five steps of size 1/sqrt(t)."""
    rows = embedding_rows(spark, data_dir).where(F.col("label").isNotNull())
    model = initial_models([(0, 64)], step)
    (m,) = run_descent(rows.select(F.lit(0).alias("group"), "features", "label"), model, max_iter)
    out = [(j + 1, float(w), int(m.t), finite(m.trace[-1][4])) for j, w in enumerate(m.weights)]
    schema = "term int, weight double, iterations int, mse double"
    return spark.createDataFrame(out, schema)


def ols_vs_gd_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error of least squares (with intercept) next to that of descent, per data set."""
    records = ingest_labeled_lines(spark, data_dir)
    ols = ols_models(records, ["dataset_id"]).select(
        "dataset_id", "n", F.when(F.col("status") == OK, F.col("sse") / F.col("n")).alias("mse_ols")
    )
    models = descend_per_dataset(spark, records, _widths(spark, data_dir))
    gd = _weights_frame(spark, models).select("dataset_id", F.col("trace_mse").alias("mse_gd"))
    return ols.join(gd, "dataset_id", "left").select("dataset_id", "n", "mse_ols", "mse_gd")


def _split(records: DataFrame, holdout_mod: int = 5) -> tuple[DataFrame, DataFrame]:
    test = F.col("line_id") % holdout_mod == 0
    return records.where(~test), records.where(test)


def labeled_holdout_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares fit on lines with ``line_id mod 5 != 0``; error on the others."""
    records = ingest_labeled_lines(spark, data_dir)
    train, test = _split(records)
    models = bounded_broadcast(ols_models(train, ["dataset_id"]))
    scored = predict(test, models, ["dataset_id"])
    err = scored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("fitted") - F.col("label")) ** 2).alias("mse_test"),
    )
    return err.join(models.select("dataset_id", F.col("n").alias("n_train")), "dataset_id", "left").select(
        "dataset_id",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint"),
        "mse_test",
    )


def gd_step_size_search(spark: SparkSession, data_dir: str, steps=STEP_GRID) -> DataFrame:
    """Held-out error of descent for each step size in ``steps``; the best is ``chosen``.

    All (data set, step) models train in the same passes over the training lines.
    """
    records = ingest_labeled_lines(spark, data_dir)
    train, test = _split(records)
    widths = _widths(spark, data_dir)
    models = []
    for s in steps:
        for m in initial_models(widths, s):
            m.key = (m.group, s)
            models.append(m)
    run_descent(_as_rows(train), models, DEFAULT_ITERATIONS, DEFAULT_TOL)
    trained = bounded_broadcast(_weights_frame(spark, models))
    scored = test.join(trained, "dataset_id").withColumn(
        "prediction", F.aggregate(F.zip_with("weights", "features", lambda w, x: w * x), F.lit(0.0), lambda a, v: a + v)
    )
    err = scored.groupBy("dataset_id", "step_size").agg(
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse")
    )
    finite_mse = F.when(F.col("mse").between(-1.7976931348623157e308, 1.7976931348623157e308), F.col("mse"))
    out = trained.join(err, ["dataset_id", "step_size"], "left").select(
        "dataset_id", "step_size", "iterations", finite_mse.alias("mse_test")
    )
    rank = F.row_number().over(
        Window.partitionBy("dataset_id").orderBy(F.col("mse_test").asc_nulls_last(), "step_size")
    )
    return out.withColumn("chosen", (rank == 1) & F.col("mse_test").isNotNull())


# Check SQL (DuckDB): valid labeled lines, every feature kept.
INGEST_LABELED_LINES_SQL = rf"""
WITH l AS (
    SELECT DISTINCT f.line_id, f.dataset_id, f.line, d.dim
    FROM labeled_lines f JOIN datasets d USING (dataset_id)
    WHERE f.line IS NOT NULL AND regexp_matches(f.line, '{SQL_NON_BLANK}')
),
p AS (
    SELECT line_id, dataset_id, dim,
           string_split(regexp_replace(line, '^{SQL_BLANK}+|{SQL_BLANK}+$', '', 'g'), ',') AS parts
    FROM l
),
q AS (
    SELECT line_id, dataset_id, dim,
           regexp_replace(parts[1], '^{SQL_BLANK}+|{SQL_BLANK}+$', '', 'g') AS head,
           string_split_regex(regexp_replace(parts[2], '^ +| +$', '', 'g'), ' +') AS toks
    FROM p WHERE len(parts) = 2
)
SELECT line_id, dataset_id, TRY_CAST(head AS DOUBLE) AS label,
       list_transform(toks, lambda s: TRY_CAST(s AS DOUBLE)) AS features
FROM q
WHERE regexp_full_match(head, '{SQL_DECIMAL}') AND coalesce(isfinite(TRY_CAST(head AS DOUBLE)), false)
  AND len(toks) = dim
  AND list_bool_and(list_transform(toks, lambda s: regexp_full_match(s, '{SQL_DECIMAL}')
                                                 AND coalesce(isfinite(TRY_CAST(s AS DOUBLE)), false)))
"""
