"""Jobs over saved linear models: the registry of current versions and scoring.

Saved models (``linear_models``) are a small catalog next to the record tables.
The registry merge is idempotent: a version table accumulates the distinct
``model_id`` seen per data set, and the registry is derived from it, so merging a
batch again, or batches in another order, gives the same registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.functions.vectors import dot
from tallfit.operators.joins import bounded_broadcast
from tallfit.operators.ols import ols_models, predict
from tallfit.plans.features import INGEST_FEATURE_LINES_SQL, ingest_feature_lines
from tallfit.plans.labeled import INGEST_LABELED_LINES_SQL, ingest_labeled_lines
from tallfit.session import new_output_dir
from tallfit.sources.models import current_versions, score
from tallfit.sources.outputs import read_existing, write_table
from tallfit.sources.tables import read_table

_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)


def merge_versions(spark: SparkSession, registry_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of saved versions into the registry kept under ``registry_dir``.

    New ``model_id`` values are appended to ``registry_dir/versions``; the registry
    (``registry_dir/current``) is rebuilt from all versions seen. Merging the same
    batch again appends nothing and rebuilds the same registry.
    """
    versions_path = f"{registry_dir}/versions"
    seen = read_existing(spark, versions_path, _VERSION_SCHEMA)
    if seen is None:
        seen = spark.createDataFrame([], _VERSION_SCHEMA)
    fresh = batch.select("dataset_id", "model_id", "saved_at").dropDuplicates(["model_id"])
    fresh.join(seen.select("model_id"), "model_id", "left_anti").select(
        "dataset_id", "model_id", "saved_at"
    ).write.mode("append").parquet(versions_path)
    everything = spark.read.schema(_VERSION_SCHEMA).parquet(versions_path)
    current = current_versions(everything)
    path = f"{registry_dir}/current"
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_model_registry(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge saved model versions into a registry of each data set's current model.

    Versions arrive in ``batches`` batches (by ``model_id`` hash, so not in time
    order); the last batch is merged twice to show that a replay changes nothing.
    The current model is the latest ``saved_at``, ties to the larger ``model_id``.
    """
    registry_dir = registry_dir or new_output_dir(spark, "model_registry")
    models = read_table(spark, data_dir, "linear_models", "model_id", "dataset_id", "saved_at")
    bucket = F.abs(F.xxhash64("model_id")) % batches
    result = None
    for b in [*range(batches), batches - 1]:
        result = merge_versions(spark, registry_dir, models.where(bucket == b))
    return result.select("dataset_id", "model_id", "saved_at", F.col("versions").cast("bigint"))


def model_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labeled and feature records: ``source, line_id, dataset_id, features, label``."""
    labeled = ingest_labeled_lines(spark, data_dir).select(
        F.lit("labeled").alias("source"), "line_id", "dataset_id", "features", "label"
    )
    featured = ingest_feature_lines(spark, data_dir).select(
        F.lit("features").alias("source"), "line_id", "dataset_id", "features", "label"
    )
    return labeled.unionByName(featured)


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every valid record with its data set's current saved model."""
    models = read_table(spark, data_dir, "linear_models")
    current = current_versions(models.select("dataset_id", "model_id", "saved_at")).select("model_id")
    chosen = models.join(bounded_broadcast(current), "model_id")
    scored = score(model_records(spark, data_dir), chosen)
    return scored.select("source", "line_id", "dataset_id", "model_id", "prediction", "label")


def saved_model_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of every saved model version on its data set's valid records."""
    models = bounded_broadcast(
        read_table(spark, data_dir, "linear_models", "model_id", "dataset_id", "intercept", "weights")
    )
    records = model_records(spark, data_dir)
    pred = F.col("intercept") + dot(F.col("weights"), F.col("features"))
    joined = records.join(models, "dataset_id").withColumn("_err", (pred - F.col("label")) ** 2)
    per_model = joined.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.count("_err") == F.count(F.lit(1)), F.avg("_err")).alias("mse"),
    )
    return models.select("model_id", "dataset_id").join(per_model, "model_id", "left").select(
        "model_id", "dataset_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mse"
    )


def promote_better_models(spark: SparkSession, data_dir: str, store_dir: str | None = None, folds: int = 5) -> DataFrame:
    """Refit every data set's model and save it where it beats the current one on held-out lines.

    Lines with ``line_id mod folds = 0`` are held out. ``store_dir/models`` holds the saved models and
    the promoted ones, and the latest of each data set in it is the current one. A promoted model is
    named by the lines it was fitted to: the same lines never replace it, new ones can. A model that
    can't be fitted, or doesn't fit the features, has no error.
    """
    store = f"{store_dir or new_output_dir(spark, 'model_store')}/models"
    saved = read_table(spark, data_dir, "linear_models")
    stored = read_existing(spark, store, saved.schema)
    new_ones = saved if stored is None else saved.join(stored.select("model_id"), "model_id", "left_anti").select(saved.columns)
    new_ones.write.mode("append").parquet(store)
    models = spark.read.schema(saved.schema).parquet(store)
    latest = current_versions(models.select("dataset_id", "model_id", "saved_at")).select("model_id")
    current = bounded_broadcast(models.join(latest, "model_id").select("dataset_id", F.col("model_id").alias("current_model_id"), "saved_at", "intercept", "weights"))
    records, by = model_records(spark, data_dir), ["source", "dataset_id"]
    held_out = F.col("line_id") % folds == 0
    training = records.where(~held_out)
    lines = training.groupBy(*by).agg(F.bit_xor(F.xxhash64("line_id", "features", "label")).alias("lines"), F.count("*").alias("n"))
    named = lines.select(*by, F.abs(F.xxhash64(*by, "lines", "n")).alias("new_model_id"))
    new = bounded_broadcast(ols_models(training, by).join(named, by).select(*by, "coefficients", "status", "new_model_id"))
    scored = predict(records.where(held_out), new, by).join(current, "dataset_id", "left")
    old = F.col("intercept") + dot(F.col("weights"), F.col("features"))
    tested = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"), F.first("current_model_id").alias("current_model_id"),
        F.avg((old - F.col("label")) ** 2).alias("mse_current"), F.avg((F.col("fitted") - F.col("label")) ** 2).alias("mse_new"),
    )
    better = F.col("mse_new").isNotNull() & (F.col("mse_current").isNull() | (F.col("mse_current") > F.col("mse_new")))
    other = ~F.col("current_model_id").eqNullSafe(F.col("new_model_id"))
    tested = tested.join(new.select(*by, "new_model_id"), by, "left").withColumn("promoted", better & other).drop("new_model_id")
    result = write_table(tested, new_output_dir(spark, "model_tests"))

    saved_at = F.greatest(F.current_timestamp(), F.col("saved_at") + F.expr("interval 1 second"))
    promoted = result.where("promoted").join(new, by).join(current.select("dataset_id", "saved_at"), "dataset_id", "left").select(
        F.col("new_model_id").alias("model_id"), "dataset_id", saved_at.alias("saved_at"), F.get("coefficients", F.lit(0)).alias("intercept"),
        F.slice("coefficients", 2, F.size("coefficients") - 1).alias("weights"), F.lit(0).alias("iterations"), F.lit(0.0).alias("step_size"),
    )
    promoted.select(models.columns).write.mode("append").parquet(store)
    return result


# Check SQL (DuckDB) for the registry: latest version per data set and version count.
UPSERT_MODEL_REGISTRY_SQL = """
WITH r AS (
    SELECT dataset_id, model_id, saved_at,
           row_number() OVER (PARTITION BY dataset_id ORDER BY saved_at DESC, model_id DESC) AS rk,
           count(DISTINCT model_id) OVER (PARTITION BY dataset_id) AS versions
    FROM linear_models
)
SELECT dataset_id, model_id, saved_at, versions FROM r WHERE rk = 1
"""

_RECORDS_SQL = f"""
    SELECT 'labeled' AS source, line_id, dataset_id, features, label FROM ({INGEST_LABELED_LINES_SQL})
    UNION ALL
    SELECT 'features' AS source, line_id, dataset_id, features, label FROM ({INGEST_FEATURE_LINES_SQL})
"""

# Check SQL (DuckDB): every valid record scored with its data set's current model.
SCORE_WITH_SAVED_MODELS_SQL = f"""
WITH r AS ({_RECORDS_SQL}),
m AS (
    SELECT * FROM linear_models
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY saved_at DESC, model_id DESC) = 1
)
SELECT r.source, r.line_id, r.dataset_id, m.model_id,
       CASE WHEN len(m.weights) = len(r.features)
            THEN m.intercept + list_sum(list_transform(list_zip(m.weights, r.features), lambda p: p[1] * p[2])) END
           AS prediction,
       r.label
FROM r JOIN m USING (dataset_id)
"""

# Check SQL (DuckDB): error of every saved version on its data set's valid records.
SAVED_MODEL_MSE_SQL = f"""
WITH r AS ({_RECORDS_SQL}),
e AS (
    SELECT m.model_id, m.dataset_id, r.line_id,
           CASE WHEN len(m.weights) = len(r.features)
                THEN (m.intercept + list_sum(list_transform(list_zip(m.weights, r.features), lambda p: p[1] * p[2]))
                      - r.label) ^ 2 END AS err
    FROM linear_models m LEFT JOIN r USING (dataset_id)
)
SELECT model_id, dataset_id, count(line_id) AS n,
       CASE WHEN count(line_id) > 0 AND count(err) = count(line_id) THEN avg(err) END AS mse
FROM e GROUP BY model_id, dataset_id
"""
