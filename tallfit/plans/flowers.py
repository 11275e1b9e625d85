"""Jobs over comma-separated flower measurement lines (four values and a kind name).

The lines are parsed once into ``(line_id, features, name)``. Clustering runs
through the shared k-means kernel with seeded random starts; classification by
nearest centroid is a Spark SQL expression over a broadcast centroid table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallfit.functions.numbers import SQL_BLANK, SQL_DECIMAL, SQL_NON_BLANK
from tallfit.functions.vectors import center_distances, nearest_index
from tallfit.operators.joins import bounded_broadcast
from tallfit.operators.kmeans import KEEP, KMeansRun, as_list, evaluate, fit_runs
from tallfit.plans.clustering import cached_points, seeded_starts
from tallfit.session import new_output_dir
from tallfit.sources.outputs import write_with_quarantine
from tallfit.sources.tables import read_table
from tallfit.sources.text_lines import distinct_lines, parse_flower_lines

FLOWER_COLUMNS = ["line_id", "features", "name"]
FLOWER_QUARANTINE = ["line_id", "dataset_id", "text", "reason"]

# Restart settings of the flower clustering jobs.
RESTART_TOL = 1e-4
MAX_ITER = 100


def ingest_flower_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four-value vectors and optional kind names; unparseable lines are quarantined."""
    out_dir = out_dir or new_output_dir(spark, "flower_records")
    lines = distinct_lines(read_table(spark, data_dir, "flower_lines", "line_id", "dataset_id", "line"))
    return write_with_quarantine(parse_flower_lines(lines), out_dir, FLOWER_COLUMNS, FLOWER_QUARANTINE)


def _restart_runs(spark: SparkSession, vectors: DataFrame, ks, n_runs: int) -> list[KMeansRun]:
    run_table = spark.createDataFrame(
        [(0, k, r) for k in ks for r in range(n_runs)], "grp int, k int, r int"
    )
    keyed = vectors.select(F.lit(0).alias("grp"), "line_id", "features")
    starts = seeded_starts(keyed, "grp", "line_id", run_table, "k", ["k", "r"]).collect()
    grouped: dict = {}
    for s in starts:
        grouped.setdefault((s["k"], s["r"]), {})[s["cluster"]] = np.asarray(s["features"])
    runs = []
    for i, ((k, r), cs) in enumerate(sorted(grouped.items())):
        runs.append(KMeansRun(run=i, group=0, centers=[cs[c] for c in sorted(cs)], seed=r, source=k))
    return runs


def best_restarts(spark: SparkSession, vectors: DataFrame, ks, n_runs: int = 10) -> dict:
    """For each k: the run with the lowest squared error among ``n_runs`` seeded starts.

    Run (k, r) starts from the k vectors with the smallest ``u(k, r, line_id)``; empty
    clusters keep their center and a run stops when no center moves more than 1e-4.
    Every (k, r) run advances in the same Spark jobs.
    """
    with cached_points(vectors.select("line_id", "features")) as cached:
        runs = _restart_runs(spark, cached, ks, n_runs)
        view = cached.select(F.lit(0).alias("group"), "features")
        fit_runs(view, runs, {0: 4}, RESTART_TOL, MAX_ITER, KEEP)
        evaluate(view, runs, {0: 4})
    best: dict = {}
    for r in runs:
        cur = best.get(r.source)
        if cur is None or (r.sse, r.seed) < (cur.sse, cur.seed):
            best[r.source] = r
    return best


def kmeans_error_by_k(spark: SparkSession, data_dir: str, ks=range(1, 7), n_runs: int = 10) -> DataFrame:
    """Best-of-restarts error of the flower vectors for each cluster count k."""
    vectors = ingest_flower_lines(spark, data_dir)
    best = best_restarts(spark, vectors, list(ks), n_runs)
    rows = [(int(k), int(r.seed), int(r.t), float(r.sum_distance), float(r.sse)) for k, r in sorted(best.items())]
    return spark.createDataFrame(
        rows, "k int, best_run int, iterations int, sum_distance double, sum_squared_distance double"
    )


def random_start_kmeans_error(
    spark: SparkSession, data_dir: str, n_runs: int = 100, out_dir: str | None = None
) -> DataFrame:
    """One cluster from ``n_runs`` random starts: count, total distance and squared distance.

    Writes a preview of the first ten parsed lines (by ``line_id``) next to the
    records. With one cluster the center is the mean of all vectors whatever the
    start, so every run ends at the same error; ``sum_distance`` is the unsquared
    total and ``sum_squared_distance`` the squared one.
    """
    out_dir = out_dir or new_output_dir(spark, "random_start_kmeans")
    vectors = ingest_flower_lines(spark, data_dir, f"{out_dir}/records")
    preview = vectors.orderBy("line_id").limit(10)
    preview.write.mode("overwrite").parquet(f"{out_dir}/preview")
    projected = vectors.select("line_id", F.slice("features", 1, 4).alias("features"))
    best = best_restarts(spark, projected, [1], n_runs)[1]
    n = int(sum(best.counts))
    return spark.createDataFrame(
        [(n, float(best.sum_distance), float(best.sse))],
        "n bigint, sum_distance double, sum_squared_distance double",
    )


def labeled_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flower lines with a name, labeled by the lower-cased name."""
    vectors = ingest_flower_lines(spark, data_dir)
    return vectors.where(F.col("name").isNotNull()).withColumn("label", F.lower("name"))


def flower_kmeans_purity(spark: SparkSession, data_dir: str, k: int = 3, n_runs: int = 10) -> DataFrame:
    """Sizes, majority kind and its count of the k = 3 best-of-restarts clusters."""
    vectors = ingest_flower_lines(spark, data_dir)
    run = best_restarts(spark, vectors, [k], n_runs)[k]
    centers = spark.createDataFrame(
        [(0, [as_list(c) for c in run.centers])], "grp int, centers array<array<double>>"
    )
    named = vectors.where(F.col("name").isNotNull()).withColumn("label", F.lower("name"))
    labeled = named.crossJoin(F.broadcast(centers)).withColumn(
        "cluster", nearest_index(center_distances(F.col("features"), F.col("centers")))
    )
    counts = labeled.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("c"))
    per = counts.groupBy("cluster").agg(F.sum("c").alias("n"))
    # Majority: highest count, ties to the smaller label in code-point order.
    order = Window.partitionBy("cluster").orderBy(F.col("c").desc(), F.col("label"))
    top = counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return per.select("cluster", F.col("n").cast("bigint")).join(
        top.select("cluster", F.col("label").alias("majority_label"), F.col("c").cast("bigint").alias("n_majority")),
        "cluster",
    )


def species_centroid_classifier(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Nearest-centroid kind prediction for lines with ``line_id mod 5 = 0``.

    Centroids are the mean training vector of each lower-cased name; a test line
    takes the label of the nearest centroid, ties to the smaller label.
    """
    rows = labeled_flowers(spark, data_dir)
    test = F.col("line_id") % holdout_mod == 0
    train = rows.where(~test)
    centroids = train.groupBy("label").agg(
        F.array(*[F.avg(F.col("features")[i]) for i in range(4)]).alias("centroid")
    )
    table = bounded_broadcast(
        centroids.agg(F.array_sort(F.collect_list(F.struct("label", "centroid"))).alias("cs"))
    )
    scored = rows.where(test).crossJoin(table)
    ds = center_distances(F.col("features"), F.transform("cs", lambda c: c["centroid"]))
    pick = nearest_index(ds)
    predicted = F.get(F.col("cs"), pick)["label"]
    return scored.select(
        "line_id", "label", predicted.alias("predicted"), (predicted == F.col("label")).alias("correct")
    )


# Check SQL (DuckDB): valid flower lines with their optional name.
INGEST_FLOWER_LINES_SQL = rf"""
WITH l AS (
    SELECT DISTINCT line_id, line FROM flower_lines
    WHERE line IS NOT NULL AND regexp_matches(line, '{SQL_NON_BLANK}')
),
p AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM l),
q AS (
    SELECT line_id,
           list_transform(f[1:4], lambda s: regexp_replace(s, '^{SQL_BLANK}+|{SQL_BLANK}+$', '', 'g')) AS head,
           CASE WHEN len(f) >= 5 THEN regexp_replace(f[5], '^{SQL_BLANK}+|{SQL_BLANK}+$', '', 'g') END AS name
    FROM p WHERE len(f) >= 4
)
SELECT line_id, list_transform(head, lambda s: TRY_CAST(s AS DOUBLE)) AS features, nullif(name, '') AS name
FROM q
WHERE list_bool_and(list_transform(head, lambda s: regexp_full_match(s, '{SQL_DECIMAL}')
                                                 AND coalesce(isfinite(TRY_CAST(s AS DOUBLE)), false)))
"""

# Check SQL (DuckDB): nearest training centroid of each held-out named line.
SPECIES_CENTROID_CLASSIFIER_SQL = f"""
WITH v AS (SELECT line_id, features, lower(name) AS label FROM ({INGEST_FLOWER_LINES_SQL}) WHERE name IS NOT NULL),
c AS (
    SELECT label, [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS centroid
    FROM v WHERE line_id % 5 <> 0 GROUP BY label
),
d AS (
    SELECT v.line_id, v.label, c.label AS predicted,
           row_number() OVER (PARTITION BY v.line_id
                              ORDER BY list_distance(v.features, c.centroid), c.label COLLATE C) AS rk
    FROM v CROSS JOIN c WHERE v.line_id % 5 = 0
)
SELECT line_id, label, predicted, predicted = label AS correct FROM d WHERE rk = 1
"""
