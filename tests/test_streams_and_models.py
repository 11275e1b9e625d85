"""Streaming jobs equal their batch counterparts; model registry and late-row report."""

from tallfit.plans import models
from tallfit.streaming import pairs as stream_pairs
from tallfit.streaming import points as stream_points
from tests.oracle import assert_same_rows, duckdb_rows


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(r[i] for i in key))


def test_late_row_report_matches_sql(spark, sf001):
    got = stream_pairs.stream_late_row_report(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, stream_pairs.STREAM_LATE_ROW_REPORT_SQL), ["dataset_id", "day"], rel=1e-9)


def test_stream_sink_holds_each_point_once(spark, sf0001):
    sink = stream_points.stream_points_dedupe_sink(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/points.parquet").dropDuplicates(["point_id"])
    assert sink.count() == raw.count() == sink.select("point_id").distinct().count()


def test_registry_matches_sql(spark, sf001):
    got = models.upsert_model_registry(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, models.UPSERT_MODEL_REGISTRY_SQL), ["dataset_id"])


def test_stream_labels_equal_batch_labels(spark, sf0001):
    from pyspark.sql import functions as F

    from tallfit.plans import clustering

    sets = clustering.CenterSets(spark, sf0001, 5)
    usable = list(sets.usable())
    batch = clustering.nearest_center_assignment(spark, sf0001).where(F.col("set_id").isin(usable))
    streamed = stream_points.stream_assign_points(spark, sf0001)
    assert_same_rows(streamed.collect(), [r.asDict() for r in batch.collect()], ["set_id", "point_id"], rel=0)


def test_days_are_utc_whatever_the_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = stream_pairs.stream_late_row_report(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, duckdb_rows(sf001, stream_pairs.STREAM_LATE_ROW_REPORT_SQL), ["dataset_id", "day"], rel=1e-9)
