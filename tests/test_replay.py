"""Stored rows replayed as a stream: micro-batches follow the ranges of arrival times, not the files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallfit.streaming.replay import land_in_arrival_order, run_until_done, stream_source


def test_each_range_is_one_micro_batch_whatever_its_number_of_files(spark, work_dir):
    rows = spark.range(0, 4000, 1, 8).select("id", (F.col("id") * 37 % 4000).alias("at"))
    land_in_arrival_order(rows, "at", f"{work_dir}/landing", 4)
    batches = []
    query = stream_source(spark, rows.schema, f"{work_dir}/landing").writeStream.foreachBatch(
        lambda batch, _: batches.append(batch.agg(F.min("at"), F.max("at"), F.count("*")).first()))
    run_until_done(query.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    assert len(batches) == 4 and sum(n for _, _, n in batches) == 4000
    assert all(before[1] < after[0] for before, after in zip(batches, batches[1:]))
