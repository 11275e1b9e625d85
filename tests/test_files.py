"""Raw text and binary point files, the seeded generator and first-k seeding."""

import os
import struct

import pytest
from pyspark.sql import functions as F
from tallfit.sources.files import (
    TornFile,
    first_k,
    generate_points,
    pair_by_row,
    read_binary_file_points,
    read_csv_points,
    read_numbered_lines,
)


def test_binary_file_both_orders_and_torn(spark, work_dir):
    vals = [0.5, -0.0, 3.25, 1e-10]
    for big in (True, False):
        path = f"{work_dir}/p{int(big)}.bin"
        with open(path, "wb") as f:
            f.write(struct.pack((">" if big else "<") + "dddd", *vals))
        rows = read_binary_file_points(spark, path, 2, big).orderBy("point_index").collect()
        assert [r["features"] for r in rows] == [[0.5, -0.0], [3.25, 1e-10]]
    torn = f"{work_dir}/torn.bin"
    with open(torn, "wb") as f:
        f.write(bytes(20))
    with pytest.raises(TornFile):
        read_binary_file_points(spark, torn, 2)


def test_any_rows_of_a_large_file_are_read_by_many_tasks(spark, work_dir):
    import numpy as np

    values = np.random.default_rng(3).random((20_011, 7))
    values.astype(">f8").tofile(f"{work_dir}/points.bin")
    path = f"{work_dir}/points.bin"
    for first, count in ((0, None), (0, 5), (9_000, 4_321), (20_000, 100), (30_000, 5), (7, 0)):
        found = read_binary_file_points(spark, path, 7, first=first, count=count, range_bytes=100_000)
        rows = found.orderBy("point_index").collect()
        want = values[first : None if count is None else first + count]
        assert [r["point_index"] for r in rows] == list(range(first, first + len(want)))
        assert np.array_equal(np.array([r["features"] for r in rows]).reshape(-1, 7), want)
    whole = read_binary_file_points(spark, path, 7, range_bytes=100_000)
    tasks = whole.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 6 and max(r["count"] for r in tasks) < 8_000


def test_no_single_task_holds_a_sparse_file_of_two_gigabytes(spark, work_dir):
    # The file has a hole: only its last point takes up room on the disk.
    size = (2 << 30) + 64
    with open(f"{work_dir}/sparse.bin", "wb") as f:
        f.seek(size - 16)
        f.write(struct.pack("<dd", 1.5, 2.5))
    last = read_binary_file_points(spark, f"{work_dir}/sparse.bin", 2, big_endian=False, first=size // 16 - 2).orderBy("point_index").collect()
    assert [r["features"] for r in last] == [[0.0, 0.0], [1.5, 2.5]]


def test_generator_ignores_partitioning_and_first_k(spark):
    a = generate_points(spark, 50, 3, seed=42, partitions=1).collect()
    b = generate_points(spark, 50, 3, seed=42, partitions=6).collect()
    assert sorted(a) == sorted(b)
    assert all(0.0 <= v < 1.0 for r in a for v in r["features"])
    centers = first_k(generate_points(spark, 2, 3, seed=1), 5).collect()
    assert [r["cluster"] for r in centers] == [0, 1]


def test_csv_points_fail_fast_or_drop(spark, work_dir):
    # Made-up measurement lines.
    good = f"{work_dir}/good.csv"
    with open(good, "w") as f:
        f.write("5.0,3.0,1.5,0.5,a\n4.0,2.0,1.0,0.2,b\n")
    rows = read_csv_points(spark, good, 4).collect()
    assert [r["features"] for r in rows] == [[5.0, 3.0, 1.5, 0.5], [4.0, 2.0, 1.0, 0.2]]
    bad = f"{work_dir}/bad.csv"
    with open(bad, "w") as f:
        f.write("5.0,3.0,1.5,0.5,a\n5.0,?,1.5,0.5,b\n")
    with pytest.raises(Exception):
        read_csv_points(spark, bad, 4).collect()
    assert len(read_csv_points(spark, bad, 4, on_invalid="drop").collect()) == 1


def test_lines_of_many_files_and_splits_are_counted_through(spark, work_dir):
    lines = [f"{i} {'x' * (i % 50)}" for i in range(5_000)]
    for group, cuts in (("a", (0, 1_200, 1_200, 5_000)), ("b", (0, 10))):
        os.makedirs(f"{work_dir}/t/g={group}")
        for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
            with open(f"{work_dir}/t/g={group}/part-{k}.txt", "w") as f:
                f.write("".join(line + "\n" for line in lines[low:high]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = read_numbered_lines(spark, f"{work_dir}/t", "g").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for group, n in (("a", 5_000), ("b", 10)):
        own = sorted((r["row_index"], r["line"]) for r in rows if r["g"] == group)
        assert own == list(enumerate(lines[:n]))


def test_groups_of_unequal_length_do_not_pair(spark):
    left = spark.createDataFrame([(1, 0, "a"), (1, 1, "b"), (2, 0, "c"), (3, 0, "d")], "g int, row_index long, line string")
    right = spark.createDataFrame([(1, 1, "B"), (1, 0, "A"), (2, 0, "C"), (2, 1, "D")], "g int, row_index long, line string")
    pairs, rejected = pair_by_row(left, right, "g")
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 0, "a", "A"), (1, 1, "b", "B")]
    assert sorted(tuple(r) for r in rejected.collect()) == [(2, 1, 2), (3, 1, 0)]
