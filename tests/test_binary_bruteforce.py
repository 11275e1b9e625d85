"""Binary-file jobs and small fits against plain Python and NumPy over whole tables."""

import math

import duckdb
import numpy as np
import pytest

from tallfit.plans import flowers, labeled


def _files(data_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT block_id, dataset_id, file, byte_offset, dim, big_endian, payload "
        f"FROM read_parquet('{data_dir}/point_blocks.parquet')"
    ).fetchall()
    by_file: dict = {}
    for _, ds, f, off, dim, big, payload in rows:
        by_file.setdefault(f, []).append((off, bytes(payload), ds, dim, big))
    out = {}
    for f, blocks in by_file.items():
        blocks.sort()
        pos, ok = 0, True
        for off, payload, *_ in blocks:
            ok &= off == pos
            pos = off + len(payload)
        ds, dim, big = blocks[0][2:]
        data = b"".join(p for _, p, *_ in blocks)
        if ok and len(data) % (8 * dim) == 0:
            out[f] = (ds, np.frombuffer(data, dtype=">f8" if big else "<f8").reshape(-1, dim))
    return out


def test_embedding_gd_fit_matches_numpy(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT embedding, label FROM read_parquet('{sf001}/embeddings.parquet') "
        "WHERE embedding IS NOT NULL AND len(embedding) = 64 AND label IS NOT NULL "
        "AND list_bool_and(list_transform(embedding, lambda v: isfinite(v)))"
    ).fetchall()
    x = np.array([[float(v) for v in e] for e, _ in rows])
    y = np.array([float(lab) for _, lab in rows])
    w = np.zeros(64)
    t = 0
    while t < 5:
        t += 1
        new = w - (1.0 / math.sqrt(t)) * ((x @ w - y) @ x) / len(y)
        change = np.linalg.norm(new - w)
        w = new
        if t >= 2 and change < 1e-3 * max(np.linalg.norm(w), 1.0):
            break
    got = sorted(labeled.embedding_gd_fit(spark, sf001).collect(), key=lambda r: r["term"])
    assert [r["weight"] for r in got] == pytest.approx(w, rel=1e-9, abs=1e-15)
    assert got[0]["iterations"] == t
    assert got[0]["mse"] == pytest.approx(float(((x @ w - y) ** 2).mean()), rel=1e-9)


def test_random_start_error_is_the_mean_error(spark, sf001):
    vecs = np.array([r["features"] for r in flowers.ingest_flower_lines(spark, sf001).collect()])
    m = vecs.mean(axis=0)
    d = np.sqrt(((vecs - m) ** 2).sum(axis=1))
    got = flowers.random_start_kmeans_error(spark, sf001, n_runs=5).first()
    assert got["n"] == len(vecs)
    assert got["sum_distance"] == pytest.approx(d.sum(), rel=1e-9)
    assert got["sum_squared_distance"] == pytest.approx((d**2).sum(), rel=1e-9)
