"""Vector links and connected components against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np

from tallfit.llm.components import connected_components
from tallfit.llm.near_vectors import near_vectors


def test_links_match_all_pairs(spark):
    r = np.random.default_rng(3)
    centers = r.normal(size=(40, 16))
    x = np.concatenate([centers[r.integers(0, 40, 700)] + 0.05 * r.normal(size=(700, 16)), np.repeat(centers[:1], 30, axis=0)])
    labels = [int(v) for v in r.integers(0, 2, len(x))]
    rows = [(i, v.tolist(), c) for i, (v, c) in enumerate(zip(x, labels, strict=True))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None), (904, [1.0, None], 1), (905, [], 1)]
    found = {v["vec_id"]: v for v in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), shard=100).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    got = np.array([found[i]["n_links"] for i in range(len(x))])
    assert (got <= near.sum(axis=1)).all() and got.sum() >= 0.98 * near.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i, *_ in odd)


def test_components_of_a_path_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(201, 200), (200, 201), (7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 109)} | {200: 200, 201: 200}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
