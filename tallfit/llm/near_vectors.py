"""Near copies among vectors, found with navigable small-world graphs.

Vectors with the same label are dealt into shards of bounded size. Each shard gets a hierarchy of
neighbour graphs, which is searched greedily from the sparsest layer down and with a beam in the
full one. Every shard answers the vectors of every other shard of its label. An audit compares a
sample of answers with exact ones, and the beam is widened until it passes; the widest beam is the
whole shard, which is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallfit.llm.components import Groups, connected_components
from tallfit.session import new_output_dir

SHARD = 4096
NEIGHBOURS = 16
LAYER_RATIO = 16
WIDTHS = (32, 96)
AUDITED = 128
RECALL = 0.995


def beam_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``width`` nodes most similar to each query that a beam reaches from its ``start`` nodes, and their similarities.

    Unfilled places hold node -1 with similarity minus infinity.
    """
    n = len(queries)
    seen = np.zeros((n, len(links)), bool)
    seen[np.arange(n)[:, None], start] = True
    nodes = np.full((n, width), -1)
    values = np.full((n, width), -np.inf, np.float32)
    size = min(start.shape[1], width)
    nodes[:, :size] = start[:, :size]
    values[:, :size] = np.einsum("qsd,qd->qs", x[start[:, :size]], queries)
    expanded = nodes < 0
    active = np.arange(n)
    while len(active):
        waiting = np.where(expanded[active], -np.inf, values[active])
        pick = waiting.argmax(axis=1)
        going = waiting[np.arange(len(active)), pick] > -np.inf
        active, pick = active[going], pick[going]
        if not len(active):
            break
        expanded[active, pick] = True
        near = links[nodes[active, pick]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(near >= 0, near, nodes[active, pick][:, None])] = True
        found = np.where(fresh, np.einsum("qsd,qd->qs", x[near], queries[active]), -np.inf)
        all_values = np.concatenate((values[active], found), axis=1)
        best = np.argpartition(-all_values, width - 1, axis=1)[:, :width]
        values[active] = np.take_along_axis(all_values, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate((nodes[active], near), axis=1), best, 1)
        expanded[active] = np.take_along_axis(np.concatenate((expanded[active], ~fresh), axis=1), best, 1)
    return np.where(values > -np.inf, nodes, -1), values


def _spread(x: np.ndarray, own: np.ndarray, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Up to ``NEIGHBOURS`` links of each of ``own``: near ones, but none nearer to a chosen link than to the node itself."""
    order = np.argsort(-values, axis=1, kind="stable")
    nodes, values = np.take_along_axis(nodes, order, 1), np.take_along_axis(values, order, 1)
    open_ = (nodes >= 0) & (nodes != own[:, None])
    out, filled = np.full((len(own), NEIGHBOURS), -1), np.zeros(len(own), int)
    between = np.einsum("qsd,qtd->qst", x[nodes], x[nodes])
    for k in range(nodes.shape[1]):
        take = np.flatnonzero(open_[:, k] & (filled < NEIGHBOURS))
        out[take, filled[take]] = nodes[take, k]
        filled[take] += 1
        open_[take] &= between[take, k] <= values[take]
    return out


def build_layers(x: np.ndarray) -> list[np.ndarray]:
    """Links of each layer, the full one first. A layer holds the first nodes of the one below it."""
    sizes = [len(x)]
    while sizes[-1] > 4 * LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, NEIGHBOURS), -1)
        done = min(size, 4 * LAYER_RATIO)
        own = np.arange(done)
        links[:done] = _spread(x, own, np.broadcast_to(own, (done, done)), x[:done] @ x[:done].T)
        while done < size:
            new = np.arange(done, min(2 * done, size, done + 1024))
            nodes, values = beam_search(x, links[:done], x[new], _descend(x, layers, x[new], done), WIDTHS[0])
            links[new] = _spread(x, new, nodes, values)
            # Link back, and thin out the links of nodes that got new ones.
            ends = links[new]
            to, source = ends[ends >= 0], np.repeat(new, (ends >= 0).sum(axis=1))
            order = np.argsort(to, kind="stable")
            to, source = to[order], source[order]
            touched, first, count = np.unique(to, return_index=True, return_counts=True)
            place = np.arange(len(to)) - np.repeat(first, count)
            more = np.full((len(touched), min(count.max(), 2 * NEIGHBOURS)), -1)
            fits = place < more.shape[1]
            more[np.repeat(np.arange(len(touched)), count)[fits], place[fits]] = source[fits]
            both = np.concatenate((links[touched], more), axis=1)
            similar = np.where(both >= 0, np.einsum("qsd,qd->qs", x[both], x[touched]), -np.inf)
            links[touched] = _spread(x, touched, both, similar)
            done = new[-1] + 1
        layers.insert(0, links)
    return layers


def _descend(x: np.ndarray, upper: list[np.ndarray], queries: np.ndarray, limit: int) -> np.ndarray:
    """Nodes below ``limit`` from which to search the next layer, found in the layers above it."""
    top = min(len(upper[-1]) if upper else 4 * LAYER_RATIO, limit)
    start = (queries @ x[:top].T).argmax(axis=1)[:, None]
    for links in reversed(upper[:-1]):
        start = beam_search(x, links, queries, start, 4)[0][:, :1]
    return np.where(start < limit, start, 0)


def links_between(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, threshold: float) -> np.ndarray:
    """Which nodes (columns) have a cosine of ``threshold`` or more with which queries (rows)."""
    near, unit = x.astype(np.float32), queries.astype(np.float32)
    out = np.zeros((len(queries), len(x)), bool)
    sample = np.random.default_rng(len(queries)).permutation(len(queries))[:AUDITED]
    exact = queries[sample] @ x.T >= threshold
    left = np.arange(len(queries))
    for width in WIDTHS:
        if width >= len(x):
            break
        start = _descend(near, layers[1:], unit[left], len(x))
        for i in range(0, len(left), 1024):
            rows = left[i : i + 1024]
            nodes, values = beam_search(near, layers[0], unit[rows], start[i : i + 1024], width)
            r, c = np.nonzero(values >= threshold - 1e-4)
            good = np.einsum("nd,nd->n", queries[rows[r]], x[nodes[r, c]]) >= threshold
            out[rows[r[good]], nodes[r, c][good]] = True
        # A beam that is full of links may have missed some.
        full = out[left].sum(axis=1) >= width // 2
        if (out[sample] & exact).sum() >= RECALL * exact.sum():
            left = left[full]
        if not len(left):
            return out
    for i in range(0, len(left), 256):
        out[left[i : i + 256]] = queries[left[i : i + 256]] @ x.T >= threshold
    return out


def _build(table: pa.Table) -> pa.Table:
    """One row per shard: ids, numbers of copies, unit vectors and layers."""
    key = {c: table.column(c)[:1] for c in ("label", "dim", "n_shards", "shard")}
    x = np.array(table.column("vector").combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    x /= np.sqrt(np.square(x).sum(axis=1, keepdims=True))
    order = np.random.default_rng(0).permutation(len(x))
    layers = build_layers(x[order].astype(np.float32))
    packed = {
        "ids": table.column("rep").to_numpy()[order].tobytes(), "copies": table.column("copies").to_numpy()[order].tobytes(),
        "vectors": x[order].tobytes(), "layers": np.concatenate(layers).astype(np.int32).tobytes(),
        "sizes": np.array([len(a) for a in layers]).tobytes(),
    }
    return pa.table(key | {k: pa.array([v], pa.binary()) for k, v in packed.items()})


def _link(threshold: float):
    """Links between two shards, or within one: for each linked vector how many, and one vector of its group."""

    def kernel(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["shard"])
        a, b = rows[0], rows[-1]
        ids, copies, x = [], [], []
        for r in (a, b):
            ids.append(np.frombuffer(r["ids"], np.int64))
            copies.append(np.frombuffer(r["copies"], np.int64))
            x.append(np.frombuffer(r["vectors"], np.float64).reshape(len(ids[-1]), -1))
        layers = np.split(np.frombuffer(a["layers"], np.int32).reshape(-1, NEIGHBOURS), np.cumsum(np.frombuffer(a["sizes"], np.int64))[:-1])
        hits = links_between(x[0], layers, x[1], threshold)
        within = len(rows) == 1
        if within:
            hits |= hits.T
            np.fill_diagonal(hits, False)
        n = len(ids[0])
        groups = Groups(n if within else n + len(ids[1]))
        counts = np.zeros(len(groups.root), np.int64)
        for q in np.flatnonzero(hits.any(axis=1)):
            found = np.flatnonzero(hits[q])
            me = q if within else n + q
            counts[me] += copies[0][found].sum()
            if not within:
                counts[found] += copies[1][q]
            groups.join(me, found)
        names = ids[0] if within else np.concatenate(ids)
        linked = np.flatnonzero(counts)
        return pa.table({"a": names[linked], "b": names[groups.root[linked]], "n": counts[linked]})

    return kernel


def near_vectors(vectors: DataFrame, threshold: float = 0.98, shard: int = SHARD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors of one label and length are linked if their cosine is ``threshold`` or more.
    ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept`` marks that vector.
    Vectors that are null or zero, or hold a null or a value that isn't finite, and those without a
    label link with nothing. Equal vectors are represented by one of them and counted.
    """
    spark = vectors.sparkSession
    work = new_output_dir(spark, "near-vectors")
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), value.alias("vector"), usable.alias("usable"))
    name = [F.when(F.col("usable"), F.xxhash64(F.lit(k), "label", "vector")).alias(f"h{k}") for k in (0, 1)]
    rows = rows.select("*", *name)
    same = rows.where("usable").groupBy("h0", "h1").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
    same.write.parquet(f"{work}/distinct")
    same = spark.read.schema(same.schema).parquet(f"{work}/distinct").withColumn("dim", F.size("vector"))

    sizes = same.groupBy("label", "dim").agg(F.ceil(F.count("*") / shard).cast("int").alias("n_shards"))
    dealt = same.join(sizes, ["label", "dim"]).withColumn("shard", F.pmod(F.xxhash64("rep"), F.col("n_shards")).cast("int"))
    shards = dealt.select("label", "dim", "n_shards", "shard", "rep", "copies", "vector").groupBy("label", "dim", "n_shards", "shard").applyInArrow(
        _build, "label string, dim int, n_shards int, shard int, ids binary, copies binary, vectors binary, layers binary, sizes binary")
    shards.write.parquet(f"{work}/shards")
    shards = spark.read.schema(shards.schema).parquet(f"{work}/shards")
    pairs = shards.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)))
    pairs = pairs.withColumns({"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}).drop("other", "n_shards")
    found = pairs.groupBy("label", "dim", "low", "high").applyInArrow(_link(threshold), "a long, b long, n long")
    found.write.parquet(f"{work}/links")
    found = spark.read.schema(found.schema).parquet(f"{work}/links")

    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("links"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    described = same.select("h0", "h1", "rep", "copies").join(counts, "rep", "left").join(parts, "rep", "left")
    out = rows.select("vec_id", "h0", "h1").join(described, ["h0", "h1"], "left")
    component = F.coalesce("component", "rep", "vec_id")
    links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return out.select("vec_id", links.alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
