"""Near copies among documents by sets of word shingles.

Each set is summed up in a SetSketch: register ``i`` keeps the smallest of the set's exponentially
distributed hash values on a logarithmic scale, cut off at both ends. Registers of a union are the
larger registers of its parts. Sets that agree in a whole band of registers are candidates. Inside a
group of candidates the Jaccard similarity is first estimated from both sketches at once by maximum
likelihood, then verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.llm.batches import add_columns, mix, utf8, word_bounds, word_hashes
from tallfit.llm.bloom import Bloom
from tallfit.llm.components import Groups, connected_components
from tallfit.session import new_output_dir

BASE = 1.001
RATE = 20.0
TOP = 65534
BANDS, ROWS = 20, 6
REGISTERS = BANDS * ROWS
_MULTIPLIERS, _OFFSETS = np.random.default_rng(8).integers(0, 2**32, (2, REGISTERS), dtype=np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GRID = np.linspace(0, 1, 101)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word shingles of each text.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer words is
    one shingle; a text without words has none.
    """
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, bounds = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    full = mix(words[: max(len(words) - width + 1, 0)]).copy()
    for k in range(1, width):
        full = mix(full * np.uint64(3) + words[k : k + len(full)])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(full[a : b - width + 1])
        elif b > a:
            value = np.array([b - a], np.uint64)
            for word in words[a:b]:
                value = mix(value * np.uint64(5) + word)
            yield value
        else:
            yield words[:0]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each."""
    values = np.concatenate(sets)
    values = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    out = np.empty((len(sets), REGISTERS), np.uint16)
    for i in range(REGISTERS):
        # The logarithm falls with the hash, so the extreme of the hashes is the register's extreme.
        least = np.minimum.reduceat((values ^ _OFFSETS[i]) * (_MULTIPLIERS[i] | np.uint32(1)), starts)
        x = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
        out[:, i] = np.clip(np.floor(1 - np.log(x) / np.log(BASE)), 0, TOP + 1)
    return out


def estimate(one: np.ndarray, others: np.ndarray, n_one: int, n_others: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of one sketched set and several others."""
    above, below = (one > others).sum(axis=1)[:, None], (one < others).sum(axis=1)[:, None]
    u = (n_one / (n_one + n_others))[:, None]
    v = 1 - u

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = chance(u - v * _GRID), chance(v - u * _GRID)
    same = np.maximum(1 - more - less, 1e-12)
    likelihood = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)
    likelihood[_GRID > np.minimum(u / v, v / u) + 0.01] = -np.inf
    return _GRID[likelihood.argmax(axis=1)]


@dataclass(frozen=True)
class Similarity:
    """Documents are near copies if their ``width``-word shingle sets have a Jaccard similarity of ``percent``/100 or more."""

    width: int = 5
    percent: int = 80


def near_copies(docs: DataFrame, rule: Similarity = Similarity(), block: int = 512) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by near copies, and ``kept`` marks that
    document. Rows that share a ``doc_id`` are one document. A document without words, or a row
    without ``doc_id``, is linked with nothing and kept.

    Documents with equal sets are represented by one of them. Representatives that agree in a band,
    directly or through others, form a candidate group, whose members are compared in blocks of
    ``block``: a task holds two blocks at most, however large the group is, and returns one link per
    member rather than all pairs.
    """
    spark = docs.sparkSession
    work = new_output_dir(spark, "near-copies")
    fields = [
        T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = add_columns(docs, "text", _sketch_kernel(rule.width), fields).drop("text")
    sketched.write.parquet(f"{work}/sketches")
    sketches = spark.read.schema(sketched.schema).parquet(f"{work}/sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy("set_id").agg(F.min("doc_id").alias("rep"))
    reps = filled.join(copies.withColumnRenamed("rep", "doc_id"), ["set_id", "doc_id"], "left_semi")

    band = reps.select(F.col("doc_id").alias("b"), F.explode("bands").alias("band"))
    leaders = band.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last").drop("last")
    groups = connected_components(band.join(leaders, "band").select("a", "b"))

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    n_blocks = F.ceil(F.col("size") / block).cast("int")
    mine = F.pmod(F.xxhash64("node"), n_blocks).cast("int")
    placed = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", n_blocks.alias("n"), mine.alias("mine"))
    # Most texts are in no group: a filter of bounded size keeps them from being shuffled.
    near = Bloom.of(groups.select(F.col("node").alias("key")), 5, 0, f"{work}/grouped").keep(docs, "doc_id")
    members = add_columns(near.join(placed.hint("merge"), "doc_id"), "text", _set_kernel(rule.width), [T.StructField("shingles", T.BinaryType())])
    pairs = members.drop("text").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    pairs = pairs.withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")}).drop("n", "other")
    links = pairs.groupBy("component", "low", "high").applyInArrow(_link_kernel(rule.percent), "a long, b long")
    parts = connected_components(links.union(filled.join(copies, "set_id").select("doc_id", "rep")))

    out = sketches.select("doc_id", "n_shingles").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    found = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", found.alias("component_id"), F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept"))


def _sketch_kernel(width: int):
    def kernel(column: pa.Array) -> list[pa.Array]:
        sets = list(shingle_sets(column, width))
        sizes = np.array([len(s) for s in sets], np.int64)
        filled = np.flatnonzero(sizes)
        names: list[bytes | None] = [None] * len(sets)
        bands: list[np.ndarray | None] = [None] * len(sets)
        if len(filled):
            own = [sets[i] for i in filled]
            sketch = registers(own).astype(np.uint64).reshape(len(own), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(own), BANDS)).copy()
            for r in range(ROWS):
                keys = mix(keys * np.uint64(65537) + sketch[:, :, r])
            for i, s, k in zip(filled, own, keys.view(np.int64), strict=True):
                names[i] = np.array([s.sum(), mix(s).sum()]).tobytes()
                bands[i] = k
        return [pa.array(sizes), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    return kernel


def _set_kernel(width: int):
    return lambda column: [pa.array([s.tobytes() for s in shingle_sets(column, width)], pa.binary())]


def _link_kernel(percent: int):
    """Links that connect all near copies of one or two blocks of a candidate group."""

    def kernel(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        block = table.column("mine").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        sketch = registers(sets)
        across = block.min() != block.max()
        slack = 5 * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
        groups, a, b = Groups(len(ids)), [], []
        for i in range(len(ids) - 1):
            rest = np.arange(i + 1, len(ids))
            fits = 100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])
            rest = rest[fits & (groups.root[rest] != groups.root[i]) & ((block[rest] != block[i]) | (not across))]
            if len(rest):
                rest = rest[estimate(sketch[i], sketch[rest], sizes[i], sizes[rest]) >= percent / 100 - slack]
            if not len(rest):
                continue
            values = np.concatenate([sets[j] for j in rest])
            at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
            shared = np.add.reduceat(sets[i][at] == values, np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            near = rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]
            if len(near):
                _, first = np.unique(groups.root[near], return_index=True)
                a.extend([ids[i]] * len(first))
                b.extend(ids[near[first]])
                groups.join(i, near)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return kernel
