"""Text quality by logistic regression on hashed word n-grams.

Tokens are runs of letters and digits or runs of other symbols; every token and every pair of
neighbours is a feature, hashed into a table of weights. The weights are trained one labeled text at
a time by follow-the-regularised-leader updates, which keep most of them at exactly zero. A text's
score is the sparse dot product of its feature counts, scaled to length one, and the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.llm.batches import add_columns, mix, prefix_sums, range_hash, utf8

TABLE_BITS = 18

# 0: white space, 1: ASCII letters, digits and bytes of other scripts, 2: other symbols.
_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, one after the other, and the offsets of each text's part."""
    data, offsets = utf8(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64)
    kind = _KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    solid = kind[starts] > 0
    starts, ends = starts[solid], ends[solid]
    tokens = range_hash(*prefix_sums(data), starts, ends)
    at = np.searchsorted(starts, offsets)  # first token of each text
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])
    both = np.empty(2 * len(tokens), np.uint64)
    both[::2] = tokens
    both[1::2] = np.append(pairs, np.uint64(0))[: len(tokens)]
    keep = np.ones(len(both), bool)
    keep[2 * at[1:][np.diff(at) > 0] - 1] = False  # the last token of a text has no right neighbour
    return (both[keep] >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.concatenate(([0], np.cumsum(keep)))[2 * at]


def scaled(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of one text and their counts, scaled to length one."""
    index, counts = np.unique(codes, return_counts=True)
    return index, counts / max(np.sqrt(np.square(counts, dtype=float).sum()), 1)


def train(texts: pa.Array, labels: np.ndarray, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, passes: int = 4) -> np.ndarray:
    """Weights after ``passes`` over the labeled texts; the last weight is the intercept."""
    size = (1 << TABLE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    codes, offsets = features(texts)
    rows = [scaled(codes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    rows = [(np.append(i, size - 1), np.append(v, 1.0)) for i, v in rows]

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for k in range(passes):
        for r in np.random.default_rng(k).permutation(len(rows)):
            at, value = rows[r]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - labels[r]) * value
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(slice(None))


def fit(labeled: DataFrame, max_rows: int = 4000) -> np.ndarray:
    """Train on the columns ``text`` and ``quality`` (0 or 1) of ``labeled``.

    Uses a sample of about ``max_rows`` rows chosen by a hash, which is all that reaches the driver.
    Rows without a label are left out; a null text is empty. Without labels all weights are zero,
    and every text scores one half.
    """
    rows = labeled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("double")).where("quality in (0, 1)")
    total = rows.count()
    draw = F.pmod(F.xxhash64(F.lit("quality"), "text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < min(1.0, max_rows / max(total, 1))).orderBy(F.xxhash64("text"), "quality").toArrow()
    if not sample.num_rows:
        return np.zeros((1 << TABLE_BITS) + 1)
    return train(sample.column("text").combine_chunks(), sample.column("quality").to_numpy())


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, from column ``text`` alone.

    A null or empty text has no features and scores by the intercept. Equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def kernel(column: pa.Array) -> list[pa.Array]:
        w = shared.value
        codes, offsets = features(column)
        text = np.repeat(np.arange(len(column)), np.diff(offsets))
        slots = np.sort((text << TABLE_BITS) | codes)
        first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1])) if len(slots) else slots
        counts = np.diff(np.append(first, len(slots))).astype(float)
        text, code = slots[first] >> TABLE_BITS, slots[first] & ((1 << TABLE_BITS) - 1)
        dot = np.bincount(text, counts * w[code], len(column))
        norm = np.sqrt(np.bincount(text, counts**2, len(column)))
        return [pa.array(1 / (1 + np.exp(-np.clip(dot / np.maximum(norm, 1) + w[-1], -35, 35))))]

    return add_columns(docs, "text", kernel, [T.StructField("score", T.DoubleType())])
