"""Passages that repeat themselves: runs of words with a period, found with the suffixes of each text.

Suffixes that begin alike form classes. Classes are united by decreasing length of their common beginning,
as in Kruskal's algorithm, and each keeps its positions in order. When two positions become neighbours
in a class and lie no further apart than their common beginning is long, the words between them occur
at least twice in a row: they lie in a run with that distance as its smallest period.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.llm.batches import add_columns, mix, utf8, word_bounds

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def suffix_order(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many words each shares with the one before it.

    The suffix of a position reaches to its entry in ``ends``; those with different ends share nothing.
    Ranks by the first 2^k words are refined until no two are equal, and kept to measure what neighbours share.
    """
    n = len(words)
    places = np.arange(n)
    ranks = [np.unique(ends * (np.int64(words.max()) + 1) + words, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() + 1 < n:
        step = 1 << len(ranks) - 1
        onward = np.where(places + step < ends, ranks[-1][np.minimum(places + step, n - 1)] + np.int64(1), 0)
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + onward, return_inverse=True)[1].astype(np.int32))
    order = np.empty(n, np.int64)
    order[ranks[-1]] = places
    one, two, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in reversed(range(len(ranks))):
        # A rank by 2^k words also tells short suffixes apart, so equal ranks mean 2^k equal words.
        inside = (one < n) & (two < n)
        same = inside & (ranks[k][np.minimum(one, n - 1)] == ranks[k][np.minimum(two, n - 1)])
        one[same] += 1 << k
        two[same] += 1 << k
        shared[1:][same] += 1 << k
    return order, shared


def close_neighbours(order: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
    """``(position, later position, shared words)`` of neighbours in a class that lie no further apart than they share words.

    Only classes that share ``least`` words or more are formed.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    found = []
    for a, b, length in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist(), strict=True):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        last = -1
        for i, x in enumerate(small):
            at = bisect(large, x)
            # Positions of the smaller class were neighbours before, if at all.
            if at and large[at - 1] != last and x - large[at - 1] <= length:
                found.append((large[at - 1], x, length))
            if at < len(large) and large[at] - x <= length and (i + 1 == len(small) or small[i + 1] > large[at]):
                found.append((x, large[at], length))
            insort(large, x)
            classes[x] = large
            last = x
        classes[a] = classes[b] = large
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """``(start, length, period)`` of all runs of ``least`` words or more, by start, then period.

    ``ends`` has the end of each word's text; runs do not cross texts.
    """
    half = (least + 1) // 2  # a run's first two periods share half of its words at least
    places = np.arange(max(len(words) - half + 1, 0))
    begun = np.zeros(len(places), np.uint64)
    for k in range(half):
        begun = mix(begun * np.uint64(3) + words[k : k + len(places)].astype(np.uint64))
    places = places[places + half <= ends[: len(places)]]
    begun = mix(begun[places] + ends[places].astype(np.uint64))
    order = np.argsort(begun)
    again = begun[order[1:]] == begun[order[:-1]]
    # Only texts in which so many words occur twice can hold a run.
    kept = np.flatnonzero(np.isin(ends, ends[places[order[1:][again]]]))
    if not len(kept):
        return np.zeros((0, 3), np.int64)
    pairs = close_neighbours(*suffix_order(words[kept].astype(np.int64), np.searchsorted(kept, ends[kept])), half)
    start, period, end = pairs[:, 0], pairs[:, 1] - pairs[:, 0], pairs[:, 1] + pairs[:, 2]
    order = np.lexsort((start, period, end))
    start, period, end = start[order], period[order], end[order]
    first = np.ones(len(order), bool)
    first[1:] = (period[1:] != period[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([kept[start], end - start, period], axis=1)[first & (end - start >= least)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kernel(least: int):
    def kernel(column: pa.Array) -> list[pa.Array]:
        data, offsets = utf8(column)
        starts, stops, bounds = word_bounds(data, offsets)
        counts = np.diff(bounds)
        runs, kept = np.zeros((0, 3), np.int64), np.ones(len(starts), bool)
        if len(starts):
            solid = np.zeros(len(data) + 1, np.int8)
            solid[starts] += 1
            solid[stops] -= 1
            solid = np.cumsum(solid[:-1], dtype=np.int8).astype(bool)
            at = np.concatenate(([0], np.cumsum(stops - starts))).astype(np.int32)
            names = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data[solid])])
            runs = find_runs(names.dictionary_encode().indices.to_numpy(), np.repeat(bounds[1:], counts), least)
            marks = np.zeros(len(starts) + 1, np.int64)
            np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
            np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(marks[:-1]) == 0
        owner = np.searchsorted(bounds, runs[:, 0], side="right") - 1
        cuts = np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32)
        places = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - bounds[owner], runs[:, 1], runs[:, 2])], ["start", "length", "period"])
        return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), places), _joined(data, offsets, starts, stops, bounds, kept)]

    return kernel


def _joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.append(data, np.uint8(0))
    words = np.flatnonzero(kept)
    owner = np.searchsorted(bounds, words, side="right")
    followed = words[:-1][owner[1:] == owner[:-1]]
    text[stops[followed]] = 32
    marks = np.zeros(len(text) + 1, np.int8)
    marks[starts[words]] += 1
    np.subtract.at(marks, stops[words], 1)
    inside = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    inside[stops[followed]] = True
    sizes = np.concatenate(([0], np.cumsum(inside)))[offsets]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(text[inside])])


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` of column ``text``.

    A run is a stretch of at least ``least`` words that holds its smallest period twice or more and that
    no neighbouring word continues. ``runs`` lists start (word number from 0), length and period of each,
    by start, then period. ``collapsed`` is the text without what repeats: only the first period of
    each run stays, and one space parts the words.

    Words are parted by ASCII white space; case counts. A null text is empty and has no runs. Each row is
    judged alone, so repeated rows give repeated results. Columns of ``docs`` named like a result are
    replaced. A text needs about 4 log2(n) bytes of memory for each of its n words.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    return add_columns(docs, "text", _kernel(least), fields)


def longest_runs(found: DataFrame) -> DataFrame:
    """One row per row of ``periodic_runs``: its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without a run its
    columns are null. ``exponent_milli`` is how often the period fits in, in thousandths. All runs are
    written ``start,length,period``, one to a line.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
