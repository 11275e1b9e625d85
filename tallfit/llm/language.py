"""Language identification by string kernels.

Two texts are as alike as the sets of byte n-grams (two, three and four bytes) that occur in them:
``K(x, y) = |x & y| / sqrt(|x| |y|)``. The kernel is approximated from landmark texts (Nystroem), on
which a one-versus-rest ridge regression per language is fitted. A batch of texts is scored by two
matrix products: presence by landmarks, then kernel values by weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.llm.batches import add_columns, utf8

UNKNOWN = "und"
# Hashed n-grams: buckets per n-gram length.
BUCKET_BITS = 12
LENGTHS = (2, 3, 4)
_ROWS = 256


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # one column per landmark text, scaled to length one
    weights: np.ndarray  # landmarks x languages


def presence(column: pa.Array) -> np.ndarray:
    """One row per text with a one for every hashed n-gram in it, scaled to length one."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), len(LENGTHS) << BUCKET_BITS), np.float32)
    flat = out.reshape(-1)
    low = data.astype(np.uint32)
    low[(data >= 65) & (data <= 90)] += 32
    base = np.repeat(np.arange(len(column), dtype=np.int64) * out.shape[1], np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    gram = low
    for k, n in enumerate(LENGTHS):
        gram = (gram[: len(low) - n + 1] << np.uint32(8)) | low[n - 1 :] if len(low) >= n else low[:0]
        code = (gram * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
        whole = left[: len(code)] >= n  # n-grams that cross into the next text don't count
        flat[(base[: len(code)] + (k << BUCKET_BITS) + code)[whole]] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit(labeled: DataFrame, per_language: int = 300, n_landmarks: int = 128, ridge: float = 1e-2) -> LanguageModel:
    """Fit on the columns ``text`` and ``lang`` of ``labeled``; rows with nulls are left out.

    The fit uses about ``per_language`` different texts of each language, chosen by their hash: a
    bounded sample, which is all that reaches the driver. Without labeled rows the model knows
    no language and calls every text ``und``.
    """
    rows = labeled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((len(LENGTHS) << BUCKET_BITS, 0), np.float32), np.zeros((0, 0), np.float32))
    languages = sorted(counts)
    draw = F.pmod(F.xxhash64(F.lit("language"), "text"), F.lit(1_000_000)) / 1_000_000
    rate = F.coalesce(*[F.when(F.col("lang") == x, F.lit(min(1.0, per_language / counts[x]))) for x in languages])
    sample = rows.where(draw < rate).dropDuplicates(["text", "lang"]).orderBy("lang", F.xxhash64("text")).toArrow()
    if not sample.num_rows:  # only copies of a few texts, none of them drawn
        sample = rows.limit(per_language).toArrow()
    text, lang = (sample.column(c).combine_chunks() for c in ("text", "lang"))
    x = np.concatenate([presence(text.slice(i, _ROWS)) for i in range(0, len(text), _ROWS)])
    target = np.array([[float(v == name) for name in languages] for v in lang.to_pylist()], np.float64)
    marks = x[np.random.default_rng(0).permutation(len(x))[:n_landmarks]].T
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    phi = (x @ marks) @ root
    balance = 1 / np.maximum(target.sum(axis=0), 1) @ target.T  # every language weighs the same
    gram = (phi * balance[:, None]).T @ phi + ridge * np.eye(phi.shape[1]) / len(languages)
    weights = root @ np.linalg.solve(gram, (phi * balance[:, None]).T @ target)
    return LanguageModel(languages, np.ascontiguousarray(marks), weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from column ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0. Equal texts get equal results;
    the first language in alphabetical order wins a tie.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.landmarks, model.weights))

    def kernel(column: pa.Array) -> list[pa.Array]:
        languages, landmarks, weights = shared.value
        has_letter = pa.compute.match_substring_regex(column.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        for i in range(0, len(column) if languages else 0, _ROWS):
            values = presence(column.slice(i, _ROWS)) @ landmarks @ weights
            best[i : i + _ROWS] = values.argmax(axis=1)
            score[i : i + _ROWS] = np.clip(values.max(axis=1), 0, 1)
        known = has_letter & bool(languages)
        names = np.array([*languages, UNKNOWN], object)
        return [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, score, 0.0))]

    return add_columns(docs, "text", kernel, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
