"""A Bloom filter built and asked with built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 26  # 8 MB, sent to every executor


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter: ``words`` is a table of one row that holds all bits, 64 to a number."""

    words: DataFrame
    n_bits: int
    hashes: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, hashes: int, seed: int, path: str, max_bits: int = MAX_BITS) -> Bloom:
        """The filter of column ``key``, written to ``path``; half of its bits are set.

        With more keys than ``max_bits`` allow, fewer bits are set for each and more other keys pass.
        """
        spark = keys.sparkSession
        n = keys.count()
        hashes = max(min(hashes, int(max_bits * 0.6931 / max(n, 1))), 1)
        n_words = 1 + min(int(n * hashes * 1.4427), max_bits - 1) // 64
        empty = cls(keys, n_words * 64, hashes, seed)
        bits = keys.select(F.explode(F.array(*[empty._bit(F.col("key"), i) for i in range(hashes)])).alias("bit"))
        one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
        filled = bits.select(F.shiftright("bit", 6).alias("at"), one.alias("word")).union(spark.range(n_words).select("id", F.lit(0).cast("long")))
        words = filled.groupBy("at").agg(F.bit_or("word").alias("word"))
        words.agg(F.array_sort(F.collect_list(F.struct("at", "word")))["word"].alias("words")).write.parquet(path)
        return cls(spark.read.schema("words array<long>").parquet(path), n_words * 64, hashes, seed)

    def _bit(self, key: Column, i: int) -> Column:
        first = F.shiftrightunsigned(F.xxhash64(key, F.lit(self.seed)), 2)
        return (first + i * F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), key), 34)) % self.n_bits

    def passes(self, key: Column, words: Column) -> Column:
        """Whether ``key`` may be in the filter, whose row ``words`` is at hand."""
        out = F.lit(True)
        for i in range(self.hashes):
            bit = self._bit(key, i)
            out = out & (F.getbit(F.get(words, F.shiftright(bit, 6).cast("int")), bit % 64) == 1)
        return out

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """The rows of ``df`` whose ``key`` may be in the filter."""
        held = df.withColumn("_words", self.words.scalar())
        return held.where(self.passes(F.col(key), F.col("_words"))).drop("_words")
