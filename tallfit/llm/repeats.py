"""Removing long passages that occur more than once, to the byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that starts anywhere else too. Suffixes are
compared by a difference cover: positions whose remainder is in ``COVER`` are sampled, so any two
equal strings have a sampled position in common, at the same distance from their starts. First the
short strings at sampled positions are named and sorted, and those that occur once are put aside.
Only strings around a repeated sample remain; they are named in full, sorted, and neighbours compared.

Documents travel in packs of a few megabytes. Names are dealt into buckets by value, one sorted list
per pack and bucket, in which a name occurs once; so a string that half of all documents hold is
no heavier than others. Answers go back as bit masks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallfit.llm.batches import blocks, prefix_sums, range_hash, runs, utf8
from tallfit.session import new_output_dir

LENGTH = 200
PERIOD = 133
# Every difference modulo 133 occurs between two of these numbers.
COVER = [1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121]
SAMPLE = LENGTH - PERIOD + 1
PACK_BYTES = 2 << 20
# Packed text per bucket of names.
BUCKET_BYTES = 32 << 20

_NAMES = "pack long, level int, bucket int, names binary"
_ANSWERS = "pack long, level int, bucket int, repeated binary, first binary"


@dataclass
class Sorted:
    """Distinct names of one pack in order, and where each was found."""

    names: np.ndarray
    first_at: np.ndarray
    inverse: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, names: np.ndarray) -> Sorted:
        return cls(*np.unique(names, return_index=True, return_inverse=True, return_counts=True))

    def lists(self, pack: int, level: int, bits: int, width: int) -> Iterator[tuple]:
        """The names of each bucket, which their highest ``bits`` choose, as ``width``-byte integers."""
        bucket = (self.names >> np.uint64(8 * width)) if width < 8 else (self.names >> np.uint64(63 - bits)) >> np.uint64(1)
        cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] + np.uint64(1))) if len(bucket) else []
        for part, b in zip(np.split(self.names, cuts[1:]), bucket[cuts], strict=True) if len(bucket) else ():
            yield pack, level, int(b), part.astype(f"<u{width}").tobytes()

    def answers(self, given: dict[int, list[dict]], level: int, bits: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For every place: does its name occur elsewhere, and is this its very first occurrence."""
        repeated, first = np.zeros(len(self.names), bool), np.zeros(len(self.names), bool)
        at = 0
        parts = {a["bucket"]: a for a in given.get(level, [])}
        for _, _, bucket, names in self.lists(0, level, bits, width):
            n = len(names) // width
            for out, key in ((repeated, "repeated"), (first, "first")):
                out[at : at + n] = np.unpackbits(np.frombuffer(parts[bucket][key], np.uint8), count=n).astype(bool)
            at += n
        leads = np.zeros(len(self.inverse), bool)
        leads[self.first_at] = first
        return (repeated | (self.counts > 1))[self.inverse], leads


class Pack:
    """The texts of one pack and the names of its chunks, samples and strings."""

    def __init__(self, row: dict, bits: int):
        self.id, self.bits = row["pack"], bits
        self.offsets = np.frombuffer(row["offsets"], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["text"]), np.uint8) if self.offsets[-1] else np.zeros(0, np.uint8)
        self.sums = prefix_sums(self.data)

    def starts(self, length: int) -> np.ndarray:
        """Whether a string of ``length`` bytes starts at each byte and ends in the same text."""
        marks = np.zeros(len(self.data) + 1, np.int8)
        long = np.diff(self.offsets) >= length
        marks[self.offsets[:-1][long]] += 1
        marks[self.offsets[1:][long] - length + 1] -= 1
        return np.cumsum(marks[:-1], dtype=np.int8).astype(bool)

    def chunks(self) -> tuple[np.ndarray, Sorted]:
        """First bytes of pieces cut where the content says so, and names of the strings that start in each."""
        low = self.data.astype(np.uint32)
        eight = np.zeros(len(low), bool)
        if len(low) > 8:
            four = low[:-3] | low[1:-2] << 8 | low[2:-1] << 16 | low[3:] << 24
            eight[: len(four) - 4] = (four[:-4] * np.uint32(2654435761) ^ four[4:] * np.uint32(2246822519)) >> np.uint32(25) == 0
        eight[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        begin = np.flatnonzero(eight)
        text_end = self.offsets[np.searchsorted(self.offsets, begin, side="right")]
        end = np.minimum(np.append(begin[1:], len(low)) + LENGTH - 1, text_end)
        begin, end = begin[end - begin >= LENGTH], end[end - begin >= LENGTH]
        return begin, Sorted.of(range_hash(*self.sums, begin, end))

    def samples(self) -> tuple[np.ndarray, Sorted]:
        at = (np.arange(0, len(self.data), PERIOD)[:, None] + COVER).reshape(-1)
        at = at[at < len(self.data)]
        at = at[self.starts(SAMPLE)[at]]
        names = range_hash(*self.sums, at, at + SAMPLE)
        # Half of each name is enough to put samples aside; a clash only keeps some strings for later.
        return at, Sorted.of(names >> np.uint64(32 - self.bits))

    def strings(self, given: dict[int, list[dict]]) -> tuple[np.ndarray, np.ndarray, Sorted]:
        """Strings known to be repeated, and the places and names of those still to compare."""
        valid = self.starts(LENGTH)
        begin, chunk = self.chunks()
        repeated, leads = chunk.answers(given, 0, self.bits, 8)
        # All strings of a repeated chunk are repeated; its first occurrence stands for the others.
        owner = np.zeros(len(self.data), np.int64)
        owner[begin] = 1
        owner = np.cumsum(owner) - 1
        known = valid & np.append(repeated, False)[owner]
        at, sample = self.samples()
        hit = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        hit[at[sample.answers(given, 1, self.bits, 4)[0]] + 1] = 1
        hit = np.cumsum(hit)
        near = hit[PERIOD : PERIOD + len(self.data)] > hit[: len(self.data)]
        places = np.flatnonzero(valid & near & (~known | np.append(leads, False)[owner]))
        return known, places, Sorted.of(range_hash(*self.sums, places, places + LENGTH))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, n = TaskContext.get().partitionId(), 0
    for block in blocks(batches, "text", PACK_BYTES):
        data, offsets = utf8(block.column("text"))
        ids = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("doc_id"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([task << 32 | n]), pa.array([len(data)]), ids, pa.array([offsets.tobytes()]), pa.array([zstandard.compress(data.tobytes(), 3)])],
            ["pack", "size", "ids", "offsets", "text"])
        n += 1


def _named(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for row in rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[0]], pa.int64()), pa.array([row[1]], pa.int32()), pa.array([row[2]], pa.int32()), pa.array([row[3]], pa.binary())],
            ["pack", "level", "bucket", "names"])


def _given(row: dict) -> dict[int, list[dict]]:
    out: dict[int, list[dict]] = {}
    for answer in row.get("answers") or []:
        out.setdefault(answer["level"], []).append(answer)
    return out


def _compare(table: pa.Table) -> pa.Table:
    """Sort the names of one bucket and compare neighbours."""
    table = table.sort_by("pack")
    level = table.column("level")[0].as_py()
    parts = [np.frombuffer(n, "<u4" if level == 1 else "<u8") for n in table.column("names").to_pylist()]
    names = np.concatenate(parts)
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    repeated, first = np.zeros(len(names), bool), np.zeros(len(names), bool)
    repeated[order] = np.append(same, False) | np.append(False, same)
    first[order] = ~np.append(False, same)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    out = {c: table.column(c) for c in ("pack", "level", "bucket")}
    for key, bits in (("repeated", repeated), ("first", first)):
        out[key] = pa.array([np.packbits(b).tobytes() for b in np.split(bits, cuts)], pa.binary())
    return pa.table(out)


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """What remains of each row of ``docs`` (``doc_id``, ``text``) without its repeated passages.

    Texts are UTF-8 bytes and matches never cross them; a null text is empty. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` of the remaining
    bytes and, with ``keep_text``, these bytes as ``kept``. All occurrences of a passage go, the
    first one too. Rows that are repeated, or share a ``doc_id``, count as documents of their own.
    """
    spark = docs.sparkSession
    work = new_output_dir(spark, "repeats")
    made = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _pack, "pack long, size long, ids array<long>, offsets binary, text binary")
    made.write.parquet(f"{work}/packs")
    packs = spark.read.schema(made.schema).parquet(f"{work}/packs")
    total = packs.agg(F.sum("size")).first()[0] or 0
    bits = max(int(total // BUCKET_BYTES), 0).bit_length()

    def first_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = Pack(row, bits)
                yield from _named(pack.chunks()[1].lists(pack.id, 0, bits, 8))
                yield from _named(pack.samples()[1].lists(pack.id, 1, bits, 4))

    def full_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = Pack(row, bits)
                yield from _named(pack.strings(_given(row))[2].lists(pack.id, 2, bits, 8))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack, given = Pack(row, bits), _given(row)
                known, places, names = pack.strings(given)
                known[places[names.answers(given, 2, bits, 8)[0]]] = True
                yield _remains(row["ids"], pack, known, keep_text)

    def answered(names: DataFrame, path: str) -> DataFrame:
        found = names.groupBy("level", "bucket").applyInArrow(_compare, _ANSWERS)
        found.write.parquet(f"{work}/{path}")
        return spark.read.schema(found.schema).parquet(f"{work}/{path}")

    def with_answers(answers: DataFrame) -> DataFrame:
        own = answers.groupBy("pack").agg(F.collect_list(F.struct("level", "bucket", "repeated", "first")).alias("answers"))
        return packs.join(own, "pack", "left")

    one = answered(packs.select("pack", "offsets", "text").mapInArrow(first_names, _NAMES), "samples")
    two = answered(with_answers(one).drop("ids").mapInArrow(full_names, _NAMES), "strings")
    kept = ", kept binary" if keep_text else ""
    return with_answers(one.union(two)).mapInArrow(cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string{kept}")


def _remains(ids: list[int | None], pack: Pack, repeated: np.ndarray, keep_text: bool) -> pa.RecordBatch:
    marks = np.zeros(len(pack.data) + 1, np.int32)
    begin, end = runs(repeated)
    marks[begin] += 1
    np.subtract.at(marks, np.minimum(end + LENGTH - 1, len(pack.data)), 1)
    gone = np.cumsum(marks[:-1]) > 0
    rows = []
    for doc_id, a, b in zip(ids, pack.offsets[:-1], pack.offsets[1:], strict=True):
        removed = gone[a:b]
        rest = pack.data[a:b][~removed].tobytes()
        rows.append((doc_id, b - a, removed.sum(), len(runs(removed)[0]), hashlib.sha256(rest).hexdigest(), rest))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns if keep_text else columns[:5], names if keep_text else names[:5])
