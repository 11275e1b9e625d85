"""Arrow batches of text: bounded slices, columns computed beside their rows, and hashes of words."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Text handed to a kernel at once. A longer single text comes alone.
BLOCK_BYTES = 2 << 20

LONG_WORD = 128
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the multiplier and of its inverse; each process computes its own."""

    def __init__(self):
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __reduce__(self):
        return _Powers, ()

    def up_to(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) <= n:
            for k, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))):
                steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
                steps[0] = 1
                self.tables[k] = np.multiply.accumulate(steps)
        return self.tables


_POWERS = _Powers()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its values in them; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of the texts in ``data``, and where each text's words begin among them.

    Words are runs of anything but ASCII white space; they end where their text ends.
    """
    solid = (data != 32) & ((data < 9) | (data > 13))
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    begins[inner] = solid[inner]
    stops[inner[inner > 0] - 1] = solid[inner[inner > 0] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def blocks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(
    df: DataFrame, text: str, kernel: Callable[[pa.Array], Sequence[pa.Array]], fields: Sequence[T.StructField],
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``df`` with ``fields`` that ``kernel`` computes from slices of column ``text``.

    Columns of ``df`` that bear the name of a new field are replaced. Rows are neither moved nor
    lost, so nothing is shuffled.
    """
    names = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in names or f.name == text]
    source = "_text" if text in names else text
    out = [f for f in kept if f.name != text or source == text]
    arrow = [to_arrow_type(f.dataType) for f in fields]
    order = [f.name for f in out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, source, max_bytes):
            made = [a if a.type == t else a.cast(t) for a, t in zip(kernel(block.column(source)), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([block.column(n) for n in order] + made, order + [f.name for f in fields])

    given = df.select(*[df[f.name].alias(source) if f.name == text else df[f.name] for f in kept])
    return given.mapInArrow(run, T.StructType([*out, *fields]))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sums, inverse)`` with which ``range_hash`` hashes any range of ``data`` in constant time."""
    n = len(data)
    powers, inverse = _POWERS.up_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=sums[1:])
    return sums, inverse


def range_hash(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[starts, ends)``; equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words ``[starts, ends)``, eight bytes at a time; long ones get a cryptographic digest."""
    eights = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    left = ends - starts
    out = mix(left.astype(np.uint64))
    for i in np.flatnonzero(left > LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    at = np.flatnonzero((left > 0) & (left <= LONG_WORD))
    place, left = starts[at], left[at]
    while len(at):
        chunk = np.ascontiguousarray(eights[place]).view("<u8")[:, 0] & _LOW_BYTES[np.minimum(left, 8)]
        out[at] = mix(out[at] * np.uint64(_MULTIPLIER) ^ mix(chunk))
        at, place, left = at[left > 8], place[left > 8] + 8, left[left > 8] - 8
    return out


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]
