"""Byte-pair encoding and decoding with the vocabulary file of a word-end tokenizer.

Texts fall into chunks between white space. The distinct new chunks of a block of rows are encoded
together: an index maps each pair of neighbouring symbols to all its positions, the ranks that occur
are applied in ascending order, each to all positions at once, and the lists of the pairs that a
merge creates are updated. Known chunks come from a bounded cache.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallfit.llm.batches import add_columns, utf8

# The vocabulary's own way to cut lower-cased text into words, digits and runs of symbols.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
CACHE_BYTES = 32 << 20
ENTRY_BYTES = 200  # what an entry takes besides its text and ids


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    symbols = dict(zip(printable, map(chr, printable), strict=True)) | {b: chr(256 + i) for i, b in enumerate(others)}
    return [symbols[b] for b in range(256)]


def _settled(text: str) -> str:
    """``text`` with code points of no category, which newer tables may call letters, as plain symbols."""
    if text.isascii():
        return text
    return "".join(["\uffff" if unicodedata.category(c) == "Cn" else c for c in text])


class PairEncoder:
    """Encodes and decodes with the merges and ids of one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.final = np.array([ids[s + WORD_END] for s in symbols], np.int64)
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.left, self.right = left, right
        order = np.argsort(left << 32 | right, kind="stable")
        self.keys, self.ranks = (left << 32 | right)[order], order
        tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in (ids | self.special).items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.string())
        self.cache: dict[str, bytes] = {}
        self.cached = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; -1 if no merge joins it."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        symbol = self.inner[data]
        symbol[ends - 1] = self.final[data[ends - 1]]
        after = np.arange(1, len(data) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(data) - 1)
        before[ends[:-1]] = before[0] = -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            rank = self._rank(symbol[at], symbol[after[at]])
            known = rank >= 0
            at, rank = at[known], rank[known]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1)) if len(rank) else []
            for r, part in zip(rank[cuts].tolist(), np.split(at, cuts[1:]), strict=True) if len(rank) else ():
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(part)

        add(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            a, b = self.left[rank], self.right[rank]
            next_ = after[at]
            at = at[(symbol[at] == a) & (next_ >= 0) & (symbol[next_] == b)]
            if a == b and len(at) > 1:  # in a run of one symbol every second pair is taken, from the left
                taken, last = [], -1
                for p in at.tolist():
                    if p != last:
                        taken.append(p)
                        last = after[p]
                at = np.array(taken)
            if not len(at):
                continue
            gone = after[at]
            follower = after[gone]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at] = follower
            before[follower[follower >= 0]] = at[follower >= 0]
            left = before[at]
            add(np.concatenate((left[left >= 0], at[follower >= 0])))
        alive = symbol >= 0
        stops = (np.cumsum(alive)[ends - 1] * 4).tolist()
        ids = symbol[alive].astype("<u4").tobytes()
        return [ids[i:j] for i, j in zip([0, *stops[:-1]], stops, strict=True)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks that the cache lacks."""
        words: dict[str, int] = {}
        whole: dict[str, int] = {}  # chunks that are one word
        parts: dict[str, list] = {}
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                whole[chunk] = words.setdefault(chunk.lower(), len(words))
                continue
            out = parts[chunk] = []
            for piece in self.split.split(chunk) if self.split and "<" in chunk else (chunk,):
                if piece in self.special:
                    out.append(self.special[piece].to_bytes(4, "little"))
                    continue
                if not piece.isascii():
                    # Lower case is taken character by character, so the final sigma isn't special.
                    piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                piece = piece.lower()
                for match in WORDS.finditer(_settled(piece)):
                    out.append(words.setdefault(piece[match.start() : match.end()], len(words)))
        encoded = self.encode_words([w.encode() for w in words]) if words else []
        for chunk, i in whole.items():
            self.cache[chunk] = encoded[i]
        for chunk, out in parts.items():
            self.cache[chunk] = b"".join([encoded[x] if isinstance(x, int) else x for x in out])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; a null text has none."""
        if texts.null_count:
            texts = texts.fill_null("")
        # Upper case could hide in lower-cased text what looks like a special token.
        texts = pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        if new := [c for c in distinct if c not in self.cache]:
            collecting = gc.isenabled()
            gc.disable()  # the many small lists hold no cycles
            try:
                self._learn(new)
            finally:
                if collecting:
                    gc.enable()
        known = [self.cache[c] for c in distinct]
        self.cached += sum(len(c) + len(self.cache[c]) + ENTRY_BYTES for c in new)
        if self.cached > CACHE_BYTES:
            self.cache.clear()
            self.cached = 0
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids = np.frombuffer(b"".join(known), "<u4").astype(np.int32)
        index = chunks.indices.to_numpy()
        ends = np.cumsum(sizes[index])
        # Copy the ids of each chunk to the chunk's place in the text.
        shift = (np.cumsum(sizes) - sizes)[index] - (ends - sizes[index])
        ids = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, sizes[index])]
        bounds = np.append(0, ends)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each row of ids, with a space between each two."""
        offsets = ids.offsets.to_numpy()
        tokens = self.tokens.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
        return pc.binary_join(pa.ListArray.from_arrays((offsets - offsets[0]).astype(np.int32), tokens), " ")


def _encoder(path: str):
    """A function that returns the encoder for the file, built once in each task."""
    with open(os.path.expanduser(path), encoding="utf-8") as file:
        content = file.read()
    built: list[PairEncoder] = []

    def get(shared) -> PairEncoder:
        if not built:
            built.append(PairEncoder(shared.value))
        return built[0]

    return content, get


FIELDS = {
    "tokens": T.ArrayType(T.IntegerType()),
    "n_tokens": T.LongType(),
    "ids_sha256": T.StringType(),
    "decoded_sha256": T.StringType(),
}


def encode(docs: DataFrame, vocabulary: str, fields: Sequence[str] = ("tokens",)) -> DataFrame:
    """``docs`` with ``fields`` of the encoded column ``text``; a null text has no tokens.

    ``tokens`` are the ids and ``n_tokens`` their number. ``ids_sha256`` digests the ids as
    little-endian unsigned 32-bit integers, ``decoded_sha256`` the text decoded from them; with these
    two a corpus can be compared with another encoder's output in one pass. ``vocabulary`` is the
    path of the tokenizer file on the machine of the Spark driver.
    """
    content, get = _encoder(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def digests(data: bytes | pa.Buffer, cuts: np.ndarray) -> pa.Array:
        view = memoryview(data)
        return pa.array([hashlib.sha256(view[i:j]).hexdigest() for i, j in pairwise(cuts.tolist())], pa.string())

    def kernel(column: pa.Array) -> list[pa.Array]:
        ids = get(shared).encode(column)
        made = {"tokens": lambda: ids, "n_tokens": lambda: pc.list_value_length(ids)}
        made["ids_sha256"] = lambda: digests(ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy().astype(np.int64) * 4)

        def decoded() -> pa.Array:
            data, offsets = utf8(get(shared).decode(ids))
            return digests(data.tobytes(), offsets)

        made["decoded_sha256"] = decoded
        return [made[f]() for f in fields]

    return add_columns(docs, "text", kernel, [T.StructField(f, FIELDS[f]) for f in fields], max_bytes=3 << 20)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of the ids in column ``tokens``; null ids give an empty text."""
    content, get = _encoder(vocabulary)
    shared = encoded.sparkSession.sparkContext.broadcast(content)
    schema = T.StructType([f for f in encoded.schema.fields if f.name != "decoded"] + [T.StructField("decoded", T.StringType())])

    def run(batches):
        for batch in batches:
            tokens = pc.if_else(pc.is_null(batch.column("tokens")), pa.scalar([], pa.list_(pa.int32())), batch.column("tokens"))
            kept = [n for n in schema.names if n != "decoded"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], get(shared).decode(tokens)], schema.names)

    return encoded.mapInArrow(run, schema)
