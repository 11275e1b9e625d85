"""Finding benchmark passages in documents, small edits included.

An item of ``m`` characters may differ in ``k = error_rate * m`` places. Cut into ``k + 1`` pieces, at
least one of them must occur unchanged in every such passage. One automaton finds all pieces of all
items in a single pass over a text; the place that a hit points to is then verified with Myers'
bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallfit.llm.batches import add_columns

SHORT = 40

PASSAGE = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("errors", T.IntegerType()),
])


def pieces(item: str, errors: int) -> Iterator[tuple[int, str]]:
    """``errors + 1`` pieces of ``item`` with their offsets, equal in length but for one character."""
    cuts = [i * len(item) // (errors + 1) for i in range(errors + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def best_match(item: str, text: str, enough: int = -1) -> tuple[int, int]:
    """Fewest edits between ``item`` and any substring of ``text``, and the first end of such a one.

    The search ends at the first substring with ``enough`` edits or fewer.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for j, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        if distance < best:
            best, end = distance, j
            if best <= enough:
                break
    return best, end


def _one_word(a: str, b: str) -> bool:
    """Whether two neighbouring characters belong to one word; scripts from U+2E80 on have no spaces between words."""
    return a.isalnum() and b.isalnum() and max(a, b) < "\u2e80"


def passages(text: str, automaton: ahocorasick.Automaton, items: dict[int, tuple[str, int]]) -> list[dict]:
    """All places of ``text`` that match an item within its error budget, in order."""
    found: dict[tuple[int, int], dict] = {}
    checked: dict[int, int] = {}  # item: up to where its last verified place reached
    missed: dict[int, int] = {}  # item: last start known to match nowhere near
    for last, owners in automaton.iter(text):
        for item_id, offset, length in owners:
            item, errors = items[item_id]
            start = last + 1 - length - offset
            if start + errors < checked.get(item_id, -1) or start <= missed.get(item_id, -len(item) - 1):
                continue
            low = max(start - errors, 0)
            if start >= 0 and text.startswith(item, start):
                distance, begin, end = 0, start, start + len(item)
                if len(item) < SHORT and (_one_word(text[start - 1 : start], item[0]) or _one_word(item[-1], text[end : end + 1])):
                    continue
            elif len(item) < SHORT:
                continue
            else:
                if item_id in missed and start - missed[item_id] <= len(item):
                    # Hits in a row, as in a long blank: look further ahead, to settle many starts at once.
                    distance, end = best_match(item, text[low : start + 2 * len(item) + errors], errors)
                    free = start + len(item) if distance > errors else low + end - len(item) - errors - 1
                    if free >= start:
                        missed[item_id] = free
                        continue
                distance, end = best_match(item, text[low : start + len(item) + errors])
                if distance > errors:
                    missed[item_id] = start
                    continue
                end += low
                _, back = best_match(item[::-1], text[max(end - len(item) - errors, 0) : end][::-1])
                begin = end - back
            checked[item_id] = end
            found.setdefault((item_id, end), {"item_id": item_id, "start": begin, "end": end, "errors": distance})
    return sorted(found.values(), key=lambda p: (p["start"], p["item_id"]))


def find_passages(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.05, block_chars: int = 4_000_000,
) -> DataFrame:
    """``docs`` with ``passages``: item_id, start, end and number of edits of every benchmark passage.

    ``items`` has ``item_id`` and ``text``. Letter case and the kind of white space don't count;
    offsets are characters of the lower-cased text, end exclusive. Items under ``SHORT`` characters
    match as whole words without edits, since clean text holds much that is like them. Null and blank
    items match nothing, and a null text has no passages. Items are handled in blocks of about ``block_chars`` characters, one pass over
    ``docs`` for each, so a benchmark of any size fits.
    """
    plain = F.lower(F.translate("text", "\t\n\r\f\u000b", "     "))
    wanted = items.select("item_id", plain.alias("text")).where(F.col("item_id").isNotNull() & (F.trim("text") != ""))
    total = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + total // block_chars
    empty = F.array().cast(T.ArrayType(PASSAGE))
    out = docs.withColumns({"passages": empty, "_plain": plain})
    for k in range(n_blocks if total else 0):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in block])
        out = add_columns(out, "_plain", _kernel(shared, error_rate), [T.StructField("_found", T.ArrayType(PASSAGE))])
        out = out.withColumn("passages", F.concat("passages", "_found")).drop("_found")
    return out.drop("_plain")


def _kernel(shared, error_rate: float):
    built = []

    def kernel(column: pa.Array) -> list[pa.Array]:
        if not built:
            automaton, items, owners = ahocorasick.Automaton(), {}, {}
            for n, (item_id, text) in enumerate(shared.value):
                errors = int(error_rate * len(text)) if len(text) >= SHORT else 0
                items[n] = text, errors
                for offset, piece in pieces(text, errors):
                    owners.setdefault(piece, []).append((n, offset, len(piece)))
            for piece, value in owners.items():
                automaton.add_word(piece, value)
            automaton.make_automaton()
            built.extend((automaton, items, [item_id for item_id, _ in shared.value]))
        automaton, items, ids = built
        rows = []
        for text in column.to_pylist():
            rows.append([p | {"item_id": ids[p["item_id"]]} for p in passages(text, automaton, items)] if text and items else [])
        return [pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32())])))]

    return kernel
