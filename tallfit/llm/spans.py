"""Places of pattern matches in texts, found with built-in functions only.

Splitting a text at a pattern gives what lies between the matches; the lengths of those pieces and
of the matches add up to offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallfit.session import new_output_dir


@dataclass(frozen=True)
class Kind:
    """A kind of span: its pattern (leftmost matches, not overlapping) and which matches count."""

    name: str
    pattern: str
    holds: str = "true"  # SQL condition on the column ``value``


def find_spans(docs: DataFrame, kinds: list[Kind], around: int = 0) -> DataFrame:
    """All spans of ``kinds`` in column ``text`` of ``docs`` (``doc_id``, ``text``), as a written table.

    ``row`` tells the rows of ``docs`` apart, also those with the same ``doc_id``; every row occurs,
    one without spans with a null ``kind``. ``rank`` is the kind's place in ``kinds``, offsets count
    code points from 0, end exclusive, and ``before`` and ``after`` are up to ``around`` characters
    next to the span. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    found = rows.select("*", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"m{i}") for i, k in enumerate(kinds)])
    parts = [_parts(F.col(f"m{i}"), i, k, around) for i, k in enumerate(kinds)]
    each = found.select("doc_id", "text_hash", "row", F.explode_outer(F.flatten(F.array(*parts))).alias("s")).select("doc_id", "text_hash", "row", "s.*")
    so_far = Window.partitionBy("row", "rank").orderBy("n")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    name = F.element_at(F.array(*[F.lit(k.name) for k in kinds]), F.col("rank") + 1)
    holds = F.expr("case rank " + " ".join(f"when {i} then {k.holds}" for i, k in enumerate(kinds)) + " end")
    placed = each.withColumns({"end": end, "start": end - F.col("size")})
    # A row whose matches all fail keeps one entry without a kind.
    kept = F.coalesce(holds, F.lit(False))
    placed = placed.withColumn("kind", F.when(kept, name)).where(kept | F.col("rank").isNull() | (F.col("n") == 0))
    path = new_output_dir(docs.sparkSession, "spans")
    out = placed.select("row", "doc_id", "text_hash", "rank", "kind", "start", "end", "value", "before", "after")
    out.write.parquet(f"{path}/spans")
    return docs.sparkSession.read.schema(out.schema).parquet(f"{path}/spans")


def _parts(matches: Column, rank: int, kind: Kind, around: int) -> Column:
    """One struct per match; the pattern is applied a second time only to texts that match."""
    pieces = F.split("text", kind.pattern, -1)
    near = F.transform(pieces, lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(around)).alias("before"), F.left(p, F.lit(around)).alias("after")))
    zipped = F.arrays_zip(matches.alias("value"), near.alias("here"), F.slice(near, 2, F.size(matches)).alias("next"))
    made = F.transform(F.slice(zipped, 1, F.size(matches)), lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("n"), x["here"]["gap"].alias("gap"), F.length(x["value"]).alias("size"),
        x["value"].alias("value"), x["here"]["before"].alias("before"), x["next"]["after"].alias("after"),
    ))
    nothing = F.array().cast("array<struct<rank:int,n:int,gap:int,size:int,value:string,before:string,after:string>>")
    return F.when(F.size(matches) > 0, made).otherwise(nothing)


def span_list(spans: DataFrame, base: list[Kind]) -> DataFrame:
    """One row per row of the documents: counts of each base kind, digest of the base spans, all spans.

    Spans are written ``kind:start:end``, ordered by start, then kind, and joined by commas.
    """
    entry = F.struct("start", "rank", "end", "kind")
    grouped = spans.groupBy("row", "doc_id").agg(
        *[F.count_if(F.col("kind") == k.name).alias(f"n_{k.name}") for k in base],
        F.array_sort(F.collect_set(F.when(F.col("kind").isNotNull(), entry))).alias("all"),
    )

    def joined(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    own = F.filter("all", lambda s: s["rank"] < len(base))
    return grouped.select("doc_id", *[f"n_{k.name}" for k in base], F.sha2(joined(own), 256).alias("base_sha256"), joined(F.col("all")).alias("spans"))
