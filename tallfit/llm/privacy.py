"""Personal data: direct identifiers, and words that give their owners away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. The words of
their documents are weighed by what they reveal about them: from the whole corpus, the pointwise
mutual information of word and identifier is compared with the identifier's information content. A
word that carries more than a given share of it is generalised; one that occurs in no document
without the identifier reveals it fully and is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallfit.session import new_output_dir
from tallfit.llm.spans import Kind, find_spans

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
# Digit sum of twice a digit, for digits 0 to 9.
_LUHN = (
    f"length({_DIGITS}) between 12 and 19 and aggregate(split(reverse({_DIGITS}), ''), struct(0 as total, false as twice), (a, d) -> "
    "struct(a.total + if(a.twice, cast(substring('0246813579', cast(d as int) + 1, 1) as int), cast(d as int)) as total, not a.twice as twice)).total % 10 = 0"
)
# Possessive quantifiers and look-behinds keep long runs linear; they match what plain ones would.
IDENTIFIERS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"value rlike '^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})([.]|$)){4}$'"),
    Kind("card", r"[0-9](?:[ -]?+[0-9]){11,}+", _LUHN),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) between 9 and 15"),
]
TERM = "term"
# Words are runs of letters. Han characters are written without spaces: each pair of neighbours counts as a word.
_LETTER = r"[\p{L}&&[^\p{IsHan}]]"
_SKETCHES = 8
_BYTE_ORDER = bytearray(b"\x00\x00\xfe\xff")


def revealing_terms(spans: DataFrame, docs: DataFrame, share: float) -> DataFrame:
    """Spans of the words that reveal more than ``share`` of an identifier, in all documents that hold both.

    Words and identifiers are counted once per document. A word is no evidence if all documents that
    it shares with the identifier are copies or near copies of one, or if chance explains it: among as
    many words as there are documents, less than one may be expected to fit the identifier as well.
    """
    spark = docs.sparkSession
    held = spans.where("kind is not null").select("row", "doc_id", "text_hash", F.xxhash64("kind", F.lower("value")).alias("entity")).distinct()
    per_entity = held.groupBy("entity", "text_hash").agg(F.count("*").alias("copies"))
    several = per_entity.groupBy("entity").agg(F.sum("copies").alias("n_entity"), (F.min("text_hash") < F.max("text_hash")).alias("several"))
    per_entity = per_entity.join(several.where("several").drop("several"), "entity")

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text")
    corpus = texts.select(F.explode(F.array_distinct(_hashes(_masked(F.col("text"))))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word")).where("n_word > 1")
    # Only texts that share an identifier with another one are looked at closely.
    close = texts.join(per_entity.select("text_hash").distinct(), "text_hash", "left_semi")
    # Step by step, so that no text is split more than once.
    close = close.select("text_hash", _masked(F.col("text")).alias("text")).select("text_hash", _hashes(F.col("text")).alias("all"))
    close = close.select("text_hash", F.array_distinct("all").alias("words"), _neighbours(F.col("all")).alias("neighbours"))
    close = close.select("text_hash", "words", _sketch(F.col("neighbours")).alias("sketch")).dropDuplicates(["text_hash"])
    path = new_output_dir(spark, "shared-identifiers")
    close.write.parquet(f"{path}/texts")
    close = spark.read.schema(close.schema).parquet(f"{path}/texts")

    total = F.lit(float(max(docs.count(), 1)))
    both, entity, word = F.col("n_both"), F.col("n_entity"), F.col("n_word")
    information = F.log2(total / entity)
    words = close.select("text_hash", F.explode("words").alias("word")).join(corpus, "word")
    # A word in too many documents can't reveal the identifier, even if it stands in all of the identifier's.
    pairs = words.join(per_entity.join(close.select("text_hash", "sketch"), "text_hash"), "text_hash").where(F.log2(total / word) > share * information)
    alike = sum(F.min(F.col("sketch")[k]).eqNullSafe(F.max(F.col("sketch")[k])).cast("int") for k in range(_SKETCHES))
    joint = pairs.groupBy("entity", "word", "n_entity", "n_word").agg(F.sum("copies").alias("n_both"), (F.min("text_hash") < F.max("text_hash")).alias("several"), alike.alias("alike"))

    def bits(n: Column, row: Column, column: Column) -> Column:
        return F.when(n > 0, n * F.log2(n * total / (row * column))).otherwise(0.0)

    surprise = (
        bits(both, entity, word) + bits(entity - both, entity, total - word)
        + bits(word - both, total - entity, word) + bits(total - entity - word + both, total - entity, total - word)
    )
    mutual = F.log2(both * total / (entity * word))
    scored = joint.where(F.col("several") & (F.col("alike") < _SKETCHES / 2) & (information > 0) & (mutual > share * information) & (surprise > F.log2(total)))
    revealing = pairs.select("text_hash", "entity", "word").join(scored.select("entity", "word", (both >= word).alias("fully")), ["entity", "word"])
    per_text = revealing.groupBy("text_hash", "word").agg(F.max("fully").alias("fully")).groupBy("text_hash", "fully").agg(F.collect_set("word").alias("words"))
    placed = _places(texts.join(per_text, "text_hash"))
    terms = held.select("row", "doc_id", "text_hash").distinct().join(placed, "text_hash")
    return terms.select("row", "doc_id", "text_hash", F.lit(len(IDENTIFIERS)).alias("rank"), F.lit(TERM).alias("kind"), "start", "end", "fully")


def _masked(text: Column) -> Column:
    """``text`` with zeros in place of e-mail addresses, whose parts are no words of their own."""
    email = IDENTIFIERS[0].pattern
    filled = F.zip_with(F.split(text, email, -1), F.regexp_extract_all(text, F.lit(email), F.lit(0)), lambda gap, found: F.concat(
        gap, F.coalesce(F.repeat(F.lit("0"), F.length(found)), F.lit("")),
    ))
    return F.when(F.contains(text, F.lit("@")), F.array_join(filled, "")).otherwise(text)


def _words(masked: Column) -> Column:
    return F.concat(F.regexp_extract_all(masked, F.lit(_LETTER + "+"), F.lit(0)), F.regexp_extract_all(masked, F.lit(r"(?=(\p{IsHan}{2}))"), F.lit(1)))


def _hashes(masked: Column) -> Column:
    return F.transform(_words(masked), lambda w: F.xxhash64(F.lower(w)))


def _neighbours(hashes: Column) -> Column:
    return F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def _sketch(neighbours: Column) -> Column:
    """Least hashes of neighbouring words; near copies have most of them in common."""
    return F.array(*[F.array_min(F.transform(neighbours, lambda h, k=k: F.xxhash64(h, F.lit(k)))) for k in range(_SKETCHES)])


def _places(texts: DataFrame) -> DataFrame:
    """``(text_hash, fully, start, end)`` of all places of ``words`` (hashes) in ``text``."""
    masked = texts.select("text_hash", "fully", "words", _masked(F.col("text")).alias("text"))
    forms = F.filter(F.array_distinct(_words(F.col("text"))), lambda w: F.array_contains("words", F.xxhash64(F.lower(w))))
    masked = masked.withColumn("forms", forms)
    masked = masked.withColumns({
        "plain": F.array_join(F.filter("forms", lambda w: ~w.rlike(r"^\p{IsHan}")), "|"),
        "han": F.array_join(F.filter("forms", lambda w: w.rlike(r"^\p{IsHan}")), "|"),
    })
    plain, han = F.col("plain"), F.col("han")
    # Pairs of Han characters may overlap: a character goes if a pair begins or ends with it.
    pattern = F.concat_ws(
        "|", F.when(plain != "", F.concat(F.lit(f"(?<!{_LETTER})(?:"), plain, F.lit(f")(?!{_LETTER})"))),
        F.when(han != "", F.concat(F.lit("(?:(?="), han, F.lit(r")\p{IsHan}|\p{IsHan}(?<="), han, F.lit("))+"))),
    )
    masked = masked.withColumn("pattern", pattern).where("pattern != ''")
    found = F.arrays_zip(
        F.transform(F.split("text", F.col("pattern"), -1), lambda p: F.length(p)).alias("gap"),
        F.transform(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), lambda m: F.length(m)).alias("size"),
    )
    each = masked.select("text_hash", "fully", F.posexplode(found).alias("n", "s")).select("text_hash", "fully", "n", "s.*")
    each = each.where("size is not null").dropDuplicates(["text_hash", "fully", "n"])
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("text_hash", "fully").orderBy("n"))
    return each.withColumn("end", end).select("text_hash", "fully", (F.col("end") - F.col("size")).alias("start"), "end")


def personal_spans(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """Identifiers and revealing words of ``docs`` (``doc_id``, ``text``).

    As ``find_spans``, with kind ``term`` for words and ``fully`` true for those to be removed. Every
    row of ``docs`` occurs; a null or empty text has no spans.
    """
    spans = find_spans(docs, IDENTIFIERS)
    terms = revealing_terms(spans, docs, share)
    return spans.select("row", "doc_id", "text_hash", "rank", "kind", "start", "end", F.lit(False).alias("fully")).union(terms)


def sanitise(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` with identifiers in ``text`` replaced by their kind, and revealing words by ``[TERM]`` or nothing.

    Texts without spans, null ones included, stay as they are. Other columns, and repeated rows, are kept.
    """
    spans = personal_spans(docs.select("doc_id", "text"), share).where("kind is not null")
    label = F.when(F.col("fully"), "").otherwise(F.concat(F.lit("["), F.upper("kind"), F.lit("]")))
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "start", "end", label.alias("label")).distinct()
    # Of overlapping spans the first gives the label; what lies between spans is kept.
    before = Window.partitionBy("_id", "_hash").orderBy("start", "end", "label").rowsBetween(Window.unboundedPreceding, -1)
    cuts = spans.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
    piece = F.when(F.col("start") >= F.col("from"), F.struct("start", "from", "label"))
    per_text = cuts.groupBy("_id", "_hash").agg(F.array_sort(F.collect_list(piece)).alias("_pieces"), F.max("end").alias("_end"))
    joined = docs.join(per_text, docs["doc_id"].eqNullSafe(per_text["_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == per_text["_hash"]), "left")
    text = docs["text"]

    def part(wide: Column, start: Column, end: Column | None = None) -> Column:
        # Four bytes a character, so that no piece has to be sought from the start of the text.
        size = F.octet_length(wide) if end is None else (end - start) * 4
        cut = F.substr(wide, (start * 4 + 1).cast("int"), size.cast("int"))
        return F.decode(F.concat(F.lit(_BYTE_ORDER), cut), "UTF-32")

    def cleaned(wide: Column) -> Column:
        kept = F.transform("_pieces", lambda p: F.concat(part(wide, p["from"], p["start"]), p["label"]))
        return F.concat(F.array_join(kept, ""), part(wide, F.col("_end")))

    clean = F.get(F.transform(F.array(F.encode(text, "UTF-32")), cleaned), F.lit(0))
    return joined.select(*[F.when(F.col("_end").isNull(), text).otherwise(clean).alias("text") if c == "text" else docs[c] for c in docs.columns])
