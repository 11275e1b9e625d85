"""Allowing and blocking urls by lists of hosts, paths and host words of any length.

A list is held as a cascade of Bloom filters. The first filter encodes the listed keys, the second the
keys of the corpus that pass the first by mistake, the third the listed keys that pass the second, and
so on until no mistake is left. Since all keys that occur in the corpus were tried, the cascade names
exactly the listed ones among them, and urls need no join with the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallfit.llm.bloom import Bloom
from tallfit.session import new_output_dir

# Keys in one cascade: a filter of 23 bits a key takes 6 MB at most.
CASCADE_KEYS = 2_000_000
LATER_HASHES = 4

# Words in host names of advertising, adult, gambling and spam sites.
UNWANTED_HOST_WORDS = (
    "ads adserver adult adults bet bets betting bingo casino escort escorts jackpot payday pharma pill pills "
    "poker porn porno pr0n sex slots spam torrent viagra warez xxx"
).split()


def cascade(listed: DataFrame, corpus: DataFrame, hashes: int, work: str) -> list[Bloom]:
    """Filters that tell the distinct keys ``listed`` from all others in ``corpus`` (both: ``key``)."""
    spark = listed.sparkSession

    def written(keys: DataFrame, n: int) -> DataFrame:
        keys.write.parquet(f"{work}/keys-{n}")
        return spark.read.schema("key string").parquet(f"{work}/keys-{n}")

    levels = [Bloom.of(listed, hashes, 0, f"{work}/filter-0")]
    wrong = levels[0].keep(corpus, "key").distinct().join(listed, "key", "left_anti")
    encoded, wrong = listed, written(wrong, 0)
    while not wrong.isEmpty():
        n = len(levels)
        levels.append(Bloom.of(wrong, LATER_HASHES, n, f"{work}/filter-{n}"))
        encoded, wrong = wrong, written(levels[-1].keep(encoded, "key"), n)
    return levels


def _is_listed(levels: list[Bloom], key: Column) -> Column:
    """The last filter that a key passes tells its side; filters lie in columns named by their seeds."""
    return levels[0].passes(key, F.col(f"_filter {levels[0].seed}")) & ~_is_listed(levels[1:], key) if levels else F.lit(False)


def keep_listed(df: DataFrame, column: str, listed: DataFrame, hashes: int = 16, cascade_keys: int = CASCADE_KEYS) -> DataFrame:
    """``df`` with the array of strings ``column`` reduced to the strings that are a ``key`` of ``listed``.

    Null keys are never listed, and repeated ones count once. A list of more than ``cascade_keys`` keys
    is dealt by hash over several cascades, which the rows pass one after the other, so that the
    filters in use at any time stay small. ``hashes`` is the number of bits set by a key in the first
    filter: with more, the corpus passes fewer keys by mistake.
    """
    spark = df.sparkSession
    work = new_output_dir(spark, "listed")
    listed.select(F.col("key").cast("string")).where("key is not null").distinct().write.parquet(f"{work}/listed")
    keys = spark.read.schema("key string").parquet(f"{work}/listed")
    parts = 1 + keys.count() // cascade_keys
    found = F.array().cast("array<string>")
    df = df.withColumn("_listed", found)
    for part in range(parts):
        def mine(key: Column) -> Column:
            return F.pmod(F.hash(key), F.lit(parts)) == part

        corpus = df.select(F.explode(column).alias("key")).where(mine(F.col("key")))
        levels = cascade(keys.where(mine(F.col("key"))), corpus, hashes, f"{work}/{part}")
        filters = {f"_filter {level.seed}": level.words.scalar() for level in levels}
        own = F.filter(column, lambda k: mine(k) & _is_listed(levels, k))
        df = df.withColumns(filters).withColumn("_listed", F.concat("_listed", own)).drop(*filters)
        if parts > 1:
            df.write.parquet(f"{work}/{part}/rows")
            df = spark.read.schema(df.schema).parquet(f"{work}/{part}/rows")
    return df.withColumn(column, F.col("_listed")).drop("_listed")


def judge_urls(pages: DataFrame, rules: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``word`` and ``verdict`` (``allow`` or ``block``) of column ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule covers its host and all hosts below it where
    the url's path starts with the rule's. The longest rule decides; of equally long ones that with the
    longer host, then the one that blocks. ``rule`` is its host and path. A url without a rule is blocked
    if its host holds one of ``words``, the first of which is ``word``, and allowed otherwise.

    The host follows the first ``://``, A-Z in lower case; the path ends at ``?`` or ``#``. Both are empty
    for a null url and for one without ``://``, which no rule or word covers. Rules with a null are
    ignored. Columns of ``pages`` with the name of a result are replaced.
    """
    kinds = F.struct("verdict", (F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1).alias("labels"), F.length("path").alias("chars"))
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null and verdict in ('allow', 'block')")
    # Rules are looked up by all host ends and path beginnings that are as long as those of some rule.
    shapes = rules.agg(F.array_sort(F.collect_set(kinds)))
    named = F.array(*[F.lit(f"word {w}") for w in words]).cast("array<string>")
    listed = rules.select(F.concat_ws(" ", "verdict", F.concat("host", "path")).alias("key"))
    listed = listed.union(pages.sparkSession.range(1).select(F.explode(named)))

    rest = F.coalesce(F.expr("if(instr(url, '://') > 0, substr(url, instr(url, '://') + 3), '')"), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    out = pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, lower),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
        "_shapes": shapes.scalar(),
    })
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    fitting = F.filter("_shapes", lambda s: (s["labels"] <= dots + 1) & (s["chars"] <= F.length("path")))
    rule_keys = F.transform(fitting, lambda s: F.concat_ws(" ", s["verdict"], F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.left("path", s["chars"]))))
    word_keys = F.transform(F.array_distinct(F.split("host", "[^a-z0-9]+")), lambda w: F.concat(F.lit("word "), w))
    out = keep_listed(out.withColumn("_keys", F.concat(rule_keys, word_keys)).drop("_shapes"), "_keys", listed)

    # "allow " and "block " are equally long, so the greatest of these is the rule that decides.
    found = F.array_max(F.transform(F.filter("_keys", lambda k: ~k.startswith("word ")), lambda k: F.struct(
        F.length(k).alias("size"), F.length(F.substring_index(k, "/", 1)).alias("host"), k.alias("key"))))["key"]
    word = F.substr(F.get(F.filter("_keys", lambda k: k.startswith("word ")), F.lit(0)), F.lit(6))
    by_word = F.when(word.isNull(), "allow").otherwise("block")
    return out.withColumns({
        "rule": F.substr(found, F.lit(7)), "word": F.when(found.isNull(), word), "verdict": F.coalesce(F.left(found, F.lit(5)), by_word),
    }).drop("_keys")
