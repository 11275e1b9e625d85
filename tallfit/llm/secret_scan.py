"""Secrets in text: known forms by pattern, unknown ones by how random they look.

Two first-order Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from labeled samples. A long token is a secret if its log-likelihood ratio
under the two exceeds a threshold.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallfit.llm.spans import Kind, find_spans

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+"""
FORMS = [
    Kind("assign", _ASSIGN + r"[A-Za-z0-9+/_.=-]++", f"""length(regexp_replace(value, r'^{_ASSIGN.replace("'", chr(92) + "x27")}', '')) >= 8"""),
    Kind("access", r"AKIA[A-Z0-9]++", "length(value) >= 16"),
    Kind("hex", r"[0-9a-f]{32,}+"),
]
TOKEN = Kind("random", r"[A-Za-z0-9+/_=-]{20,}+")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def labeled_tokens(spans: DataFrame, max_tokens: int = 20_000) -> DataFrame:
    """``(token, secret)``: up to ``max_tokens`` distinct tokens of each label, chosen by a hash.

    The values of known forms that hold a digit are random strings; long tokens of letters in one
    case, or with one capital at the start of a part, are ordinary identifiers.
    """
    token = F.regexp_extract("value", r"[A-Za-z0-9+/_=-]*$", 0)
    known = spans.where("kind in ('assign', 'access', 'hex')").select(token.alias("token")).where("token rlike '[0-9]' and length(token) >= 16")
    plain = spans.where(F.col("kind") == TOKEN.name).select(token.alias("token")).where("token rlike '^([A-Z]?[a-z]+|[A-Z]+)([_/=+-]+([A-Z]?[a-z]+|[A-Z]+))*[_/=+-]*$'")
    picked = [d.distinct().orderBy(F.xxhash64("token"), "token").limit(max_tokens).withColumn("secret", F.lit(s)) for d, s in ((known, True), (plain, False))]
    return picked[0].union(picked[1])


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, random against ordinary, in order of the alphabet.

    Only counts of pairs reach the Spark driver: the square of the alphabet's size for each label.
    Without samples of both labels every ratio is zero.
    """
    chars = F.split("token", "")
    pairs = F.zip_with(F.slice(chars, 1, F.length("token") - 1), F.slice(chars, 2, F.length("token")), lambda a, b: F.concat(a, b))
    counts = samples.where("length(token) > 1").select("secret", F.explode(pairs).alias("pair")).where(F.length("pair") == 2).groupBy("secret", "pair").count().collect()
    by = {(r["secret"], r["pair"]): r["count"] for r in counts}
    first, second, total = Counter(), Counter(), Counter()
    for (secret, pair), n in by.items():
        first[secret, pair[0]] += n
        second[secret, pair[1]] += n
        total[secret] += n
    if {secret for secret, _ in by} != {True, False}:
        return [0.0] * len(ALPHABET) ** 2

    def log_chance(secret: bool, a: str, b: str) -> float:
        # Where ``a`` was rarely seen, what counts is how common ``b`` is anywhere.
        anywhere = (second[secret, b] + 0.5) / (total[secret] + 0.5 * len(ALPHABET))
        return math.log((by.get((secret, a + b), 0) + 5 * anywhere) / (first[secret, a] + 5))

    return [log_chance(True, a, b) - log_chance(False, a, b) for a in ALPHABET for b in ALPHABET]


def log_likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """Sum of the ratios of the character pairs of ``token``, in one pass over it."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))

    def step(a: Column, c: Column) -> Column:
        code = F.instr(F.lit(ALPHABET), c)
        gain = F.element_at(table, (a["last"] - 1) * len(ALPHABET) + code)
        return F.struct(code.alias("last"), F.when(a["last"] > 0, a["total"] + gain).otherwise(a["total"]).alias("total"))

    return F.aggregate(F.split(token, ""), start, step)["total"]


def secret_spans(docs: DataFrame, samples: DataFrame | None = None, threshold: float = 12.0) -> DataFrame:
    """Spans of known forms of secrets and of random-looking tokens in ``docs`` (``doc_id``, ``text``).

    ``samples`` (``token``, ``secret``) trains the models; by default they are drawn from ``docs``.
    ``threshold`` is the least log-likelihood ratio of a secret. Every row of ``docs`` occurs; a null
    or empty text has no spans.
    """
    spans = find_spans(docs, [*FORMS, TOKEN])
    ratios = train(samples if samples is not None else labeled_tokens(spans))
    random = log_likelihood_ratio(F.col("value"), ratios) >= threshold
    ordinary = (F.col("kind") == TOKEN.name) & ~random
    return spans.withColumn("kind", F.when(~F.coalesce(ordinary, F.lit(False)), F.col("kind")))
