"""Verdicts on urls against plain rules, and exact lists out of filters that err often."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tallfit.llm.url_filter import judge_urls, keep_listed

RULES = [
    ("net", "/", "block"), ("site.net", "/en/", "allow"), ("site.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("a.site.net", "/e", "block"), ("same.org", "/x", "allow"), ("same.org", "/x", "block"),
]


def expected(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fitting = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    if fitting:
        return host, path, max(fitting)[3], None, max(fitting)[2]
    word = next((w for w in re.split("[^a-z0-9]+", host) if w in ("casino", "bets")), None)
    return host, path, None, word, "block" if word else "allow"


def test_verdicts_match_plain_rules(spark):
    r = random.Random(5)
    urls = [
        None, "", "site.net/en/", "://", "http://", "http://net", "http://NET/", "http://site.net/en", "http://a.site.net/en/1",
        "http://xsite.net/en/", "http://same.org/x?q=http://net/", "http://casino.bets.com", "ftp://É.net/", "http://casinos.com/#a", "x" * 100_000,
        "http://" + "a." * 20_000 + "org/fr/",
    ]
    for _ in range(500):
        host = ".".join(r.choices(["a", "site", "same", "casino-win", "free-bets", "net", "com", "org"], k=r.randint(1, 4)))
        urls.append(f"http://{host}{r.choice(['', '/', '/en/', '/de/1', '/fr/', '/x', '/e'])}{r.choice(['', '?a=/', '#/en/'])}")
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + urls[-3:])], "page_id long, url string, host string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    found = judge_urls(pages, rules, ["casino", "bets"])
    assert found.columns == ["page_id", "url", "host", "path", "rule", "word", "verdict"]
    rows = found.collect()
    assert len(rows) == len(urls) + 3
    for row in rows:
        assert tuple(row)[2:] == expected(row["url"]), row["url"]


def test_empty_tables_and_lists(spark):
    pages = spark.createDataFrame([(1, "http://casino.net/")], "page_id long, url string")
    no_rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r["verdict"] for r in judge_urls(pages, no_rules, []).collect()] == ["allow"]
    assert judge_urls(pages.where("page_id = 0"), no_rules).count() == 0


def test_lists_are_exact_with_poor_filters_and_in_parts(spark):
    rows = spark.range(300).select(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda k: F.concat(F.lit("k"), (F.col("id") * 10 + k).cast("string"))).alias("keys"))
    listed = spark.range(0, 4000, 7).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    for cascade_keys in (10_000, 250):
        found = keep_listed(rows, "keys", listed.union(listed), hashes=1, cascade_keys=cascade_keys)
        kept = sorted(int(k[1:]) for r in found.collect() for k in r["keys"])
        assert kept == list(range(0, 3000, 7))
