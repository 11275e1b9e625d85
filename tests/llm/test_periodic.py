"""Runs of repeated words against a search of every period. All texts are made up."""

from __future__ import annotations

import random

from tallfit.llm.periodic import longest_runs, periodic_runs


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_a_search_of_every_period(spark):
    r = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "word", "a " * 50_000, "\t".join(["x y z"] * 9) + " end"]
    for _ in range(400):
        letters = "abcde"[: r.choice([1, 2, 3, 5])]
        passage = r.choices(letters, k=r.randint(1, 9)) * r.randint(1, 6)
        texts.append("  ".join([*r.choices(letters, k=r.randint(0, 30)), *passage, *r.choices(letters, k=r.randint(0, 30))]))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts + texts[-2:])], "doc_id long, text string, runs string")
    for least in (12, 5):
        rows = periodic_runs(docs, least).collect()
        assert len(rows) == len(texts) + 2
        for row in rows:
            words = [w for w in (row["text"] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
            want = [(0, 50_000, 1)] if row["doc_id"] == 4 else all_runs(words, least)
            gone = {i for start, length, period in want for i in range(start + period, start + length)}
            assert [tuple(x) for x in row["runs"]] == want
            assert row["n_words"] == len(words)
            assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_longest_run_of_each_text(spark):
    texts = ["a " * 14 + "b c " * 7, "a b " * 7 + "c " * 20, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:6] for r in longest_runs(periodic_runs(docs)).collect()}
    assert found == {0: (2, 0, 14, 1, 14000), 1: (2, 14, 20, 1, 20000), 2: (0, None, None, None, None)}
    assert longest_runs(periodic_runs(docs.where("doc_id > 9"))).count() == 0
