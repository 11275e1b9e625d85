"""Filter effects in every order against documents removed one by one."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest

from tallfit.llm.filter_audit import audit_filters

FILTERS = {"S": "size(words) < 3", "N": "text rlike '[0-9]'", "C": "", "L": "length(text) > 20"}


def fails(text: str, doc_id: int, docs: list) -> set[str]:
    out = {"S"} if len(text.split()) < 3 else set()
    out |= {"N"} if any(c.isdigit() for c in text) else set()
    out |= {"L"} if len(text) > 20 else set()
    return out | ({"C"} if any((t or "") == text and i < doc_id for i, t, _ in docs) else set())


def test_every_order_matches_removal_one_by_one(spark):
    texts = ["a b c", "a b", "a b c 1", None, "", "a b c", "a long text with many words", "a long text with many words 12", "a b c", "1"]
    docs = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts * 3)]
    docs.append(docs[0])  # a repeated row is not its own copy
    labels = [(i, int(i % 2 == 0), int(i % 5 == 0)) for i in range(0, 25)] + [(3, None, None)]
    found = audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), "lang", FILTERS, copies="C").collect()
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    want, shapley = {}, Counter()
    for part in ("en", "de", ""):
        own = [(i, fails(t or "", i, docs)) for i, t, p in docs if (p or "") == part]
        for order in permutations(FILTERS):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                redundant = sum(letter in f for _, f in own) - len(gone)
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] += len(gone)
                want[part, "".join(order), step] = [
                    letter, len(left), len(gone), redundant, sum(f == {letter} for _, f in own), sum(i in good for i in gone), sum(i in toxic for i in gone)]
    assert len(found) == len(want) == 3 * 24 * 4
    for row in found:
        key = row["part"], row["filter_order"], row["step"]
        assert list(row)[3:] == [*want[key], shapley[row["part"], row["letter"]]], key


def test_no_documents_and_too_many_filters(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels, "lang", FILTERS, copies="C").count() == 0
    with pytest.raises(ValueError):
        audit_filters(docs, labels, "lang", dict.fromkeys("ABCDEFG", "true"))
