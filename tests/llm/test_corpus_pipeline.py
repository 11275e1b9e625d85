"""The stages of the corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "score string, passages string, _spans string, _id string, lang_pred string"
)


def sentence(seed: int, n: int = 120) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeionrstlm", k=r.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    item = sentence(500, 20)
    texts = {k: sentence(k) for k in range(12)}
    texts |= {20: texts[3], 21: texts[4] + " end", 22: None, 23: "", 24: "12 34", 25: sentence(25, 20_000)}
    texts |= {26: f"{sentence(26)} {item} {sentence(27)}", 27: f"{sentence(28)} a.b@mail.example {sentence(29)}"}
    rows = [(i, t, None if i % 5 == 1 else "xx", None, len(t or ""), "s", "p", "q", "i", "l") for i, t in texts.items()]
    rows += [rows[5], (None, sentence(30), "xx", "web", 1, "s", None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_should_and_keep_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    schema, others = docs.dtypes, {("s", "p", "q", "i", "l"), ("s", None, None, None, None)}
    kept = [sorted(r["doc_id"] or -1 for r in docs.collect())]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, tables).write.parquet(f"{tables}/stage-{k}")
        docs = spark.read.parquet(f"{tables}/stage-{k}")
        rows = docs.collect()
        assert docs.dtypes == schema and {tuple(r)[5:] for r in rows} == others
        kept.append(sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in rows))
    clean = [-1, *range(12)]
    assert kept[1] == sorted([*clean, 5, 20, 21, 25, 26, 27])
    assert kept[2] == [*clean, 25, 26, 27]
    assert kept[3] == kept[4] == [*clean, 25, 27]
    assert all(r["lang"] == "xx" and r["n_chars"] == len(r["text"]) and "@" not in r["text"] for r in rows)
    last = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert len(last) == len(rows) and all(len(r["tokens"]) == r["n_tokens"] > 0 for r in last)


def test_texts_stay_when_no_language_is_known(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    unlabeled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabeled, tables).collect()
    assert len(kept) == docs.count() - 3 and {r["lang"] for r in kept} == {"und"}
    assert not {r["doc_id"] for r in kept} & {22, 23, 24}


def test_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
