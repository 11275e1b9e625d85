"""Turns a folder's ``documents`` into training tokens, stage by stage.

    python corpus_pipeline.py <folder of tables> <output folder>

Each stage takes what the previous one kept. All but the last return the columns of ``documents``,
whatever else these hold and however it is named. An empty table stays empty.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallfit.llm import bpe, decontamination, language, near_text, privacy
from tallfit.session import new_output_dir
from tallfit.sources.tables import read_table


def _own_names(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage uses named by place, so that none clashes with a result."""
    used = ("doc_id", "text", "lang", "n_chars")
    return docs.toDF(*[c if c in used else f"other {k}" for k, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null texts and texts without a letter; fill in the language where it is missing.

    Where no document names its language, none can be learned: all are then ``und``.
    """
    plain = _own_names(docs)
    found = language.identify(plain, language.fit(plain)).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(plain.columns).toDF(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Of rows with the same id and text one stays. Texts without words, and rows without an id, are no
    one's near copies.
    """
    copies = near_text.near_copies(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Null and empty texts hold none."""
    plain = _own_names(docs)
    found = decontamination.find_passages(plain, read_table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.where(F.size("passages") == 0).select(plain.columns).toDF(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew. Null texts stay null."""
    plain = _own_names(docs)
    clean = privacy.sanitise(plain).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(plain.columns).toDF(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its tokens, with a digest of the text that they decode to.

    A null text has no tokens. Columns named like the results are replaced by them.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path, ("tokens", "n_tokens", "decoded_sha256")).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", remove_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_output_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
