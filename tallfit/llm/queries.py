"""The text and embedding operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallfit.llm import bpe, decontamination, filter_audit, language, licences, near_text, near_vectors, privacy, quality, repeats, secret_scan, url_filter
from tallfit.llm.spans import span_list
from tallfit.sources.tables import read_table


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labeled ones.

    Documents of the remaining fifth are marked ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language.fit(docs.where(_fold(5) != 0))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labeled ones.

    Documents of the remaining third are marked ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality").where(_fold(3) != 1)
    found = quality.score(docs, quality.fit(docs.join(labels, "doc_id")))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return near_text.near_copies(docs, near_text.Similarity(width=3, percent=85))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in every document, with its place and number of edits."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", F.inline("passages"))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them.

    ``vocabulary`` is the tokenizer file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path, ("n_tokens", "ids_sha256", "decoded_sha256")).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers of persons, and words that reveal them, in every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return span_list(privacy.personal_spans(docs), privacy.IDENTIFIERS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return span_list(secret_scan.secret_spans(docs), secret_scan.FORMS)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur more than once."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licence_notices(read_table(spark, data_dir, "documents", "doc_id", "text"))


# Verdicts on hosts and all below them, by the beginning of the path.
URL_RULES = """
    select * from values
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    as rules(host, path, verdict)
"""


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, by its url alone."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    return url_filter.judge_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict", "word")


TEXT_FILTERS = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
    "E": "",
}


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What filters on length, repeated words, capitals, symbols and copies remove per language, in every order."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    return filter_audit.audit_filters(docs, labels, "lang", TEXT_FILTERS, copies="E")
