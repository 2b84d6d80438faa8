"""Corpus jobs over the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.

Each takes the session and the folder of the tables and returns its whole
result; the operators in this package do the work.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.llm import (
    decontamination,
    infilling,
    language,
    license_notices,
    near_duplicates,
    page_text,
    secret_findings,
    signature_trees,
    subword,
    text_quality,
    url_templates,
    vector_search,
    whitening,
)
from loggerlake.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    documents = read_table(spark, root, "documents")
    model = language.fit_language_model(documents.where(_fold(4) != 2))
    return language.predict_language(documents, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    measured = text_quality.statistics_table(read_table(spark, root, "documents")).checkpoint()
    labels = read_table(spark, root, "labels").select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality")
    model = text_quality.fit_quality_model(measured.join(labels.where(_fold(5) != 0), "doc_id"))
    return text_quality.score_quality(measured, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def word_vocabulary() -> str:
    """Path of the word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's encoding and of what it decodes to."""
    return subword.token_digests(subword.encode_texts(read_table(spark, root, "documents"), word_vocabulary()))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, and which document of it stays."""
    return near_duplicates.near_duplicate_components(read_table(spark, root, "documents"))


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, and how much of it."""
    return decontamination.contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and notices of every document."""
    return license_notices.license_summary(read_table(spark, root, "documents"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_templates.judge_urls(read_table(spark, root, "pages"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.nearest_vectors(read_table(spark, root, "embeddings"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_text.main_text(read_table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate for a secret in every document, and whether it is one."""
    return secret_findings.secret_findings(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def document_ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document among those with nearly equal word trigrams."""
    return signature_trees.ngram_components(read_table(spark, root, "documents"))


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for gap filling, with digests of the result and of the text restored from it."""
    return infilling.infilling_digests(infilling.infilling_texts(read_table(spark, root, "documents")))
