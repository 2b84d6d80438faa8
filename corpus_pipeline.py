"""Prepares the table ``documents`` for training: five stages, each on what the one before has kept.

A stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loggerlake.llm import corpus_queries, decontamination, language, near_duplicates, secret_findings, subword
from loggerlake.llm.text_blocks import send_small_batches
from loggerlake.session import checkpoint_root
from loggerlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told; languages are learned from the documents themselves."""
    send_small_batches(spark)
    return language.known_language_texts(docs, language.fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    send_small_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return decontamination.without_contained_items(docs, read_table(spark, root, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials within the texts."""
    send_small_batches(spark)
    return secret_findings.without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, ready for training, and what they decode to."""
    send_small_batches(spark)
    return subword.encode_texts(docs, corpus_queries.word_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret removal", replace_secrets),
    ("subword encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its table under the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/loggerlake/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
