"""Corpus jobs: each takes ``(spark, root)``, ``root`` holding the text tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import (
    decontaminate,
    embedding_dedup,
    fingerprint,
    language,
    language_model,
    line_dedup,
    near_dedup,
    packing,
    pii,
    token_alignment,
    toxicity,
    urls,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Tokenizer file, of the packing job unless named, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_dedup.duplicate_classes(_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint.edited_fingerprints(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fold."""
    return toxicity.toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_dedup.cleaned_documents(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.pack(_table(spark, root, "documents"), vocabulary())


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow every page by its URL."""
    return urls.judge_urls(_table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt outside the held-out fold."""
    return language.identify_languages(_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of the others."""
    return language_model.language_model_scores(_table(spark, root, "documents"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_dedup.near_duplicates(_table(spark, root, "embeddings"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return token_alignment.align(_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
