"""Each corpus operator applied to whole tables: functions of (spark, folder of <table>.parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm import (
    byte_bpe,
    language,
    language_model,
    line_duplicates,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    sharding,
    token_alignment,
    top_products,
    trusted_text,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes, cut along the documents' metadata."""
    return sharding.document_shards(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text."""
    return language.document_languages(table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85)


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model of trusted text predicts every document, and which are kept."""
    return trusted_text.document_perplexities(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector."""
    return top_products.nearest_embeddings(table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every text's byte-level BPE ids and of what they decode to."""
    return byte_bpe.round_trip(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document with a verdict that also weighs its source."""
    return quality_rules.document_quality(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 4096 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that match an earlier one."""
    return line_duplicates.document_lines(table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every text under a model of the corpus."""
    return language_model.document_scores(table(spark, folder, "documents"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every text."""
    return token_alignment.token_alignment(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occurred before, as a checksum."""
    left = repeated_passages.without_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
