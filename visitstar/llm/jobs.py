"""Jobs over the text tables; each takes a session and the folder of the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar.llm import (
    decontaminate,
    jaccard_join,
    language_model,
    licenses,
    main_text,
    mixture,
    personal_data,
    quality_rules,
    repeated_passages,
    secret_scan,
    token_counts,
    whitening,
)

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of every document under links of 90 per cent shared three-word shingles."""
    return jaccard_join.link_documents(_table(spark, source_dir, "documents"), width=3, percent=90)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return decontaminate.contamination_report(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under an n-gram model of nine tenths of them."""
    return language_model.score_report(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document; TOKENIZER_DIR names the folder of vocabularies."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), path)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, source_dir, "pages").select("page_id", "url", "html"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes of every document."""
    return mixture.mix_sources(_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(_table(spark, source_dir, "documents"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, source_dir, "documents"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of twenty words that stood earlier."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, source_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
