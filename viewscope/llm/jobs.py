"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope.llm import (
    credentials, decontamination, exact_dedup, language_model, lexical_search, mixing, near_dedup,
    phrases, quality, shards, token_lengths, toxicity,
)
from viewscope.llm import personal_data as pii
from viewscope.sources.raw import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels"))


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "benchmark"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's turn in a mix that lifts small sources (square-root weights)."""
    return mixing.mix_sources(documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.find_exact_copies(documents(spark, root))


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by encoded length, with sums for every context limit."""
    return token_lengths.length_histogram(documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards along a curve through source, language and length."""
    return shards.hilbert_shards(documents(spark, root))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word fingerprints differ in 3 bits or fewer."""
    return near_dedup.find_near_copies(documents(spark, root))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and the words that reveal it, in every document."""
    return pii.find_personal_data(documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(documents(spark, root), labels(spark, root))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality.score_quality(documents(spark, root), labels(spark, root))


def benchmark_texts(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain items of the benchmark, re-parameterised ones included."""
    return decontamination.find_benchmark_texts(documents(spark, root), benchmark(spark, root))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by pattern and by a trained tagger."""
    return credentials.find_secrets(documents(spark, root))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return phrases.mine_phrases(documents(spark, root))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How well a context tree and plain word counts predict every document."""
    return language_model.score_texts(documents(spark, root))


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.rank_documents(documents(spark, root), benchmark(spark, root))
