"""The training-data operators bound to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotrail.llm import (
    centroids,
    decontaminate,
    host_trust,
    mixing,
    packing,
    page_text,
    pii,
    quality,
    ranked_search,
    simhash,
    token_counts,
    toxicity,
    vector_dedup,
)
from aerotrail.llm.common import table


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    return mixing.source_mix(table(spark, tables, "documents"))


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(table(spark, tables, "pages"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document."""
    return quality.quality_scores(table(spark, tables, "documents"), table(spark, tables, "labels"))


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or with a few words changed."""
    return decontaminate.find_passages(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return pii.personal_data_digest(table(spark, tables, "documents"))


def group_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_dedup.vector_groups(table(spark, tables, "embeddings"))


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash.simhash_digest(table(spark, tables, "documents"))


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address may be crawled, by rules and by its host's standing in the link graph."""
    return host_trust.judge_urls(table(spark, tables, "pages"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack_tokens(table(spark, tables, "documents"))


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens of every document and of each of its lines."""
    return token_counts.count_section_tokens(table(spark, tables, "documents"))


def score_document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is toxic."""
    return toxicity.toxicity_scores(table(spark, tables, "documents"), table(spark, tables, "labels"))


def rank_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return ranked_search.rank_documents(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def cluster_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return centroids.cluster_digest(table(spark, tables, "embeddings"))
