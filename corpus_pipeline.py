"""From raw documents to packed token ids, in five stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder that holds the labels and benchmark tables. ``run`` writes
every stage's result to the session's shared work area and reads it back, so a
stage starts from files whatever happens to executors meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotrail.llm import decontaminate, mixing, packing, quality, simhash
from aerotrail.llm.common import stored, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.keep_good(docs, table(spark, tables, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each SimHash group: three-word shingles, three bits."""
    return simhash.one_of_each_group(docs, shingle=3, bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.without_passages(docs, table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's share, repeating documents of small sources."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents and pack them into rows of token ids."""
    return packing.pack_tokens(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("packed tokens", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
