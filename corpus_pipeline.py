"""Turn the stored documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, base), where ``docs`` has the columns of the
documents table and ``base`` is the folder of the stored tables.  What a
stage returns is written and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.llm import mixing, packing, quality, secrets, simhash
from parcelframe.llm.common import read_table, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good(spark, docs, base)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return secrets.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), f"corpus_{name.replace(' ', '_')}")
    return docs
