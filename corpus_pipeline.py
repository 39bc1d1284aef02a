"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept.  All but the last return
the columns of documents; the last returns where each piece of each document
lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm.common import read, stored, tokenizer_path
from larder.llm.exact_dedup import distinct_documents
from larder.llm.mixing import mix_documents
from larder.llm.packing import pack_documents
from larder.llm.quality import good_documents
from larder.llm.simhash import one_of_each


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules find good."""
    return good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all token pieces in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", filter_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in folder ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
