"""The training-data operators over a folder of tables, with production settings.

Each job takes the session and the folder that holds the Parquet tables and
returns the full result for its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read, tokenizer_path
from larder.llm.exact_dedup import exact_duplicates
from larder.llm.html_text import extract_pages
from larder.llm.mixing import mix_sizes
from larder.llm.packing import pack_documents
from larder.llm.pii import count_personal_data
from larder.llm.quality import judge_quality
from larder.llm.simhash import near_duplicates
from larder.llm.token_counts import count_tokens
from larder.llm.token_files import read_tokens, write_tokens
from larder.llm.warc import archive_pages
from larder.session import new_run_dir

END_ID = 2


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of all sources by weight."""
    return mix_sizes(read(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of each document."""
    return near_duplicates(read(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, then describe each document as read back."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1,024."""
    return pack_documents(read(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, then describe each page as read back."""
    return archive_pages(read(spark, root, "pages"), f"{new_run_dir(spark, 'archives')}/warc")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return judge_quality(read(spark, root, "documents"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of each document, and which one stays."""
    return exact_duplicates(read(spark, root, "documents"), hash_all=True)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document."""
    return count_tokens(read(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    return extract_pages(read(spark, root, "pages"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document."""
    return count_personal_data(read(spark, root, "documents"))
