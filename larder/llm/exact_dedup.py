"""Exact duplicates by progressive refinement.

Texts can only be equal if they have the same length, then the same hash of
their beginning; only texts that still have a companion after both are hashed
in full.  White space doesn't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import empty_if_null, stored, without_spaces

HEAD_CHARS = 256


def _companions(docs: DataFrame) -> DataFrame:
    """Ids of the documents that share length and beginning with another row."""
    text = without_spaces(F.col("text"))
    sized = stored(docs.select("doc_id", F.octet_length(text).alias("size"),
                               F.xxhash64(F.left(text, F.lit(HEAD_CHARS))).alias("head")), "sizes")
    same_size = sized.groupBy("size").count().where("count > 1")
    left = sized.join(same_size, "size", "left_semi")
    same_head = left.groupBy("size", "head").count().where("count > 1")
    return left.join(same_head, ["size", "head"], "left_semi").select("doc_id").distinct()


def exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, text_hash.

    Of equal texts the one with the most characters, white space included,
    stays; then the smallest doc_id, null last.  text_sha256 is null for
    documents that needed no full hash, unless ``hash_all`` asks for it;
    text_hash tells rows of one doc_id apart.  A null text counts as empty.  Rows
    repeated in full get the same verdict.  Other columns are ignored.
    """
    docs = docs.select("doc_id", empty_if_null("text").alias("text"))
    found = stored(_companions(docs).withColumn("companion", F.lit(True)), "companions")
    full = F.sha2(without_spaces(F.col("text")), 256)
    own = [F.char_length("text").alias("chars"), F.xxhash64("text").alias("text_hash")]
    if hash_all:  # then texts needn't move
        docs, own, full = docs.select("doc_id", *own, full.alias("text_sha256")), ["chars", "text_hash"], F.col("text_sha256")
    else:
        full = F.when(F.col("companion"), full)
    joined = docs.join(found.withColumnRenamed("doc_id", "found_id"), F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    rows = stored(joined.select("doc_id", "companion", *own, full.alias("text_sha256")), "hashes")
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "text_hash"))
    groups = rows.where("companion").groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size"))
    alone = rows.where("companion is null").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash"))
    grouped = rows.where("companion").join(groups, "text_sha256").withColumns({"keep_id": F.col("best.doc_id"), "kept": kept})
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"]
    return alone.select(columns).union(grouped.select(columns))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, all columns as they were."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    rows = docs.select("doc_id", F.xxhash64(empty_if_null("text")).alias("text_hash"), F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
