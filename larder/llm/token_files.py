"""Token ids on disk: byte planes in compressed blocks, with a chunk index.

A folder of token files holds

* ``chunks``: rows of about a million ids.  A chunk holds whole documents; its
  ids are cut into blocks of 65,536, each block is transposed into four byte
  planes, and each plane is compressed by itself with zstandard.  High planes
  are nearly constant and shrink to almost nothing.
* ``index``: where each shard (one sorted range of documents) begins.

Parquet is the container, so files are committed whole or not at all on any
store Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.common import map_texts
from larder.llm.encode import ID_BYTES, encode_all

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CHUNK = ("shard int, chunk int, start long, n_ids long, first_doc_id long, doc_ids array<long>, doc_lengths array<long>, "
         "planes array<binary>")


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of all blocks, four for each block."""
    press = zstandard.ZstdCompressor(level=1)
    step = BLOCK_IDS * ID_BYTES
    blocks = (np.frombuffer(ids[at:at + step], np.uint8).reshape(-1, ID_BYTES).T for at in range(0, len(ids), step))
    return [press.compress(plane.tobytes()) for block in blocks for plane in block]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    grow = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(grow.decompress(plane), np.uint8) for plane in planes]
    return b"".join(np.stack(raw[at:at + ID_BYTES], axis=1).tobytes() for at in range(0, len(raw), ID_BYTES))


def _chunks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    shard, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
    start = number = size = 0
    docs, ids = [], []

    def chunk() -> pa.RecordBatch:
        row = {"shard": shard, "chunk": number, "start": start, "n_ids": size, "first_doc_id": docs[0], "doc_ids": docs,
               "doc_lengths": [len(i) // ID_BYTES for i in ids], "planes": to_planes(b"".join(ids))}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for doc, found in zip(batch.column(0).to_pylist(), encode_all(tokenizer, batch.column(1)), strict=True):
            docs.append(doc)
            ids.append(found + end)
            size += len(ids[-1]) // ID_BYTES
            if size >= CHUNK_IDS:
                yield chunk()
                start, number, size, docs, ids = start + size, number + 1, 0, [], []
    if docs:
        yield chunk()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, in ascending order of doc_id, to ``path``.

    ``end_id`` follows each document.  A null text counts as empty, null ids
    come first, rows that share an id are all written.  Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(CHUNK))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chunks = map_texts(ordered, partial(_chunks, tokenizer=tokenizer, end_id=end_id, schema=schema), CHUNK)
    chunks.write.option("compression", "none").parquet(f"{path}/chunks")
    shards = spark.read.schema(CHUNK).parquet(f"{path}/chunks").groupBy("shard").agg(
        F.sum("n_ids").alias("n_ids"), F.min_by("first_doc_id", "chunk").alias("first_doc_id"))
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    index = shards.withColumn("shard_start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))  # a row for each shard
    index.coalesce(1).write.parquet(f"{path}/index")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, at, start = from_planes(row["planes"]), 0, row["start"]
            docs, starts, lengths, parts = row["doc_ids"], [], row["doc_lengths"], []
            for n in lengths:
                starts.append(start + at)
                parts.append(ids[at * ID_BYTES:(at + n) * ID_BYTES])
                at += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    index = spark.read.parquet(f"{path}/index").select("shard", "shard_start")
    chunks = spark.read.schema(CHUNK).parquet(f"{path}/chunks").join(index, "shard")
    rows = chunks.select((F.col("shard_start") + F.col("start")).alias("start"), "doc_ids", "doc_lengths", "planes")
    return rows.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")
