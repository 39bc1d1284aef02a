"""Helpers shared by the training-data jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.session import new_run_dir

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the folder all executors share and read it back.

    This cuts the lineage (a lost executor costs no recomputation) and gives
    the planner the table's true size, so it broadcasts only what is small.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BATCH_BYTES = 8 << 20


def _then_release(batches: Iterator[pa.RecordBatch], function: Callable) -> Iterator[pa.RecordBatch]:
    yield from function(batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):  # Arrow's own, and what numpy and tokenizers use
        pool.release_unused()


def map_texts(docs: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for columns of whole texts: batches are limited by bytes, not only by rows, and a task that ends frees its memory.

    The limit is a setting of the session, so it holds for later plans too.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.mapInArrow(partial(_then_release, function=function), schema)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of driver rows whose size the planner knows, so that it can broadcast it."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows, strict=True)) or [()] * len(arrow)
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow))


def empty_if_null(column: str | Column) -> Column:
    return F.coalesce(column if isinstance(column, Column) else F.col(column), F.lit(""))


def without_spaces(column: Column) -> Column:
    """The text without ASCII white space."""
    for space in SPACES:
        column = F.replace(column, F.lit(space), F.lit(""))
    return column


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of a column of texts with about ``limit`` bytes each, or one text if that is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield slice(start, stop)
        start = stop
