"""The broker message log as a batch or a streaming source.

A production deployment points the stream at Kafka; the record layout is the
same (topic, partition, offset, key, value, timestamp), so only the reader
changes.  Files of the log are read with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import SCHEMAS

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]


def read_messages(spark: SparkSession, root: str, *tables: str) -> DataFrame:
    """The whole message log of folder ``root`` as a batch DataFrame, from the same files that the stream reads."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(log_files(root, *tables))


TASKS_PER_CORE = 4


def spread(messages: DataFrame) -> DataFrame:
    """The messages dealt out evenly over the cores.

    Checking a record takes far longer than moving it, and a file can't be split
    within a row group: a few large ones would keep some cores busy long after the
    others are done.  A log in many parts is left as it is.
    """
    cores, parts = messages.sparkSession.sparkContext.defaultParallelism, messages.rdd.getNumPartitions()
    if parts >= 2 * TASKS_PER_CORE * cores:
        return messages
    return messages.repartition(cores if parts < cores else TASKS_PER_CORE * max(cores, parts), "topic", "kafka_partition", "kafka_offset")


def log_files(root: str, *tables: str) -> str:
    """Glob of the message log files in folder ``root``, by default ``topic_messages*.parquet``.

    A file stream source needs a folder or a glob, not a single file path.
    """
    return f"{root.rstrip('/')}/{{{','.join(tables or ('topic_messages',))}}}*.parquet"


BYTES_PER_TRIGGER = 64 << 30


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream over Parquet files at ``path``.

    ``path`` is a folder of log files or a glob (see ``log_files``); files
    that appear later are picked up by later micro-batches.  A long backlog is
    read in batches of ``BYTES_PER_TRIGGER``, or of so many files if given.
    A file counts however old it is when it appears.
    """
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BYTES_PER_TRIGGER}
    return spark.readStream.schema(MESSAGE_SCHEMA).options(maxFileAge="36500d", **limit).parquet(path)
