"""Shared plumbing of the runnable jobs: parameters and derived tables.

Jobs that read landed events or model outputs first bring those tables up to
date.  The tables accumulate in the folder that the setting ``spark.larder.tables``
names, so that the next application goes on where this one stopped.  Without it
they live under the session's scratch root, for this application only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.time import to_instant, ts_lit
from larder.session import configure, new_run_dir, scratch_root
from larder.operators.models import model_run, read_model_outputs, write_model_outputs
from larder.sources import Tables
from larder.sources.message_log import log_files, read_messages
from larder.streaming.ingest import backfill, run_ingest
from larder.streaming.sinks import SinkLayout, path_exists, read_sink


def tables(spark: SparkSession, root: str) -> Tables:
    """Table accessor for ``root`` on a session configured for the jobs."""
    configure(spark)
    return Tables(spark, root)


def as_of_default(as_of=None):
    return to_instant(as_of)


def derived_folder(spark: SparkSession, label: str, root: str) -> str:
    """The folder for tables derived from those in ``root``."""
    name = hashlib.sha256(root.encode()).hexdigest()[:12]
    if lasting := spark.conf.get("spark.larder.tables", None):
        return f"{lasting.rstrip('/')}/{label}-{name}"
    return f"{scratch_root(spark).rstrip('/')}/{label}-{spark.sparkContext.applicationId}-{name}"


def ingest_layout(spark: SparkSession, root: str) -> SinkLayout:
    """Bring the ingest tables of ``root``'s message log up to date; the stream
    reads only log files that it hasn't read before."""
    configure(spark)
    return run_ingest(spark, log_files(root), derived_folder(spark, "ingest", root))


def ingest_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_sink(spark, ingest_layout(spark, root), table)


def rebuild_landed(spark: SparkSession, root: str) -> SinkLayout:
    """Rebuild the landed tables from the whole log, in their place; in a new folder if nothing is landed yet."""
    configure(spark)
    folder = derived_folder(spark, "ingest", root)
    landed = path_exists(spark, f"{folder}/ledger")
    return backfill(spark, read_messages(spark, root), folder if landed else new_run_dir(spark, "backfill"))


def model_outputs_for(spark: SparkSession, root: str, *passes) -> DataFrame:
    """Run the model passes, put them into the model outputs table, where each
    replaces an earlier run of the same pass, and read them back."""
    instants = sorted({to_instant(as_of) for as_of in passes})
    path = f"{derived_folder(spark, 'models', root)}/model_outputs"
    for instant in instants:
        write_model_outputs(model_run(tables(spark, root).fact_demand, instant), path)
    return read_model_outputs(spark, path).where(F.col("generated_at").isin(*map(ts_lit, instants)))
