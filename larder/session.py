"""Session helpers: a local session for tests and tools, and the shared
scratch root that jobs write intermediate tables and stream checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC wall clock, AQE on (runtime
# coalescing of shuffle partitions and skew-join splitting), ANSI arithmetic.
CORE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # JVM case mapping for lower()/upper(); avoids loading ICU case tables on
    # every executor (tens of seconds per JVM) for the same results on the
    # texts handled here.
    "spark.sql.icu.caseMappings.enabled": "false",
    # JSON records may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# The subset that jobs apply to a session handed to them.
SESSION_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.icu.caseMappings.enabled": "false",
    # The JVM never compiles methods of more than 8000 bytes, so Spark has to split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs rely on to an existing session."""
    for key, value in SESSION_CONF.items():
        if spark.conf.get(key) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "larder") -> SparkSession:
    """A local session configured like a cluster session (tests, bench)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in CORE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints of this session.

    That is ``spark.checkpoint.dir`` if the cluster names one, else the
    checkpoint folder set on the session's context.  Only a local master may
    fall back to a fresh folder of its own, because there every task runs on
    this machine.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
        root = context.getCheckpointDir()
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """The name of a new folder under the scratch root, for one run.  Writers create it."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
