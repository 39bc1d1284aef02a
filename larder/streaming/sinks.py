"""Layout of the tables the ingest job writes, and their readers.

Every sink table is a folder ``<table>/run=R/batch_id=N/event_month=yyyyMM/``.
A run is one stream checkpoint, one backfill or one compaction.  A micro-batch overwrites only
its own folder, so a batch that is retried replaces what its first attempt
wrote, and a stream that starts with a new checkpoint can't touch what others
landed.  Nothing else is ever rewritten; two small tables say what no longer
counts, and readers leave that out:

* ``superseded``: events whose record was landed before an earlier record of
  the same event arrived;
* ``replaced``: runs, up to a batch, that a backfill or a compaction has
  replaced, wholly or in some months.  It writes this last, and its own rows count
  only from then on, so readers see either the old rows or the new ones.  The old
  folders may be deleted once no reader is at work on them.

Readers see ``event_month`` as a partition column, so a filter on the month
prunes folders.

The ledger of a backfill or compaction is dealt out over buckets by event id
within each month, with an index of the ids it holds (``known_ids``), so that a
batch opens only buckets that may know its ids (``ledger_of``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.ingest import DAY_FIGURES
from larder.sources.tables import SCHEMAS

S, D, TS, I, L, SH = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.ShortType()


REBUILT = "rebuilt-"  # how the runs of backfills and compactions begin


def _with_parts(fields, month: bool = True) -> T.StructType:
    extra = [T.StructField("run", S, True), T.StructField("batch_id", L, True)]
    if month:
        extra.append(T.StructField("event_month", S, True))
    return T.StructType(list(fields) + extra)


def _fields(name: str):
    return [f for f in SCHEMAS[name].fields]


RAW_FIELDS = [
    T.StructField(n, t, True)
    for n, t in [
        ("event_id", S), ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("event_type", S),
        ("event_time", TS), ("source", S), ("store_id", S), ("product_id", S), ("supplier_id", S),
        ("quantity", D), ("unit_price", D), ("expected_delivery_time", TS), ("actual_delivery_time", TS),
        ("payload", S),
    ]
]
ALERT_FIELDS = [
    T.StructField(n, t, True)
    for n, t in [
        ("event_id", S), ("alert_type", S), ("alert_id", S), ("event_time", TS), ("severity", S),
        ("store_id", S), ("product_id", S), ("supplier_id", S), ("message", S),
    ]
]
REJECT_FIELDS = [
    T.StructField("topic", S), T.StructField("kafka_partition", I), T.StructField("kafka_offset", L),
    T.StructField("raw", S), T.StructField("reasons", T.ArrayType(S)),
]
LEDGER_FIELDS = [
    T.StructField("event_id", S), T.StructField("topic", S), T.StructField("kafka_partition", I),
    T.StructField("kafka_offset", L), T.StructField("msg_time", TS), T.StructField("event_time", TS),
]
SUPERSEDED_FIELDS = [T.StructField("event_id", S), T.StructField("old_run", S), T.StructField("old_batch", L), T.StructField("old_month", S)]
REPLACED_FIELDS = [T.StructField("old_run", S), T.StructField("last_batch", L), T.StructField("months", T.ArrayType(S))]
DAY_FIELDS = [
    T.StructField("day", T.DateType()), T.StructField("store_id", S), T.StructField("product_id", S),
    T.StructField("stock", T.StructType([T.StructField("event_time", TS), T.StructField("event_id", S), T.StructField("quantity", D)])),
    *(T.StructField(name, D) for name in DAY_FIGURES), T.StructField("anew", T.BooleanType()), T.StructField("at", L),
]
KNOWN_FIELDS = [T.StructField("word", L), T.StructField("bits", L)]
DEMAND_HOUR_FIELDS = [T.StructField("product_id", S), T.StructField("hour", TS), T.StructField("units", D), T.StructField("events", L)]
ALERT_HOUR_FIELDS = [T.StructField("hour", TS), T.StructField("alert_type", S), T.StructField("alerts", L), T.StructField("high", L)]

ARRIVAL_FIELDS = [
    T.StructField("topic", S), T.StructField("day", T.DateType()), T.StructField("records", L),
    T.StructField("rejected", L), T.StructField("replays", L), T.StructField("late", L),
]

SINK_SCHEMAS: dict[str, T.StructType] = {
    "raw_events": _with_parts(RAW_FIELDS),
    "rejects": _with_parts(REJECT_FIELDS, month=False),
    "alerts": _with_parts(ALERT_FIELDS),
    "ledger": _with_parts(LEDGER_FIELDS).add("bucket", I),
    "known_ids": _with_parts(KNOWN_FIELDS, month=False),
    "days": _with_parts(DAY_FIELDS, month=False),
    "demand_hours": _with_parts(DEMAND_HOUR_FIELDS, month=False),
    "alert_hours": _with_parts(ALERT_HOUR_FIELDS, month=False),
    "arrivals": _with_parts(ARRIVAL_FIELDS, month=False),
    "superseded": _with_parts(SUPERSEDED_FIELDS, month=False),
    "replaced": _with_parts(REPLACED_FIELDS, month=False),
    **{name: _with_parts(_fields(name)) for name in (
        "fact_orders", "fact_demand", "fact_inventory", "fact_prices", "fact_deliveries", "fact_weather",
        "fact_waste",
    )},
}


# Tables of counts that add up over batches, and what they count by.
ADDITIVE = {"arrivals": ("topic", "day"), "demand_hours": ("product_id", "hour"), "alert_hours": ("hour", "alert_type")}


class SinkLayout:
    """Paths of the ingest job's tables under one output folder."""

    def __init__(self, root: str, checkpoint: str = "_checkpoint"):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/{checkpoint}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, run: str, batch_id: int) -> str:
        return f"{self.path(table)}/run={run}/batch_id={batch_id}"


def write_batch(df: DataFrame, layout: SinkLayout, table: str, run: str, batch_id: int) -> None:
    """Replace the batch's folder of ``table`` with ``df``."""
    writer = df.write.mode("overwrite")
    if parts := [name for name in ("event_month", "bucket") if name in df.columns]:
        writer = writer.partitionBy(*parts)
    writer.parquet(layout.batch_path(table, run, batch_id))


def read_batch(spark: SparkSession, layout: SinkLayout, table: str, run: str, batch_id: int) -> DataFrame:
    """The rows that ``write_batch`` wrote for one batch."""
    schema = T.StructType([f for f in SINK_SCHEMAS[table] if f.name not in ("run", "batch_id", "bucket")])
    return spark.read.schema(schema).parquet(layout.batch_path(table, run, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def finished_batches(spark: SparkSession, layout: SinkLayout) -> dict[str, int]:
    """The last batch of each run that was written to the end, that is, to the ledger."""
    ledger = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{layout.path('ledger')}/run=*/batch_id=*/_SUCCESS")
    found: dict[str, int] = {}
    for status in ledger.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(ledger) or []:
        run, batch = (part.split("=", 1)[1] for part in status.getPath().toString().split("/")[-3:-1])
        found[run] = max(int(batch), found.get(run, 0))
    return found


def up_to(batches: dict[str, int]) -> Column:
    """Whether a landed row belongs to these runs, each up to its batch."""
    return reduce(Column.__or__, ((F.col("run") == run) & (F.col("batch_id") <= last) for run, last in batches.items()), F.lit(False))


def _landed(spark: SparkSession, layout: SinkLayout, table: str, without: tuple[str, int] | None) -> DataFrame:
    """All rows of a sink table but those of the batch ``without``; empty if never written."""
    schema, path = SINK_SCHEMAS[table], layout.path(table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return rows.where((F.col("run") != without[0]) | (F.col("batch_id") != without[1])) if without else rows


@dataclass
class Replaced:
    """What no longer counts of one run: batches up to ``last``, and some months of those after it."""

    last: int = -1
    months: set[str] = field(default_factory=set)


def replaced_runs(spark: SparkSession, layout: SinkLayout, without: tuple[str, int] | None = None) -> tuple[set[str], dict[str, Replaced]]:
    """Backfills and compactions that are complete, and what they have replaced."""
    complete, old = set(), {}
    for mark in _landed(spark, layout, "replaced", without).collect():  # a row for each run before a rebuild
        complete.add(mark.run)
        if mark.old_run:
            run = old.setdefault(mark.old_run, Replaced())
            if mark.months is None:
                run.last = max(run.last, mark.last_batch)
            else:
                run.months |= set(mark.months)
    return complete, old


def live_batches(spark: SparkSession, layout: SinkLayout) -> dict[str, int]:
    """The last finished batch of each run of which any still counts."""
    complete, old = replaced_runs(spark, layout)
    return {run: last for run, last in finished_batches(spark, layout).items()
            if last > old.get(run, Replaced()).last and (run in complete or not run.startswith(REBUILT))}


def read_sink(spark: SparkSession, layout: SinkLayout, table: str, keep_parts: bool = False,
              without: tuple[str, int] | None = None) -> DataFrame:
    """Read what counts of a sink table; empty with its schema when never written.

    ``without`` names a batch (run, batch_id) to be treated as if it had not
    happened yet, which is what a retried batch has to do with itself.
    """
    complete, old = replaced_runs(spark, layout, without)
    counts = ~F.col("run").startswith(REBUILT) | F.col("run").isin(complete)
    counts &= ~up_to({run: gone.last for run, gone in old.items() if gone.last >= 0})
    rows = _landed(spark, layout, table, without).where(counts)
    if "event_month" in rows.columns:
        for run, gone in old.items():
            if gone.months:
                rows = rows.where((F.col("run") != run) | ~F.col("event_month").isin(gone.months))
    if "event_id" in rows.columns and path_exists(spark, layout.path("superseded")):
        dead = _landed(spark, layout, "superseded", without).where(counts).select(
            "event_id", F.col("old_run").alias("run"), F.col("old_batch").alias("batch_id"))
        rows = rows.join(dead, ["event_id", "run", "batch_id"], "left_anti").select(rows.columns)
    return rows if keep_parts else rows.drop("run", "batch_id", "bucket")


# ---------------------------------------------------------------- known ids

BUCKET_ROWS = 1_000_000
MOST_SPLITS = 10  # a month's ledger has up to two to this power buckets
NO_BUCKET = 0  # where batches land since the last backfill or compaction
WORDS = 1 << 28  # of 64 bits each; four ids share one if the ledger holds a billion


def splits_for(rows: int) -> int:
    """How often a ledger of so many rows is halved into buckets."""
    return min(MOST_SPLITS, (rows // BUCKET_ROWS).bit_length())


def bucket_of(event_id: Column, splits: int) -> Column:
    """Buckets are numbered from 2 ** splits on, so that those of ledgers of any size have different numbers."""
    return (F.pmod(F.xxhash64(event_id), F.lit(1 << splits)) + F.lit(1 << splits)).cast("int")


def _spot(event_id: Column) -> tuple[Column, Column]:
    """The word of the index that an id belongs to, and the three bits it sets there."""
    code = F.xxhash64(F.lit("known"), event_id)
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(code, at).bitwiseAND(F.lit(63)).cast("int"))
    return F.pmod(F.shiftright(code, 18), F.lit(WORDS)), bit(0).bitwiseOR(bit(6)).bitwiseOR(bit(12))


def index_ids(ledger: DataFrame) -> DataFrame:
    """A Bloom filter of the ledger's ids as rows (word, bits), about a twentieth of its size."""
    word, bits = _spot(F.col("event_id"))
    return ledger.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits"))


def ledger_of(spark: SparkSession, layout: SinkLayout, events: DataFrame, without: tuple[str, int] | None = None) -> DataFrame:
    """Rows of the ledger among which are all that know an event_id of ``events``.

    Batches since the last compaction are taken whole.  Of the rest, only buckets
    are opened in which the index says that an id may be, in all months.
    """
    ledger = read_sink(spark, layout, "ledger", keep_parts=True, without=without)
    if not path_exists(spark, layout.path("known_ids")):
        return ledger
    word, bits = _spot(F.col("event_id"))
    asked = events.select("event_id", word.alias("word"), bits.alias("asked"))
    known = read_sink(spark, layout, "known_ids", without=without).join(asked, "word")
    maybe = known.where(F.col("bits").bitwiseAND(F.col("asked")) == F.col("asked")).select(
        F.explode(F.array(*(bucket_of(F.col("event_id"), splits) for splits in range(MOST_SPLITS + 1)))).alias("bucket"))
    buckets = [row.bucket for row in maybe.distinct().collect()]  # at most 2 ** (MOST_SPLITS + 1)
    return ledger.where(F.col("bucket").isin(NO_BUCKET, *buckets))
