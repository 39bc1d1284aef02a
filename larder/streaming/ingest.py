"""The ingest stream: message log -> validated, de-duplicated, routed tables.

One ``foreachBatch`` query does, per micro-batch:

1. check every record (``operators.ingest.checked``) and write the rejects;
2. per event_id keep the first accepted record by message time: drop records
   that the ledger's record precedes, and let an earlier record that arrives
   later take the place of the landed one;
3. write the raw table, the seven fact tables and the rule alerts;
4. add the batch's figures to the hourly and daily tables and arrival counts,
   take back those of records that lost their place, and write the ledger rows last.

Every sink overwrites its own folder for the batch (``streaming.sinks``), and
the checkpoint replays an uncommitted batch with the same input, so a batch
interrupted at any step -- an executor lost, the driver restarted -- is redone
in full without duplicates or gaps.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import ingest as ops
from larder.operators.catalog import FACT_ORDER
from larder.sources.message_log import spread, stream_messages
from larder.streaming.sinks import (
    ADDITIVE, NO_BUCKET, REBUILT, SINK_SCHEMAS, SinkLayout, bucket_of, index_ids, ledger_of, live_batches, read_batch, read_sink,
    splits_for, up_to, write_batch)


def process_batch(batch: DataFrame, batch_id: int, layout: SinkLayout, run: str, rebuild: bool = False) -> None:
    """Validate, de-duplicate and land one micro-batch (idempotent per run and batch_id).

    ``rebuild`` takes the batch for the whole log: what was landed before is not looked at.
    """
    spark = batch.sparkSession

    def write(df: DataFrame, table: str) -> None:
        write_batch(df, layout, table, run, batch_id)

    def written(table: str) -> DataFrame:
        """This batch's rows of ``table``, as they were written."""
        return read_batch(spark, layout, table, run, batch_id)

    rows = ops.outcome_rows(ops.checked(spread(batch))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write(ops.rejects(rows), "rejects")
        first = ops.first_per_event(ops.accepted(rows))
        seen = spark.createDataFrame([], SINK_SCHEMAS["ledger"]) if rebuild else ledger_of(spark, layout, ops.accepted(rows), (run, batch_id))
        kept = ops.not_preceded(first, seen).drop("msg_value", "reasons").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # In this order a reader of one event type skips the others.
            write(ops.raw_rows(kept).sortWithinPartitions("event_month", "event_type"), "raw_events")
            write(ops.arrival_counts(rows, kept), "arrivals")
            # All that follows reads the columns it needs from the tables just written, not whole records again.
            shared = ops.from_raw(written("raw_events"))
            for table, route in ops.ROUTES.items():
                write(route(shared), table)
            write(ops.rule_alerts(shared), "alerts")
            facts, alerts = {table: written(table) for table in ops.ROUTES}, written("alerts")
            gone = ops.superseded_rows(kept)
            old_places = None if rebuild or gone.isEmpty() else gone.toDF("event_id", "run", "batch_id", "event_month")

            def old(table: str) -> DataFrame:
                """The landed rows whose place this batch's rows take."""
                if old_places is None:
                    return spark.createDataFrame([], SINK_SCHEMAS[table])
                return read_sink(spark, layout, table, keep_parts=True, without=(run, batch_id)).join(old_places, old_places.columns, "left_semi")

            write(ops.demand_hours(facts["fact_demand"], old("fact_demand")), "demand_hours")
            write(ops.alert_hours(alerts, old("alerts")), "alert_hours")
            changes = ops.day_changes(facts, 1).withColumn("anew", F.lit(False))
            if old_places is not None:
                changes = changes.union(ops.day_changes({table: old(table) for table in ops.DAY_SUMS}, -1).withColumn("anew", F.lit(False)))
                left = read_sink(spark, layout, "fact_inventory", keep_parts=True, without=(run, batch_id)).join(old_places, old_places.columns, "left_anti")
                changes = changes.union(ops.stock_again(left, old("fact_inventory")).withColumn("anew", F.lit(True)))
            merge = ops.sum_days if old_places is None else ops.merge_days
            write(merge(changes.withColumn("at", F.lit(time.time_ns()))), "days")
            write(gone, "superseded")
            _write_ledger(ops.ledger_rows(kept), layout, run, batch_id, rebuild)
        finally:
            kept.unpersist()
    finally:
        rows.unpersist()


def _write_ledger(ledger: DataFrame, layout: SinkLayout, run: str, batch_id: int, indexed: bool) -> None:
    """Write the ledger last of all tables; a large one in buckets, after an index of its ids."""
    if indexed:
        write_batch(index_ids(ledger), layout, "known_ids", run, batch_id)
        ledger = ledger.withColumn("bucket", bucket_of(F.col("event_id"), splits_for(ledger.count())))
        ledger = ledger.repartition("event_month", "bucket").sortWithinPartitions("event_month", "bucket", "event_id")
    else:
        ledger = ledger.withColumn("bucket", F.lit(NO_BUCKET))
    write_batch(ledger, layout, "ledger", run, batch_id)


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query when it made this checkpoint."""
    return spark.read.json(f"{checkpoint}/metadata").first().id


def start_ingest(spark: SparkSession, source: str | DataFrame, out_root: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True, checkpoint: str = "_checkpoint"):
    """Start the ingest query; ``source`` is a log path or a streaming DataFrame.

    ``checkpoint`` names the checkpoint's folder under ``out_root``.  A stream
    with a new one adds to the same tables.
    """
    layout = SinkLayout(out_root, checkpoint)
    stream = source if isinstance(source, DataFrame) else stream_messages(spark, source, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, batch_id, layout, checkpoint_id(spark, layout.checkpoint)))
        .option("checkpointLocation", layout.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, source: str | DataFrame, out_root: str,
               max_files_per_trigger: int | None = None, checkpoint: str = "_checkpoint") -> SinkLayout:
    """Process everything available at ``source`` and stop; returns the layout."""
    query = start_ingest(spark, source, out_root, max_files_per_trigger, checkpoint=checkpoint)
    query.awaitTermination()
    return SinkLayout(out_root, checkpoint)


def _replace(spark: SparkSession, layout: SinkLayout, run: str, old: dict[str, int], months: dict[str, list[str]] | None = None) -> None:
    """Let ``run`` take the place of the ``old`` runs up to their batches, and of some months of others."""
    marks = [(name, last, None) for name, last in old.items()] + [(name, None, part) for name, part in (months or {}).items()]
    write_batch(spark.createDataFrame(marks or [(None, None, None)], "old_run string, last_batch long, months array<string>"), layout, "replaced", run, 0)


def backfill(spark: SparkSession, messages: DataFrame, out_root: str) -> SinkLayout:
    """Rebuild all tables of ``out_root`` from the whole log as one batch.

    The rebuilt rows take the place of everything landed before as soon as
    they are complete.  A stream that goes on afterwards, with its old
    checkpoint or a new one, finds the rebuilt ledger and adds to it.
    """
    layout, run = SinkLayout(out_root), f"{REBUILT}{uuid.uuid4().hex[:12]}"
    before = live_batches(spark, layout)
    process_batch(messages, 0, layout, run, rebuild=True)
    _replace(spark, layout, run, before)
    return layout


# How a compacted table's rows are sorted within a month, where not by time.
SORTED_BY = {
    "raw_events": ("event_type", "event_time", "event_id"), "fact_prices": ("product_id", "event_time"),
    "rejects": ("topic", "kafka_partition", "kafka_offset"), "days": ops.DAY_KEY, **ADDITIVE, **FACT_ORDER,
}


def compact_landed(spark: SparkSession, out_root: str) -> SinkLayout:
    """Gather what finished batches landed since the last time, in one folder per table and month.

    Only months in which something changed are rewritten; the files of others stay
    as they are.  No row changes.  A batch that was interrupted stays as it is and is
    redone by its stream, which can go on from its checkpoint.  Run this between
    micro-batches.
    """
    layout, run = SinkLayout(out_root), f"{REBUILT}{uuid.uuid4().hex[:12]}"
    done = live_batches(spark, layout)
    recent = {name: last for name, last in done.items() if not name.startswith(REBUILT)}
    if not recent:
        return layout
    landed = read_sink(spark, layout, "ledger", keep_parts=True).where(up_to(recent)).select("event_month")
    taken = read_sink(spark, layout, "superseded", keep_parts=True).where(up_to(recent)).select("old_month")
    months = [row.event_month for row in landed.union(taken).distinct().collect()]
    for table in SINK_SCHEMAS.keys() - {"superseded", "replaced", "known_ids", "ledger"}:
        rows = read_sink(spark, layout, table, keep_parts=True)
        if "event_month" in rows.columns:
            rows = rows.where(up_to(done) & F.col("event_month").isin(months)).drop("run", "batch_id")
        else:
            rows = rows.where(up_to(recent)).drop("run", "batch_id")
        if table == "days":
            rows = ops.merge_days(rows)
        elif key := ADDITIVE.get(table):
            rows = rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in rows.columns if name not in key))
        order = [name for name in ("event_month", *SORTED_BY.get(table, ("event_time", "event_id"))) if name in rows.columns]
        write_batch(rows.repartitionByRange(*order).sortWithinPartitions(*order), layout, table, run, 0)
    ledger = read_sink(spark, layout, "ledger", keep_parts=True).where(up_to(done) & F.col("event_month").isin(months))
    _write_ledger(ledger.drop("run", "batch_id", "bucket"), layout, run, 0, indexed=True)
    _replace(spark, layout, run, recent, {name: months for name in done if name not in recent})
    return layout
