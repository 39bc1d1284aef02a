"""Tables laid out by month, compaction, catalog seeding and model history."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from larder.operators import catalog, ingest as ops
from larder.plans import ingest_jobs, maintenance, reports
from larder.plans.common import tables
from larder.sources.message_log import log_files, read_messages
from larder.sources.tables import SCHEMAS
from larder.streaming.ingest import backfill, compact_landed, run_ingest
from larder.streaming.sinks import read_sink

from tests.compare import assert_same_rows, spark_rows


def _rows(df):
    return sorted(map(str, df.collect()))


def test_reports_read_the_month_layout(spark, data_dir, tmp_path):
    """Same results as from the flat tables, and only the window's months are read."""
    root, by_month = os.path.join(data_dir, "sf0.01"), str(tmp_path)
    months = {(r.table_name, r.event_month): r for r in maintenance.partition_facts_by_month(spark, root, folder=by_month).collect()}
    for name in catalog.FACT_ORDER:
        flat = tables(spark, root).get(name)
        want = flat.groupBy(F.date_format("event_time", "yyyyMM").alias("month")).agg(
            F.count("*").alias("rows"), F.min("event_time").alias("first"), F.max("event_time").alias("last")).collect()
        assert {(name, r.month): (r.rows, r.first, r.last) for r in want} == {
            key: (r.rows, r.first_event_time, r.last_event_time) for key, r in months.items() if key[0] == name}
        week = flat.where("event_time > timestamp'2026-05-25' and event_time <= timestamp'2026-06-01'").count()
        assert week == sum(r.window_rows for key, r in months.items() if key[0] == name)
        assert _rows(tables(spark, by_month).get(name).drop("event_month")) == _rows(flat)
    for name in ("dim_stores", "dim_products", "dim_suppliers"):
        os.symlink(os.path.join(root, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    for report in (reports.operations_kpis, reports.inventory_latest, reports.forecast_backtest, reports.daily_product_demand):
        assert_same_rows(spark_rows(report(spark, by_month)), spark_rows(report(spark, root)))
    plan = reports.daily_product_demand(spark, by_month)._jdf.queryExecution().toString()
    assert "event_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_ledger_compaction_keeps_replays_out(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = read_messages(spark, root, "topic_messages", "late_messages")
    kept = ops.first_per_event(ops.accepted(ops.checked(log)))
    want = ops.ledger_rows(kept).select("event_id", "event_month", "topic", "kafka_partition", "kafka_offset")
    assert _rows(ingest_jobs.ledger_compaction(spark, root)) == _rows(want)


def test_compaction_changes_no_row(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "odd"), str(tmp_path)
    layout = run_ingest(spark, log_files(root), out)
    tables_of = ("raw_events", "ledger", "fact_demand", "fact_weather", "alerts", "rejects", "arrivals")
    before = {table: _rows(read_sink(spark, layout, table)) for table in tables_of}
    for _ in range(2):
        compact_landed(spark, out)
        assert {table: _rows(read_sink(spark, layout, table)) for table in tables_of} == before
        runs = read_sink(spark, layout, "ledger", keep_parts=True).select("run", "batch_id").distinct().collect()
        assert len(runs) == 1
    backfill(spark, read_messages(spark, root), out)
    assert _rows(read_sink(spark, layout, "raw_events")) == before["raw_events"]


def test_reconciliation_after_a_lost_checkpoint(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = ingest_jobs.ingest_reconciliation(spark, root).collect()
    assert sum(r.accepted for r in rows) == ops.accepted(ops.checked(
        read_messages(spark, root, "topic_messages", "late_messages"))).select("event_id").distinct().count()
    assert all((r.raw_rows, r.fact_rows, r.missing, r.surplus) == (r.accepted, r.accepted, 0, 0) for r in rows)


def test_reconciliation_sees_faults(spark, data_dir):
    log = read_messages(spark, os.path.join(data_dir, "sf0.001"))
    events = ops.first_per_event(ops.accepted(ops.checked(log))).select(
        "event_id", "event_type", F.date_format("event_time", "yyyyMM").alias("event_month"))
    lost, twice = [r.event_id for r in events.orderBy("event_id").limit(2).collect()]
    facts = events.where(F.col("event_id") != lost).union(events.where(F.col("event_id") == twice))
    sums = ops.reconciliation(log, events, facts).agg(F.sum("missing"), F.sum("surplus"), F.sum("fact_rows") - F.sum("raw_rows")).first()
    assert tuple(sums) == (1, 1, 0)


def test_seeding_inserts_absent_keys_only(spark):
    """Made-up catalogs: one key is present, one is offered twice, one differs in case only."""
    schema = SCHEMAS["dim_stores"]
    there = spark.createDataFrame([("a", "old name", *[None] * 6)], schema)
    offered = spark.createDataFrame(
        [("dim_stores", key, f"new {key}", "Kiel", None) for key in ("a", "b", "b", "A")] + [("dim_suppliers", "c", "c", None, None)],
        "catalog string, id string, name string, city string, supplier_id string")
    new = catalog.seed_catalog(catalog.seed_rows_of(offered, "dim_stores", schema), there, "store_id")
    assert new.schema == schema
    assert sorted((r.store_id, r.store_name, r.city) for r in new.collect()) == [("A", "new A", "Kiel"), ("b", "new b", "Kiel")]
    suppliers = catalog.seed_rows_of(offered, "dim_suppliers", SCHEMAS["dim_suppliers"]).collect()
    assert [(r.supplier_id, r.supplier_name) for r in suppliers] == [("c", "c")]


def test_passes_accumulate_and_replace_themselves(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    last = datetime(2026, 5, 18, tzinfo=timezone.utc)
    passes = [last, last - timedelta(weeks=2), last - timedelta(weeks=1), last]
    history = reports.model_outputs_history(spark, root, passes).collect()
    assert len({(r.product_id, r.store_id, r.generated_at) for r in history}) == len(history)
    assert _rows(reports.model_outputs_history(spark, root, passes[::-1])) == sorted(map(str, history))
    series = {}
    for r in sorted(history, key=lambda r: r.generated_at):
        assert r.previous_demand == series.get((r.product_id, r.store_id))
        series[r.product_id, r.store_id] = r.predicted_demand
    assert len({r.generated_at for r in history}) == 3
