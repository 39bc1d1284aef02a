"""Compaction, the index of known ids and the hourly rollups, on made-up records."""

import glob
import os

from pyspark.sql import functions as F

from larder.streaming.ingest import compact_landed, process_batch
from larder.streaming import sinks
from larder.streaming.sinks import REBUILT, SinkLayout, ledger_of, read_sink

from tests.test_events import IDS, _ids, envelope, log


def landed(spark, layout, table):
    return sorted(map(str, read_sink(spark, layout, table).collect()))


def files(root):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{root}/*/run={REBUILT}*/**/event_month=202603/**/*.parquet", recursive=True)}


def demand(ids, month, quantity=60.0):
    return [envelope("demand_signals", dict(IDS, quantity=quantity), event_id=i, event_time=f"2026-{month}-10T0{n % 3}:30:00Z") for n, i in enumerate(ids)]


def rollups(spark, layout):
    """Both rollups beside the same counts over all landed rows."""
    hour = F.date_trunc("hour", "event_time")
    added = read_sink(spark, layout, "demand_hours").groupBy("product_id", "hour").agg(F.sum("units"), F.sum("events").alias("n")).where("n > 0")
    whole = read_sink(spark, layout, "fact_demand").groupBy("product_id", hour).agg(F.sum("quantity"), F.count("*"))
    fired = read_sink(spark, layout, "alert_hours").groupBy("hour", "alert_type").agg(F.sum("alerts").alias("n"), F.sum("high")).where("n > 0")
    alerts = read_sink(spark, layout, "alerts").groupBy(hour, "alert_type").agg(F.count("*"), F.count_if(F.col("severity") == "high"))
    return [sorted(map(tuple, table.collect())) for table in (added, whole, fired, alerts)]


def test_compaction_replays_and_rollups(spark, tmp_path):
    ids, layout = _ids(40), SinkLayout(str(tmp_path))
    process_batch(log(spark, demand(ids[:20], "03")), 0, layout, "a")
    process_batch(log(spark, demand(ids[20:30], "04"), topic="u"), 1, layout, "a")
    before = {table: landed(spark, layout, table) for table in ("raw_events", "ledger", "fact_demand", "alerts")}
    compact_landed(spark, layout.root)
    assert {table: landed(spark, layout, table) for table in before} == before
    old_files = files(layout.root)
    assert old_files

    # Replays of a compacted month, in other months and with other content, and new events of April.
    process_batch(log(spark, demand(ids[:5], "05", 1.0) + demand(ids[30:], "04"), topic="v"), 2, layout, "a")
    assert read_sink(spark, layout, "ledger").count() == 40
    compact_landed(spark, layout.root)
    assert files(layout.root) == old_files  # March is left alone
    assert len(landed(spark, layout, "raw_events")) == len(landed(spark, layout, "fact_demand")) == 40
    added, whole, fired, alerts = rollups(spark, layout)
    assert added == whole and fired == alerts and len(alerts) == 6

    # Earlier records of compacted events arrive last: they take the landed rows' place, in another month.
    early = log(spark, demand(ids[:3], "02", 10.0), topic="w").withColumn("msg_time", F.col("msg_time") - F.expr("interval 1 day"))
    for _ in range(2):  # the batch is retried
        process_batch(early, 3, layout, "a")
    for _ in range(2):
        added, whole, fired, alerts = rollups(spark, layout)
        assert added == whole and fired == alerts
        assert read_sink(spark, layout, "ledger").count() == len(landed(spark, layout, "fact_demand")) == 40
        assert read_sink(spark, layout, "fact_demand").where("quantity = 10").count() == 3
        compact_landed(spark, layout.root)
    runs = len(glob.glob(f"{layout.root}/ledger/run={REBUILT}*"))
    compact_landed(spark, layout.root)  # nothing new, nothing written
    assert len(glob.glob(f"{layout.root}/ledger/run={REBUILT}*")) == runs == 3


def test_new_ids_open_hardly_any_of_a_large_ledger(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "BUCKET_ROWS", 50)
    layout = SinkLayout(str(tmp_path))
    ids = [f"{n:08x}-0000-4000-8000-000000000000" for n in range(6000)]
    process_batch(log(spark, demand(ids, "03")), 0, layout, "a")
    compact_landed(spark, layout.root)
    new = spark.createDataFrame([(f"{n:08x}-1111-4000-8000-000000000000",) for n in range(300)], "event_id string")
    assert ledger_of(spark, layout, new).count() < 0.05 * len(ids)
    some = spark.createDataFrame([(ids[7],), (ids[4000],)], "event_id string")
    found = ledger_of(spark, layout, some)
    assert found.join(some, "event_id").count() == 2 and found.count() < 0.05 * len(ids)
