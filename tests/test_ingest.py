"""The ingest jobs against a record-at-a-time Python version of the contract."""

import json
import os
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.sources.message_log import read_messages
from larder.streaming.ingest import backfill, run_ingest
from larder.streaming.sinks import SinkLayout, read_sink

from tests import brute_ingest as brute


def _records(root):
    table = pq.read_table(os.path.join(root, "topic_messages.parquet")).to_pylist()
    out = []
    for r in table:
        t = r["msg_time"].astimezone(timezone.utc).replace(tzinfo=None)
        out.append((r["topic"], r["kafka_partition"], r["kafka_offset"], r["msg_value"], t))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_dir, tmp_path_factory):
    root = os.path.join(data_dir, request.param)
    layout = backfill(spark, read_messages(spark, root), str(tmp_path_factory.mktemp("backfill")))
    return root, layout


def test_rejects_match_contract(spark, landed):
    root, layout = landed
    expected, _ = brute.run(_records(root))
    got = {
        (r.topic, r.kafka_partition, r.kafka_offset): list(r.reasons)
        for r in read_sink(spark, layout, "rejects").collect()
    }
    assert got == expected


def test_raw_rows_match_contract(spark, landed):
    root, layout = landed
    _, kept = brute.run(_records(root))
    rows = {r.event_id: r for r in read_sink(spark, layout, "raw_events").collect()}
    assert set(rows) == set(kept)
    for event_id, (rec, env, event_time) in kept.items():
        got = rows[event_id]
        want = brute.raw_row(event_id, rec, env, event_time)
        assert (got.topic, got.kafka_partition, got.kafka_offset) == rec[:3]
        for key, value in want.items():
            assert getattr(got, key) == value, (event_id, key)
        assert json.loads(got.payload) == env["payload"]


def test_alerts_match_rules(spark, landed):
    root, layout = landed
    _, kept = brute.run(_records(root))
    raw = {r.event_id: r.asDict() for r in read_sink(spark, layout, "raw_events").collect()}
    want = set()
    for event_id, (rec, env, event_time) in kept.items():
        for alert_type in brute.alerts(env, raw[event_id]):
            want.add((event_id, alert_type))
    alerts = read_sink(spark, layout, "alerts").collect()
    assert {(a.event_id, a.alert_type) for a in alerts} == want
    assert len({a.alert_id for a in alerts}) == len(alerts)


def test_ledger_is_one_row_per_kept_event(spark, landed):
    _, layout = landed
    ledger = read_sink(spark, layout, "ledger")
    raw = read_sink(spark, layout, "raw_events")
    assert ledger.count() == ledger.select("event_id").distinct().count() == raw.count()
    assert ledger.join(raw, ["event_id", "topic", "kafka_partition", "kafka_offset"], "left_anti").count() == 0


def test_demand_route_defaults(spark, landed):
    root, layout = landed
    _, kept = brute.run(_records(root))
    demand = {r.event_id: r for r in read_sink(spark, layout, "fact_demand").collect()}
    for event_id, (rec, env, _) in kept.items():
        if env["event_type"] != "demand_signals":
            assert event_id not in demand
            continue
        p = env["payload"]
        row = demand[event_id]
        q = float(p.get("quantity", 0.0))
        assert row.quantity == q
        assert row.requested_quantity == (float(p["requested_quantity"]) if "requested_quantity" in p else q)
        assert row.lost_sales_quantity == float(p.get("lost_sales_quantity", 0.0))
        assert row.promotion == (1 if p.get("promotion") else 0)


def _split_log(spark, root, out_dir, parts=4):
    """Write the log as ``parts`` files in msg_time order (an arriving stream)."""
    log = read_messages(spark, root)
    bounds = log.select(F.percentile_approx("msg_time", [i / parts for i in range(1, parts)]).alias("b")).first().b
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("msg_time") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("msg_time") <= F.lit(edges[i + 1]))
        log.where(cond).coalesce(1).write.parquet(f"{out_dir}/part={i}")
    return [f"{out_dir}/part={i}" for i in range(parts)]


def test_stream_in_batches_with_restart_equals_backfill(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    parts = _split_log(spark, root, str(tmp_path / "split"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out = str(tmp_path / "stream")
    # First run sees two files, the second run (a restart from the checkpoint) all four.
    for i, part in enumerate(parts):
        os.symlink(part, incoming / f"log{i}")
        if i in (1, 3):
            run_ingest(spark, str(incoming) + "/*", out, max_files_per_trigger=1)
    stream_raw = read_sink(spark, SinkLayout(out), "raw_events")
    batch = backfill(spark, read_messages(spark, root), str(tmp_path / "batch"))
    batch_raw = read_sink(spark, batch, "raw_events")
    assert stream_raw.count() == batch_raw.count()
    assert stream_raw.exceptAll(batch_raw).count() == 0
