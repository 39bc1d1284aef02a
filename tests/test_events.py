"""Contract checks, rule thresholds and replays on records built here.

All records below are made up for the tests.
"""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from larder.operators import ingest as ops
from larder.sources.message_log import MESSAGE_SCHEMA
from larder.streaming.ingest import backfill, run_ingest
from larder.streaming.sinks import SinkLayout, read_sink

T0 = datetime(2026, 5, 1, 12, 0, tzinfo=timezone.utc)
UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def envelope(event_type, payload, event_id=UUID, **extra):
    env = {"event_type": event_type, "event_time": "2026-05-01T10:00:00.123456+00:00", "payload": payload}
    if event_id is not None:
        env["event_id"] = event_id
    env.update(extra)
    return json.dumps(env)


def log(spark, values, topic="t"):
    rows = [(topic, 0, i, None, v, T0.replace(second=i % 60)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def reasons_of(spark, values):
    checked = ops.checked(log(spark, values))
    return [list(r.reasons) for r in checked.orderBy("kafka_offset").collect()]


IDS = {"store_id": "s1", "product_id": "p1"}


def test_reject_reasons(spark):
    values = [
        None,
        "",
        "not json",
        '{"event_type": "orders"',
        '"just a string"',
        envelope("Orders", dict(IDS, quantity=1)),
        envelope("orders", {"store_id": "", "product_id": "p1"}),
        envelope("orders", {"product_id": "p1"}),
        envelope("orders", {"store_id": None, "product_id": "p1"}),
        envelope("orders", dict(IDS, quantity=True)),
        envelope("orders", dict(IDS, quantity="7")),
        envelope("orders", dict(IDS, quantity=None)),
        envelope("orders", dict(IDS, quantity=-1)),
        envelope("orders", dict(IDS, quantity=float("nan"))),
        envelope("orders", dict(IDS, quantity=1), event_id="not-a-uuid"),
        envelope("orders", dict(IDS, quantity=1), event_id=None, event_time="yesterday"),
        envelope("weather_observation", {"latitude": 50.1, "longitude": 8.6}),
        envelope("weather_observation", {"city": "Köln", "latitude": "50.9", "longitude": 6.9}),
        envelope("inventory", {"quantity": 2}),
    ]
    assert reasons_of(spark, values) == [
        ["not_json"],
        ["not_json"],
        ["not_json"],
        ["not_json"],
        ["bad_envelope", "bad_event_type", "missing_ids"],
        ["bad_event_type"],
        ["missing_ids"],
        ["missing_ids"],
        ["missing_ids"],
        ["bad_number"],
        ["bad_number"],
        ["bad_number"],
        ["bad_number"],
        ["bad_number"],
        ["bad_event_id"],
        ["bad_event_time"],
        ["missing_city"],
        ["missing_city"],
        ["missing_ids"],
    ]


def test_accepted_id_forms_and_defaults(spark):
    forms = [UUID.upper(), "{" + UUID + "}", UUID.replace("-", ""), "urn:uuid:" + UUID]
    values = [envelope("orders", dict(IDS, quantity=1), event_id=f) for f in forms]
    values.append(envelope("orders", dict(IDS), event_id=None, event_time=None) .replace(', "event_time": null', ""))
    rows = ops.checked(log(spark, values)).orderBy("kafka_offset").collect()
    assert all(r.reasons == [] for r in rows)
    assert {r.event_id for r in rows[:4]} == {UUID}
    assert rows[0].event_time == datetime(2026, 5, 1, 10, 0, 0, 123000)
    import hashlib

    h = hashlib.md5(b"t:0:4").hexdigest()
    assert rows[4].event_id == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    assert rows[4].event_time == T0.replace(second=4, tzinfo=None)


def test_repeated_keys_give_one_value(spark, tmp_path):
    """The payload's text and the columns come from the same, last value."""
    payload = '{"store_id": "s", "product_id": "p", "quantity": 1, "quantity": 2}'
    value = '{"event_type": "orders", "payload": {"quantity": 9}, "payload": %s}' % payload
    row = read_sink(spark, backfill(spark, log(spark, [value]), str(tmp_path)), "raw_events").first()
    assert row.quantity == 2 and json.loads(row.payload) == {"store_id": "s", "product_id": "p", "quantity": 2}


def test_offset_time_is_converted_to_utc(spark):
    value = envelope("orders", dict(IDS), event_time="2026-05-01T12:00:00.5+02:00")
    row = ops.checked(log(spark, [value])).first()
    assert row.event_time == datetime(2026, 5, 1, 10, 0, 0, 500000)


def _alerts(spark, values, tmp):
    layout = backfill(spark, log(spark, values), tmp)
    return sorted((r.event_id, r.alert_type) for r in read_sink(spark, layout, "alerts").collect())


def _ids(n):
    return [f"00000000-0000-4000-8000-{i:012d}" for i in range(n)]


def test_rule_thresholds_are_strict(spark, tmp_path):
    i = _ids(8)
    values = [
        envelope("inventory", dict(IDS, quantity=5, safety_stock=5), event_id=i[0]),
        envelope("inventory", dict(IDS, quantity=1, safety_stock=5), event_id=i[1]),
        envelope("demand_signals", dict(IDS, quantity=55), event_id=i[2]),
        envelope("demand_signals", dict(IDS, quantity=55.01), event_id=i[3]),
        envelope("deliveries", dict(IDS, ordered_quantity=100, delivered_quantity=85), event_id=i[4]),
        envelope("deliveries", dict(IDS, ordered_quantity=100, delivered_quantity=100,
                                    expected_delivery_time="2026-05-01T00:00:00+00:00",
                                    actual_delivery_time="2026-05-01T12:00:00+00:00"), event_id=i[5]),
        envelope("deliveries", dict(IDS, ordered_quantity=100, delivered_quantity=50,
                                    expected_delivery_time="2026-05-01T00:00:00+00:00",
                                    actual_delivery_time="2026-05-01T12:00:01+00:00"), event_id=i[6]),
        envelope("deliveries", dict(IDS), event_id=i[7]),
    ]
    assert _alerts(spark, values, str(tmp_path)) == sorted([
        (i[1], "stockout_risk"),
        (i[3], "demand_spike"),
        (i[6], "fill_rate"),
        (i[6], "supplier_delay"),
        (i[7], "fill_rate"),
    ])


def test_replays_within_and_across_batches(spark, tmp_path):
    first = envelope("orders", dict(IDS, quantity=1))
    other = envelope("orders", dict(IDS, quantity=2), event_id=_ids(1)[0])
    batch1 = log(spark, [first, first, other])
    batch2 = log(spark, [first]).withColumn("kafka_offset", F.col("kafka_offset") + 10)
    src = tmp_path / "log"
    batch1.coalesce(1).write.parquet(str(src / "a"))
    out = str(tmp_path / "out")
    run_ingest(spark, str(src) + "/*", out, max_files_per_trigger=1)
    batch2.coalesce(1).write.parquet(str(src / "b"))
    run_ingest(spark, str(src) + "/*", out, max_files_per_trigger=1)
    raw = read_sink(spark, SinkLayout(out), "raw_events").collect()
    assert sorted(r.event_id for r in raw) == sorted([UUID, _ids(1)[0]])
    kept = [r for r in raw if r.event_id == UUID][0]
    assert kept.kafka_offset == 0
    ledger = read_sink(spark, SinkLayout(out), "ledger")
    assert ledger.count() == 2


def test_retried_batch_does_not_drop_its_own_events(spark, tmp_path):
    from larder.streaming.ingest import process_batch

    layout = SinkLayout(str(tmp_path))
    batch = log(spark, [envelope("orders", dict(IDS, quantity=1))])
    process_batch(batch, 0, layout, "a")
    process_batch(batch, 0, layout, "a")  # the same batch again, as after a crash before commit
    assert read_sink(spark, layout, "fact_orders").count() == 1
    assert read_sink(spark, layout, "ledger").count() == 1


def test_new_checkpoint_adds_to_what_a_backfill_landed(spark, tmp_path):
    """Twenty events are rebuilt, a stream with a new checkpoint reads them again and one more."""
    kinds = ["orders", "inventory", "demand_signals", "prices", "waste"]
    values = [envelope(kinds[n % 5], dict(IDS, quantity=n), event_id=i) for n, i in enumerate(_ids(21))]
    tables, src = str(tmp_path / "tables"), tmp_path / "log"
    for _ in range(2):  # a second backfill replaces the first
        layout = backfill(spark, log(spark, values[:20]), tables)
    assert read_sink(spark, layout, "raw_events").count() == 20
    log(spark, values).coalesce(1).write.parquet(str(src / "a"))
    run_ingest(spark, str(src) + "/*", tables)
    for table, n in {"raw_events": 21, "ledger": 21, "fact_orders": 5, "fact_inventory": 4, "fact_prices": 4}.items():
        assert read_sink(spark, layout, table).count() == n, table


def test_log_in_reverse_order_gives_the_same_rows(spark, tmp_path):
    """An event's first record by message time stays, also when it arrives last."""
    ids = _ids(4)
    values = [envelope("demand_signals", dict(IDS, quantity=50 + n), event_id=ids[n % 4], event_time=f"2026-05-0{1 + n % 3}T12:00:00Z") for n in range(12)]
    whole, src, out = log(spark, values), tmp_path / "log", str(tmp_path / "stream")
    want = backfill(spark, whole, str(tmp_path / "batch"))
    for n in (2, 1, 0):
        whole.where((F.col("kafka_offset") >= 4 * n) & (F.col("kafka_offset") < 4 * n + 4)).coalesce(1).write.parquet(str(src / f"part{n}"))
        run_ingest(spark, str(src) + "/*", out)
    for table in ("raw_events", "fact_demand", "alerts", "ledger"):
        got = read_sink(spark, SinkLayout(out), table)
        assert sorted(map(str, got.collect())) == sorted(map(str, read_sink(spark, want, table).collect())), table
    sums = [read_sink(spark, at, "arrivals").groupBy("topic", "day").agg(
        *(F.sum(c) for c in ("records", "rejected", "replays", "late"))).collect() for at in (SinkLayout(out), want)]
    assert sorted(sums[0]) == sorted(sums[1])


def test_envelope_is_strict(spark):
    """Made-up records at the edge of JSON and ISO-8601."""
    good = envelope("orders", dict(IDS, quantity=1))
    times = {"12:30": None, "2026-5-1 7:3:2": None, "2026-05-01T10:00:00 Europe/Berlin": None, "2026-05-01T10:00:00Europe/Berlin": None,
             "20260501T100000Z": datetime(2026, 5, 1, 10), "2026-05-01 10:00+0200": datetime(2026, 5, 1, 8), "2026-05-01": datetime(2026, 5, 1),
             "2026-02-30T00:00:00Z": None, "2026-05-01T10:00:00.123456789Z": datetime(2026, 5, 1, 10, 0, 0, 123000)}
    assert reasons_of(spark, [good + tail for tail in ("] junk {{", ", 1] x", "}", "]", ",", "\n", ", " + good)]) == [["not_json"]] * 5 + [[], ["not_json"]]
    values = [good + " x", good + good, good + "  ", good.replace("{", '{"source": "a", ', 1), "", "[]"]
    rows = ops.checked(log(spark, values + [envelope("orders", dict(IDS), event_time=time) for time in times])).orderBy("kafka_offset").collect()
    assert [row.reasons[:1] for row in rows[:6]] == [["not_json"], ["not_json"], [], [], ["not_json"], ["bad_envelope"]]
    for row, (text, want) in zip(rows[6:], times.items()):
        assert (row.reasons, row.event_time) == (([], want) if want else (["bad_event_time"], None)), text
