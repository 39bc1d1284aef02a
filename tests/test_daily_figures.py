"""Daily figures that the stream keeps up to date, against the same figures over all landed facts.  All records are made up."""

import random

from pyspark.sql import functions as F

from larder.operators import ingest as ops
from larder.streaming.ingest import compact_landed, process_batch
from larder.streaming.sinks import SinkLayout, read_sink

from tests.test_events import _ids, envelope, log


def records(rng, ids):
    out = []
    for i in ids:
        kind = rng.choice(["orders", "demand_signals", "inventory", "inventory", "deliveries", "waste"])
        payload = {"store_id": rng.choice("ab"), "product_id": "p", "quantity": rng.randint(0, 9), "unit_price": 2, "unit_cost": 1,
                   "requested_quantity": rng.choice([0, 5]), "delivered_quantity": 3, "lost_sales_quantity": 1}
        out.append(envelope(kind, payload, event_id=i, event_time=f"2026-0{rng.randint(3, 4)}-0{rng.randint(1, 2)}T{rng.randint(10, 20)}:00:00Z"))
    return out


def summary(spark, changes):
    dims = [spark.createDataFrame([("a-new", "a")], f"{kind}_id string, legacy_{kind}_id string") for kind in ("store", "product")]
    return sorted(map(tuple, ops.daily_summary(changes, *dims).collect()))


def test_figures_follow_replays_and_earlier_records(spark, tmp_path):
    rng, ids, layout = random.Random(8), _ids(60), SinkLayout(str(tmp_path))
    batches = [log(spark, records(rng, ids[:40])),
               log(spark, records(rng, ids[30:]), topic="u"),  # ten replays with other content
               log(spark, records(rng, ids[:25]), topic="v").withColumn("msg_time", F.col("msg_time") - F.expr("interval 1 day"))]  # earlier records
    for number, batch in enumerate(batches):
        process_batch(batch, number, layout, "a")
        if number == 1:
            compact_landed(spark, layout.root)
    facts = {table: read_sink(spark, layout, table) for table in ops.DAY_SUMS}
    want = summary(spark, ops.day_changes(facts, 1).withColumns({"anew": F.lit(False), "at": F.lit(0).cast("long")}))
    assert summary(spark, read_sink(spark, layout, "days")) == want
    assert {row[1] for row in want} == {"a-new", "b"} and sum(row[3] for row in want) == facts["fact_orders"].count()
