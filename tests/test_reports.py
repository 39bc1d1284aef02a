"""KPI literals, prompt answering and the stream reports."""

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import Row
from pyspark.sql import functions as F

from larder.operators import kpi
from larder.operators import prompts as P
from larder.plans import ingest_jobs, questions, reports
from larder.sources.message_log import read_messages
from larder.streaming.ingest import backfill
from larder.streaming.sinks import read_sink

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def test_inventory_status_literals(spark):
    t = AS_OF - timedelta(hours=1)
    inv = spark.createDataFrame(
        [("e1", t, "s1", "p1", 9.0, 5.0, 1.0, None), ("e2", t, "s2", "p1", 0.0, 4.0, 1.0, None),
         ("e3", t, "s3", "p1", 3.0, 4.0, 1.0, None), ("e4", t, "s4", "p1", 30.0, 4.0, 1.0, None)],
        "event_id string, event_time timestamp, store_id string, product_id string, quantity double, "
        "reorder_point double, safety_stock double, recommended_order_quantity double",
    )
    row = kpi.inventory_status(inv, AS_OF).first()
    assert (row.total, row.low_stock, row.stockout_rate) == (4, 2, 0.25)


def test_supplier_kpis_literals(spark):
    e = AS_OF
    dl = spark.createDataFrame(
        [("d1", e, "sup", "s", "p", 40.0, 10.0, e, e, "delivered", "simulator_v2"),
         ("d2", e, "sup", "s", "p", 8.0, 6.0, e, e + timedelta(seconds=1), "delivered", "simulator_v2")],
        "event_id string, event_time timestamp, supplier_id string, store_id string, product_id string, "
        "ordered_quantity double, delivered_quantity double, expected_delivery_time timestamp, "
        "actual_delivery_time timestamp, status string, source string",
    )
    row = kpi.supplier_kpis(dl).first()
    assert (row.deliveries, row.on_time_rate, row.fill_rate) == (2, 0.5, 0.3333)


def _questions(spark, *prompts):
    rows = [(n, AS_OF, prompt) for n, prompt in enumerate(prompts)]
    return P.validate(spark.createDataFrame(rows, "prompt_id bigint, asked_at timestamp, prompt string"))


def _context(**facts):
    """A record of facts with only the given reports filled; made up for the test."""
    empty = {report: [] for report, _ in P.REPORTS.values()} | {"overview": Row(orders=0), "operational_kpis_7d": Row(waste_units=0.0)}
    return P.write_sections(Row(**(empty | facts)))


def test_answers_come_from_the_facts_of_their_topics(spark):
    sold = [Row(product_id=f"juice{n}", units_7d=90.5 - n) for n in range(10)]
    low = [Row(store_id="north", product_id="bread", quantity=1.0, recommended_order_quantity=7.0)]
    written = _context(demand_top_7d=sold, low_inventory=low, overview=Row(orders=12))
    asked = _questions(spark, "Which demand is up?", "stock and DEMAND", "rain?", "hi", " ", "x" * 2001)
    got = {row.prompt_id: row for row in P.answers(asked, written).collect()}
    assert [got[n].answered for n in range(6)] == [True, True, False, True, False, False]
    assert all(f"juice{n}, units 7d {90.5 - n}" in got[0].answer for n in range(10)) and "bread" not in got[0].answer
    assert "juice0" in got[1].answer and "order 7 units" in got[1].answer
    assert got[2].answer == P.NO_FACTS and "orders 12" in got[3].answer
    plan = P.answers(asked, written)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    shown = {(row.prompt_id, row.topic): (len(row.lines), row.has_facts) for row in P.sections(P.route(asked), written).collect()}
    assert shown[1, "inventory"] == (2, True) and shown[2, "weather"] == (0, False) and shown[0, "demand"] == (10, True)


def test_question_context_holds_the_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    row = questions.question_context(spark, root).first()
    assert row.overview == reports.context_counters(spark, root).first()
    want = [tuple(r)[1:] for r in reports.low_inventory_top(spark, root).orderBy("rank").collect()]
    assert [tuple(r) for r in row.low_inventory] == want
    times = [alert.event_time for alert in row.recent_alerts]
    assert times == sorted(times, reverse=True) and len(times) == 20


def test_prompt_validation_trims_unicode_space(spark):
    prompts = spark.createDataFrame(
        [(1, AS_OF, " \t\n "), (2, AS_OF, "  Stock?  "), (3, AS_OF, "x" * 2001)],
        "prompt_id bigint, asked_at timestamp, prompt string",
    )
    rows = {r.prompt_id: r for r in P.validate(prompts).collect()}
    assert rows[1].status == "empty"
    assert (rows[2].cleaned, rows[2].status) == ("Stock?", "ok")
    assert rows[3].status == "too_long"


def test_prompt_topics_route_georgian_and_fallback(spark):
    prompts = spark.createDataFrame(
        [(1, AS_OF, "რა მარაგი დარჩა მაღაზიებში?"), (2, AS_OF, "hello"), (3, AS_OF, "SUPPLIER Weather")],
        "prompt_id bigint, asked_at timestamp, prompt string",
    )
    got = sorted((r.prompt_id, r.topic, r.position) for r in P.route(P.validate(prompts)).collect())
    assert got == [(1, "inventory", 3), (2, "alerts", 2), (2, "overview", 1), (3, "supplier", 1), (3, "weather", 6)]


def test_stream_reports_match_backfill(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    layout = backfill(spark, read_messages(spark, root), str(tmp_path / "b"))
    demand = read_sink(spark, layout, "fact_demand")
    want = {
        (r.product_id, r.hour): (round(r.units, 6), r.events)
        for r in demand.groupBy("product_id", F.date_trunc("hour", "event_time").alias("hour"))
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("events")).collect()
    }
    got = {(r.product_id, r.hour): (round(r.units, 6), r.events)
           for r in ingest_jobs.hourly_demand_stream(spark, root).collect()}
    assert got == want
    alerts = read_sink(spark, layout, "alerts")
    want_alerts = Counter()
    for r in alerts.collect():
        want_alerts[(r.event_time.replace(minute=0, second=0, microsecond=0), r.alert_type)] += 1
    got_alerts = {(r.hour, r.alert_type): r.alerts for r in ingest_jobs.alert_counts_stream(spark, root).collect()}
    assert got_alerts == dict(want_alerts)


def test_approx_daily_events_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    from larder.operators import ingest as ops

    accepted = ops.accepted(ops.checked(read_messages(spark, root)))
    exact = {
        (r.event_type, r.day): r.n
        for r in accepted.groupBy("event_type", F.to_date("event_time").alias("day"))
        .agg(F.count_distinct("event_id").alias("n")).collect()
    }
    approx = {(r.event_type, r.day): r.approx_events for r in ingest_jobs.approx_daily_events(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] and approx[k] > 0 for k in exact)


def test_answers_cover_every_prompt(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    answers = questions.prompt_answers(spark, root)
    prompts = spark.read.parquet(os.path.join(root, "prompts.parquet"))
    assert answers.count() == prompts.count()
    assert answers.where(F.col("answer").isNull()).count() == 0
