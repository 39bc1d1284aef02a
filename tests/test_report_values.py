"""Values of reports over landed events, alerts and model outputs, on made-up rows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from larder.operators import kpi
from larder.plans import common, ingest_jobs, reports
from larder.streaming.sinks import read_sink

from tests.test_events import IDS, _ids, envelope, log

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
ALERTS = "alert_id string, event_time timestamp, alert_type string, severity string, store_id string, product_id string, supplier_id string, message string"


def alerts(spark, *rows):
    """Rows of (hours before the end, type, severity)."""
    return spark.createDataFrame([(f"a{n}", AS_OF - timedelta(hours=hours), kind, severity, "s", "p", "x", "m")
                                  for n, (hours, kind, severity) in enumerate(rows)], ALERTS)


def test_overview_and_counters(spark):
    arrivals = spark.createDataFrame([("t", 10, 2, 3), ("u", 5, 0, 0), ("t", 1, 0, 1)], "topic string, records long, rejected long, replays long")
    stock = spark.createDataFrame([(0.0, 2.0), (1.0, 2.0), (2.0, 2.0), (9.0, 2.0), (9.0, 2.0), (9.0, 2.0)], "quantity double, safety_stock double")
    fired = alerts(spark, (0, "fill_rate", "high"), (23.9, "fill_rate", "high"), (24, "fill_rate", "high"), (-1, "fill_rate", "high"))
    assert tuple(kpi.overview_counts(arrivals, spark.range(7), stock, fired, AS_OF).first()) == (10, 7, 6, 2, 0.1667, 2)
    assert tuple(kpi.context_counters(arrivals, spark.range(7), fired, AS_OF).first()) == (10, 7, 2)
    assert kpi.overview_counts(arrivals.limit(0), spark.range(0), stock.limit(0), fired, AS_OF).first()[:5] == (0, 0, 0, 0, 0.0)


def test_risk_summary(spark, data_dir):
    t = common.tables(spark, f"{data_dir}/sf0.001")
    dims = (t.dim_stores, t.dim_products, t.dim_suppliers)
    row = kpi.risk_summary(alerts(spark, (3, "demand_spike", "medium"), (1, "supplier_delay", "high"), (2, "stockout_risk", "high")), *dims, AS_OF, n=2).first()
    assert row.system_status == "critical" and [r.type for r in row.top_risks] == ["supplier_delay", "stockout_risk"]
    assert [r.type for r in row.supplier_risks] == ["supplier_delay"] and row.demand_anomalies == []
    assert tuple(row.recommended_actions[0]) == (
        "supplier_delay", "s", "p", "high", "x", "supplier_delay detected from live operational events.",
        "Review current stock and expedite replenishment where needed.")
    calm = kpi.risk_summary(alerts(spark, (3, "demand_spike", "medium")), *dims, AS_OF).first()
    assert calm.system_status == "warning" and [r.type for r in calm.demand_anomalies] == ["demand_spike"]
    assert kpi.risk_summary(alerts(spark, (3, "x", "high")).limit(0), *dims, AS_OF).first().system_status == "healthy"


def test_alert_is_found_in_any_case(spark, data_dir):
    t = common.tables(spark, f"{data_dir}/sf0.001")
    table = alerts(spark, (1, "x", "high"), (2, "y", "high"), (3, "z", "high")).withColumn(
        "alert_id", F.element_at(F.array(*map(F.lit, ("ab-1", "AB-2", "aB-3"))), F.substring("alert_id", 2, 1).cast("int") + 1))
    find = lambda alert: [row.type for row in kpi.alert_lookup(table, t.dim_stores, t.dim_products, t.dim_suppliers, alert).collect()]
    assert [find("AB-1"), find("ab-2"), find("Ab-3"), find("ab-4"), find("x'"), find(None), find("")] == [["x"], ["y"], ["z"], [], [], [], []]


def test_tables_outlast_an_application(spark, tmp_path):
    """Landed events and model passes stay in the named folder; a rebuild keeps the events of all log files."""
    root, ids = tmp_path / "in", _ids(3)
    demand = [(f"d{n}", AS_OF - timedelta(days=n, hours=1), "s1", "p1", 10.0 + n, None, None, None) for n in range(20)]
    spark.createDataFrame(demand, "event_id string, event_time timestamp, store_id string, product_id string, quantity double, requested_quantity double, "
                                  "lost_sales_quantity double, promotion smallint").write.parquet(str(root / "fact_demand.parquet"))
    stores = "store_id string, store_name string, city string, region string, latitude double, longitude double, store_type string, legacy_store_id string"
    spark.createDataFrame([("one", "n", "c", "r", 1.0, 1.0, "t", "s1")], stores).write.parquet(str(root / "dim_stores.parquet"))
    log(spark, [envelope("orders", dict(IDS, quantity=1), event_id=i) for i in ids[:2]]).write.parquet(str(root / "topic_messages.parquet"))
    spark.conf.set("spark.larder.tables", str(tmp_path / "tables"))
    try:
        layout = common.ingest_layout(spark, str(root))
        assert layout.root.startswith(str(tmp_path / "tables")) and spark.sparkContext.applicationId not in layout.root
        log(spark, [envelope("orders", dict(IDS, quantity=2), event_id=i) for i in ids[1:]], topic="u").write.parquet(str(root / "topic_messages_2.parquet"))
        assert ingest_jobs.ingest_batch_backfill(spark, str(root)).count() == 3
        assert read_sink(spark, layout, "raw_events").count() == 3
        assert ingest_jobs.ingest_raw_events(spark, str(root)).count() == 3

        week = AS_OF - timedelta(days=7)
        reports.model_run(spark, str(root), week)
        found = reports.product_forecast(spark, str(root), "p1", AS_OF).collect()
        assert [tuple(row)[:2] for row in found] == [("one", 13.0)] and 0 <= found[0].anomaly_score <= 1
        assert spark.read.parquet(f"{common.derived_folder(spark, 'models', str(root))}/model_outputs").count() == 2
    finally:
        spark.conf.unset("spark.larder.tables")
