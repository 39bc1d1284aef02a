"""How a batch is landed: each record is checked once, and later tables come from the raw table."""

from larder.operators import ingest as ops
from larder.operators.ingest import ROUTES
from larder.sources.message_log import MESSAGE_SCHEMA, spread
from larder.streaming import ingest
from larder.streaming.sinks import SinkLayout, read_sink
from tests.test_events import IDS, envelope, log


def test_facts_and_alerts_are_read_from_the_raw_table(spark, tmp_path, monkeypatch):
    """The events are made up for the test; their records are not gone through again for each of the eight tables."""
    read, write_batch = {}, ingest.write_batch

    def noted(df, layout, table, *batch):
        read[table] = df.inputFiles()
        write_batch(df, layout, table, *batch)

    monkeypatch.setattr(ingest, "write_batch", noted)
    layout = SinkLayout(str(tmp_path))
    values = [envelope(kind, dict(IDS, quantity=1, safety_stock=2, temperature_c=1e999), event_id=None) for kind in ("orders", "inventory")]
    ingest.process_batch(log(spark, values), 0, layout, "a")
    for table in (*ROUTES, "alerts"):
        assert read[table] and all("/raw_events/run=a/batch_id=0/" in file for file in read[table]), table
    for table, rows in {"fact_orders": 1, "fact_inventory": 1, "alerts": 1, "fact_waste": 0}.items():
        assert read_sink(spark, layout, table).count() == rows, table


def test_all_fields_of_a_payload_are_read_in_one_pass(spark):
    """Made-up ids of other types than text are kept as they were written."""
    values = [envelope("orders", dict(IDS, quantity=2, supplier_id=supplier), event_id=None) for supplier in ("a7", 7, True, "7", None, "")]
    rows = ops.outcome_rows(ops.checked(log(spark, values)))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [(row.supplier_id, row.quantity, row.reasons) for row in rows.orderBy("kafka_offset").collect()] == [
        (text, 2.0, []) for text in ("a7", "7", "true", "7", "", "")]


def test_a_record_is_opened_once_and_absent_numbers_are_not_looked_up(spark):
    """Made-up payloads; a number is absent even if its name occurs deeper in the payload."""
    payloads = [{}, {"quantity": None}, {"requested_quantity": 1}, {"note": {"quantity": None}}, {"note": '"quantity":'}, {"quantity": "7"}]
    rows = ops.outcome_rows(ops.checked(log(spark, [envelope("orders", dict(IDS, **more), event_id=None) for more in payloads])))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$[0],") == 1 and plan.count('quantity":') >= 1
    good, bad = [], ["bad_number"]
    assert [row.reasons for row in rows.orderBy("kafka_offset").collect()] == [good, bad, good, good, good, bad]


def test_a_file_that_cannot_be_split_is_dealt_out_evenly(spark, tmp_path):
    """All made-up records are in one row group, which one task would read and check alone."""
    rows = spark.range(0, 20_000, 1, 1).selectExpr(
        "'orders' topic", "0 kafka_partition", "id kafka_offset", "'' msg_key", "sha2(string(id), 256) msg_value", "timestamp_seconds(id) msg_time")
    rows.write.parquet(str(tmp_path / "log"))
    [file] = (tmp_path / "log").glob("*.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(file.stat().st_size // 12))
    try:
        sizes = spread(spark.read.schema(MESSAGE_SCHEMA).parquet(str(file))).rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 20_000 and max(sizes) < 20_000 / spark.sparkContext.defaultParallelism
