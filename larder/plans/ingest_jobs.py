"""Runnable ingest jobs: the stream's output tables, the backfill and reports
over the message log.

The stream runs once per session and input folder (``plans.common``); each
function here returns one of its tables with the columns the table is known
by (the folder-layout columns ``batch_id``/``event_month`` are dropped where
the table does not carry them).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.latest import latest_row
from larder.functions.time import utc_date
from larder.operators import ingest as ops
from larder.operators import records as rec
from larder.operators.weather_feed import failed_responses, flatten_responses
from larder.plans.common import ingest_table, rebuild_landed, tables
from larder.session import configure, new_run_dir
from larder.sources.message_log import log_files, read_messages, spread
from larder.streaming.ingest import compact_landed, run_ingest
from larder.streaming.recovery import recover_rejected
from larder.streaming.sinks import read_sink

RAW_COLUMNS = [
    "event_id", "topic", "kafka_partition", "kafka_offset", "event_type", "event_time", "source", "store_id",
    "product_id", "supplier_id", "quantity", "unit_price", "expected_delivery_time", "actual_delivery_time",
    "payload", "event_month",
]


def ingest_raw_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "raw_events").select(*RAW_COLUMNS)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "rejects")


def processed_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "ledger").select("event_id", "topic", "kafka_partition", "kafka_offset")


def stream_rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "alerts").drop("event_month")


def _fact(spark: SparkSession, root: str, table: str) -> DataFrame:
    return ingest_table(spark, root, table).drop("event_month")


def route_orders(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, "fact_orders")


def route_demand(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, "fact_demand")


def route_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, "fact_inventory")


def route_prices(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, "fact_prices")


def route_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, "fact_deliveries")


def route_weather(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, "fact_weather")


def route_waste(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root, "fact_waste")


def ingest_batch_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the raw table (and ledger, facts, alerts) from the whole log as
    one batch that replaces what was landed, and return the rebuilt raw table."""
    return read_sink(spark, rebuild_landed(spark, root), "raw_events").select(*RAW_COLUMNS)


FACT_TYPES = {
    "fact_orders": "orders", "fact_demand": "demand_signals", "fact_inventory": "inventory", "fact_prices": "prices",
    "fact_deliveries": "deliveries", "fact_weather": "weather_observation", "fact_waste": "waste",
}


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Land the log in two streams, the second with a new checkpoint on the same
    tables, and compare the tables with the events that the log holds."""
    configure(spark)
    out = new_run_dir(spark, "reconciliation")
    run_ingest(spark, log_files(root), out)
    layout = run_ingest(spark, log_files(root, "late_messages"), out, checkpoint="_second_checkpoint")
    facts = reduce(DataFrame.unionByName, (
        read_sink(spark, layout, table).select("event_id", F.lit(kind).alias("event_type"), "event_month")
        for table, kind in FACT_TYPES.items()))
    return ops.reconciliation(read_messages(spark, root, "topic_messages", "late_messages"), read_sink(spark, layout, "raw_events"), facts)


def ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Land the log, compact the tables, let the stream go on with what arrived
    since, and return the ledger."""
    configure(spark)
    out = new_run_dir(spark, "compaction")
    run_ingest(spark, log_files(root), out)
    compact_landed(spark, out)
    layout = run_ingest(spark, log_files(root, "topic_messages", "late_messages"), out)
    return read_sink(spark, layout, "ledger").select("event_id", "event_month", "topic", "kafka_partition", "kafka_offset")


def daily_operations_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, demand, deliveries, waste and closing stock per day, store and product, as each batch of the stream has brought them up to date.

    The log is landed first; then the stream goes on from its checkpoint with what arrived since.
    """
    t, out = tables(spark, root), new_run_dir(spark, "summary")
    run_ingest(spark, log_files(root), out)
    layout = run_ingest(spark, log_files(root, "topic_messages", "late_messages"), out)
    return ops.daily_summary(read_sink(spark, layout, "days"), t.dim_stores, t.dim_products)


def stream_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Stream health per topic and UTC day: the sum of the per-batch counts."""
    parts = ingest_table(spark, root, "arrivals")
    return parts.groupBy("topic", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("records", "rejected", "replays", "late")]
    )


def approx_daily_events(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct accepted event ids per event type and UTC day.

    A DataSketches HLL sketch per group (2^14 registers, about 0.8% relative
    standard error once dense; exact-by-coupon for small groups) is built
    map-side and merged, so the shuffle carries one small sketch per group and
    task whatever the volume.  Sketches of different runs or batches can be
    merged with ``hll_union_agg``.
    """
    configure(spark)
    accepted = ops.accepted(ops.checked(spread(read_messages(spark, root))))
    sketches = accepted.groupBy("event_type", utc_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("event_id", lg_config_k).alias("sketch")
    )
    return sketches.select("event_type", "day", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_events"))


def hourly_demand_stream(spark: SparkSession, root: str) -> DataFrame:
    """Units and events per product and UTC hour, from the counts that each batch of the ingest stream adds or takes back."""
    return ingest_table(spark, root, "demand_hours").groupBy("product_id", "hour").agg(
        F.sum("units").alias("units"), F.sum("events").alias("events")).where("events > 0")


def alert_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per UTC hour and type, from the counts that each batch of the ingest stream adds or takes back."""
    return ingest_table(spark, root, "alert_hours").groupBy("hour", "alert_type").agg(
        F.sum("alerts").alias("alerts"), F.sum("high").alias("high")).where("alerts > 0")


def weather_response_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Weather events from the provider's raw answers."""
    return flatten_responses(tables(spark, root).weather_responses)


def weather_response_failures(spark: SparkSession, root: str) -> DataFrame:
    """Answers of the weather provider that hold no observation, with the reason."""
    return failed_responses(tables(spark, root).weather_responses)


def latest_price_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Current price per product from the price stream beside the catalog price."""
    prices = route_prices(spark, root)
    latest = prices.groupBy("product_id").agg(
        latest_row("unit_price", "event_time").alias("r"), F.count(F.lit(1)).cast("bigint").alias("price_events")
    )
    catalog = (
        tables(spark, root).dim_products.groupBy("product_id").agg(F.first("unit_price").alias("catalog_price"))
    )
    joined = latest.join(F.broadcast(catalog), "product_id", "left")
    return joined.select(
        "product_id",
        F.col("r.unit_price").alias("unit_price"),
        F.col("r.event_time").alias("priced_at"),
        "price_events",
        "catalog_price",
        (F.try_divide(F.col("r.unit_price"), F.col("catalog_price")) - F.lit(1.0)).alias("change"),
    )


def payload_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that senders put into events of each type."""
    configure(spark)
    return rec.payload_schema_profile(spread(read_messages(spark, root)))


def index_records(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write all log records that have an id, sorted by it, to ``path`` and read them back.

    The ids of each file cover a narrow range, so looking up a few reads few row groups.
    """
    configure(spark)
    path = path or f"{new_run_dir(spark, 'records')}/by_id"
    records = rec.identified(ops.checked(spread(read_messages(spark, root, "topic_messages", "late_messages"))))
    records.repartitionByRange("event_id").sortWithinPartitions("event_id").write.parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def event_trace(spark: SparkSession, root: str, event_ids: list[str] | None = None, records: DataFrame | None = None) -> DataFrame:
    """What became of every record sent for some events, by default those that late messages name.

    ``records`` is the result of an earlier ``index_records``, made anew if not given.
    """
    records = index_records(spark, root) if records is None else records
    if event_ids is None:
        late = records.join(read_messages(spark, root, "late_messages").select(*rec.PLACE), rec.PLACE, "left_semi")
        return rec.outcomes(records.join(late.select("event_id").distinct(), "event_id", "left_semi"))
    return rec.outcomes(records.where(rec.has_id(event_ids)))


def conflicting_replays(spark: SparkSession, root: str) -> DataFrame:
    """Dropped replays that say something else than the event kept under their id."""
    return rec.conflicting_replays(index_records(spark, root))


def recover_rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Land the log, then repair what was rejected and land that too; returns what became of each rejected record.

    This works on tables of its own, since the shared ones hold only events that were sent right.
    """
    configure(spark)
    layout = run_ingest(spark, log_files(root), new_run_dir(spark, "recovery"))
    return recover_rejected(spark, layout, read_messages(spark, root))
