"""Typed readers for the landed fact, alert, catalog and prompt tables.

Every table is read with an explicit schema.  A column added to a table after
older files were written then reads as null in those files instead of failing
the scan, and a reader never pays for schema inference.  Column pruning and
filter pushdown reach the Parquet scan because callers select and filter the
returned DataFrame lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, I, L, SH = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.ShortType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "topic_messages": _schema(
        ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("msg_key", S), ("msg_value", S), ("msg_time", TS)
    ),
    "fact_orders": _schema(
        ("event_id", S), ("event_time", TS), ("store_id", S), ("product_id", S), ("quantity", D), ("unit_price", D)
    ),
    "fact_demand": _schema(
        ("event_id", S), ("event_time", TS), ("store_id", S), ("product_id", S), ("quantity", D),
        ("requested_quantity", D), ("lost_sales_quantity", D), ("promotion", SH),
    ),
    "fact_inventory": _schema(
        ("event_id", S), ("event_time", TS), ("store_id", S), ("product_id", S), ("quantity", D),
        ("reorder_point", D), ("safety_stock", D), ("recommended_order_quantity", D),
    ),
    "fact_deliveries": _schema(
        ("event_id", S), ("event_time", TS), ("supplier_id", S), ("store_id", S), ("product_id", S),
        ("ordered_quantity", D), ("delivered_quantity", D), ("expected_delivery_time", TS),
        ("actual_delivery_time", TS), ("status", S), ("source", S),
    ),
    "fact_prices": _schema(("event_id", S), ("event_time", TS), ("product_id", S), ("unit_price", D)),
    "fact_waste": _schema(
        ("event_id", S), ("event_time", TS), ("store_id", S), ("product_id", S), ("quantity", D),
        ("unit_cost", D), ("reason", S),
    ),
    "fact_weather": _schema(
        ("event_id", S), ("event_time", TS), ("city", S), ("country", S), ("latitude", D), ("longitude", D),
        ("temperature_c", D), ("feels_like_c", D), ("humidity_pct", SH), ("pressure_hpa", I),
        ("wind_speed_mps", D), ("rain_1h_mm", D), ("weather_main", S), ("description", S), ("icon", S),
        ("source", S),
    ),
    "supply_alerts": _schema(
        ("alert_id", S), ("event_time", TS), ("alert_type", S), ("severity", S), ("store_id", S),
        ("product_id", S), ("supplier_id", S), ("message", S),
    ),
    "dim_stores": _schema(
        ("store_id", S), ("store_name", S), ("city", S), ("region", S), ("latitude", D), ("longitude", D),
        ("store_type", S), ("legacy_store_id", S),
    ),
    "dim_products": _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S), ("perishability", SH),
        ("unit_price", D), ("supplier_id", S), ("legacy_product_id", S),
    ),
    "dim_suppliers": _schema(
        ("supplier_id", S), ("supplier_name", S), ("country", S), ("reliability_score", D),
        ("lead_time_days", SH), ("legacy_supplier_id", S),
    ),
    "prompts": _schema(("prompt_id", L), ("asked_at", TS), ("prompt", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).fact_demand``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
