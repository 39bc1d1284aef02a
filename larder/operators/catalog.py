"""Catalog and table maintenance: replace-by-key compaction, seeding,
schema defaults, legacy-id rewrites and the month-partitioned layout.

Catalogs (stores, products, suppliers) are fixed-size lookup tables; the
fact tables grow.  Compaction of a replace-by-key table keeps one row per key
(rows sharing a key are identical copies of a retried load or insert).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.ids import map_ids
from larder.functions.time import recent, utc_month
from larder.operators.ingest import derived_status

CATALOG_KEYS = {"dim_stores": "store_id", "dim_products": "product_id", "dim_suppliers": "supplier_id"}
# Columns that tables got later, and what rows written before then hold.
ADDED_COLUMNS = {
    "fact_demand": {"requested_quantity": 0.0, "lost_sales_quantity": 0.0, "promotion": 0},
    "fact_inventory": {"recommended_order_quantity": 0.0},
    "fact_deliveries": {"source": "simulator"},
}
# Landed fact tables and how their rows are sorted within a month.
FACT_ORDER = {
    "fact_orders": ("store_id", "product_id", "event_time"),
    "fact_demand": ("product_id", "store_id", "event_time"),
    "fact_inventory": ("store_id", "product_id", "event_time"),
    "fact_deliveries": ("supplier_id", "event_time"),
    "fact_waste": ("event_id",),
    "fact_weather": ("city", "event_time"),
}


def compact(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` (copies collapse; no value changes)."""
    return df.dropDuplicates([key])


def write_compacted(df: DataFrame, key: str, path: str, partition_by: str | None = None) -> None:
    """Rewrite a replace-by-key table compacted to ``path``."""
    out = compact(df, key)
    writer = out.write.mode("overwrite")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def seed_catalog(offered: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``offered`` whose key is not yet in ``existing`` (one per key).

    Both sides are catalog-sized; the anti join broadcasts the existing keys.
    """
    fresh = compact(offered, key)
    if existing is None:
        return fresh
    return fresh.join(F.broadcast(existing.select(key).distinct()), key, "left_anti")


def seed_rows_of(seed_rows: DataFrame, catalog: str, schema: T.StructType) -> DataFrame:
    """The rows offered to one catalog, with its columns; those not offered are null."""
    kind = catalog.removeprefix("dim_").removesuffix("s")
    rows = seed_rows.where(F.col("catalog") == catalog).drop(f"{kind}_id").withColumnsRenamed({"id": f"{kind}_id", "name": f"{kind}_name"})
    return rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))


def duplicate_report(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct event ids and surplus (retry) rows per fact table."""
    parts = []
    for name, df in facts.items():
        total = F.count(F.lit(1))
        distinct = F.count_distinct("event_id")
        parts.append(
            df.agg(total.alias("total_rows"), distinct.alias("distinct_events")).select(
                F.lit(name).alias("table_name"),
                F.col("total_rows").cast("bigint"),
                F.col("distinct_events").cast("bigint"),
                (F.col("total_rows") - F.col("distinct_events")).cast("bigint").alias("repeated_rows"),
                ((F.col("total_rows") - F.col("distinct_events")) / F.greatest(F.col("total_rows"), F.lit(1))).alias(
                    "repeated_share"
                ),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def demand_with_defaults(fact_demand: DataFrame) -> DataFrame:
    """Demand facts read under the current schema: added columns default to 0."""
    return fact_demand.select(
        "event_id", "event_time", "store_id", "product_id", "quantity",
        F.coalesce(F.col("requested_quantity"), F.lit(0.0)).alias("requested_quantity"),
        F.coalesce(F.col("lost_sales_quantity"), F.lit(0.0)).alias("lost_sales_quantity"),
        F.coalesce(F.col("promotion"), F.lit(0).cast("smallint")).alias("promotion"),
    )


def deliveries_with_defaults(fact_deliveries: DataFrame) -> DataFrame:
    """Delivery facts with the later-added source defaulting to 'simulator'."""
    cols = [c if c != "source" else F.coalesce(F.col("source"), F.lit("simulator")).alias("source")
            for c in fact_deliveries.columns]
    return fact_deliveries.select(*cols)


def inventory_with_defaults(fact_inventory: DataFrame) -> DataFrame:
    """Inventory facts with the later-added recommended quantity defaulting to 0."""
    cols = [
        c if c != "recommended_order_quantity"
        else F.coalesce(F.col(c), F.lit(0.0)).alias(c)
        for c in fact_inventory.columns
    ]
    return fact_inventory.select(*cols)


def declare_table(table: str, path: str, schema: T.StructType, defaults: dict[str, object], spark) -> None:
    """Register the files at ``path`` as a table whose later-added columns have declared defaults.

    Rows can then be inserted without naming those columns, and files that lack
    them read the defaults.
    """
    columns = []
    for field in schema:
        value = defaults.get(field.name)
        shown = "" if value is None else f" DEFAULT {value!r}" if isinstance(value, str) else f" DEFAULT CAST({value} AS {field.dataType.simpleString()})"
        columns.append(f"`{field.name}` {field.dataType.simpleString()}{shown}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns)}) USING parquet LOCATION '{path}'")


def defaults_report(before: DataFrame, after: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Per added column: rows and nulls of the table ``before`` its upgrade, and how many rows read the default ``after`` it."""
    counts = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col(c).isNull()).alias("defaulted")) for c in defaults]
    reads = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c) == F.lit(v)).alias("reads_default")) for c, v in defaults.items()]
    old, new = before.agg(F.array(*counts).alias("c")), after.agg(F.array(*reads).alias("c"))
    return old.select(F.inline("c")).join(new.select(F.inline("c")), "column_name")


def map_demand_ids(fact_demand: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Demand facts with legacy store and product ids replaced by readable ids."""
    return map_ids(fact_demand, {"store": dim_stores, "product": dim_products},
                   {"store_id": "store", "product_id": "product"})


def write_by_month(facts: DataFrame, path: str, order: tuple[str, ...]) -> None:
    """Write rows with an event_time by UTC month, in ``order`` within each month.

    Range partitioning on month and order gives each task a contiguous slice,
    so neither a month nor a hot key ends in one task, and each file covers a
    narrow range: Parquet's min/max statistics then skip row groups.
    """
    (
        facts.withColumn("event_month", utc_month("event_time"))
        .repartitionByRange("event_month", *order)
        .sortWithinPartitions("event_month", *order)
        .write.partitionBy("event_month")
        .parquet(path)
    )


def month_report(facts: DataFrame, as_of=None) -> DataFrame:
    """Rows and time range of each month of a table laid out by month, and how
    many of the rows lie in the last seven days."""
    whole = facts.groupBy("event_month").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    week = recent(facts, as_of, 7).groupBy("event_month").agg(F.count(F.lit(1)).alias("window_rows"))
    return whole.join(week, "event_month", "left").select(
        "event_month", "rows", F.coalesce("window_rows", F.lit(0).cast("long")).alias("window_rows"), "first_event_time", "last_event_time")


def delivery_status_fill(fact_deliveries: DataFrame) -> DataFrame:
    """Status per delivery event; an empty stored status is derived from times."""
    one = compact(fact_deliveries, "event_id")
    empty = F.col("status") == F.lit("")
    derived = derived_status(F.col("expected_delivery_time"), F.col("actual_delivery_time"))
    return one.select(
        "event_id",
        F.when(empty, derived).otherwise(F.col("status")).alias("status"),
        empty.alias("derived"),
    )
