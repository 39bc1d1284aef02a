"""Runnable table-maintenance jobs: catalog compaction and seeding, replace-by-key
reads, schema defaults, legacy-id rewrites and the month-partitioned layout.

Jobs that rewrite a table write into a fresh folder under the session's
scratch root (never over their input) and return the rewritten table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.ids import legacy_map
from larder.functions.time import utc_month
from larder.operators import catalog as cat
from larder.operators.kpi import latest_weather_by_city
from larder.functions.weather import condition_class
from larder.plans.common import derived_folder, tables
from larder.session import new_run_dir
from larder.sources.tables import SCHEMAS, table_path
from larder.streaming.sinks import path_exists


def _with_month(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with the string partition column event_month."""
    return T.StructType(list(schema.fields) + [T.StructField("event_month", T.StringType(), True)])


def _compact_dim(spark: SparkSession, root: str, name: str) -> DataFrame:
    key = cat.CATALOG_KEYS[name]
    path = f"{new_run_dir(spark, 'catalog')}/{name}"
    cat.write_compacted(tables(spark, root).get(name), key, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def compact_dim_stores(spark: SparkSession, root: str) -> DataFrame:
    return _compact_dim(spark, root, "dim_stores")


def compact_dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _compact_dim(spark, root, "dim_products")


def compact_dim_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return _compact_dim(spark, root, "dim_suppliers")


def waste_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the waste facts compacted (one row per event id) by month."""
    path = f"{new_run_dir(spark, 'waste')}/fact_waste"
    waste = tables(spark, root).fact_waste
    cat.write_compacted(waste.withColumn("event_month", utc_month("event_time")), "event_id", path, "event_month")
    schema = _with_month(SCHEMAS["fact_waste"])
    return spark.read.schema(schema).option("basePath", path).parquet(path).drop("event_month")


def seed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Offer the seed rows to copies of the catalogs; only absent keys are inserted.

    Returns per catalog the rows offered, the rows inserted and the keys present
    afterwards.  Seeding again inserts nothing.
    """
    out, t = new_run_dir(spark, "seed"), tables(spark, root)
    reports = []
    for name, key in cat.CATALOG_KEYS.items():
        path = table_path(out, name)
        offered = cat.seed_rows_of(t.seed_rows, name, SCHEMAS[name])
        cat.write_compacted(t.get(name), key, path)
        catalog = spark.read.schema(SCHEMAS[name]).parquet(path)
        before = catalog.count()
        cat.seed_catalog(offered, catalog, key).write.mode("append").parquet(path)
        present = spark.read.schema(SCHEMAS[name]).parquet(path)
        reports.append(offered.agg(F.count(F.lit(1)).alias("offered_rows")).unionByName(
            present.agg(F.count(F.lit(1)).alias("present_rows")), allowMissingColumns=True).agg(
            F.lit(name).alias("catalog"), F.max("offered_rows").alias("offered_rows"),
            (F.max("present_rows") - before).alias("inserted_rows"), F.max("present_rows").alias("present_rows")))
    return reduce(DataFrame.unionByName, reports)


def fact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return cat.duplicate_report({name: t.get(name) for name in cat.FACT_ORDER})


def legacy_id_map(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return legacy_map(t.dim_stores, t.dim_products, t.dim_suppliers)


def map_legacy_ids_demand(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return cat.map_demand_ids(t.fact_demand, t.dim_stores, t.dim_products)


def demand_schema_defaults(spark: SparkSession, root: str) -> DataFrame:
    return cat.demand_with_defaults(tables(spark, root).fact_demand)


def deliveries_schema_defaults(spark: SparkSession, root: str) -> DataFrame:
    return cat.deliveries_with_defaults(tables(spark, root).fact_deliveries)


def inventory_schema_defaults(spark: SparkSession, root: str) -> DataFrame:
    return cat.inventory_with_defaults(tables(spark, root).fact_inventory)


def fact_schema_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """Bring fact tables to a schema that declares their later-added columns with defaults.

    The upgraded tables are catalog tables of a database named after the folder
    they lie in.  One that is complete is left as it is.
    """
    t, folder = tables(spark, root), derived_folder(spark, "facts", root)
    database = folder.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    reports = []
    for name, defaults in cat.ADDED_COLUMNS.items():
        path, facts = f"{folder}/{name}", t.get(name)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            facts.fillna(defaults).write.mode("overwrite").parquet(path)
        cat.declare_table(f"`{database}`.`{name}`", path, SCHEMAS[name], defaults, spark)
        reports.append(cat.defaults_report(facts, spark.table(f"`{database}`.`{name}`"), defaults).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def _by_month(spark: SparkSession, root: str, name: str, folder: str) -> DataFrame:
    """Write one fact table by month under ``folder`` and read it back."""
    path = table_path(folder, name)
    cat.write_by_month(tables(spark, root).get(name), path, cat.FACT_ORDER[name])
    return spark.read.schema(_with_month(SCHEMAS[name])).parquet(path)


def partition_demand_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite demand in the month-partitioned, series-sorted layout; read it back."""
    return _by_month(spark, root, "fact_demand", new_run_dir(spark, "demand-by-month"))


def partition_facts_by_month(spark: SparkSession, root: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Lay out all fact tables by month and report what each month holds.

    The tables go to ``folder``, a new one by default.  Every report reads that
    layout as it reads the flat tables, but only the months of its time window.
    """
    folder = folder or new_run_dir(spark, "facts-by-month")
    reports = [cat.month_report(_by_month(spark, root, name, folder), as_of).select(F.lit(name).alias("table_name"), "*")
               for name in cat.FACT_ORDER]
    return reduce(DataFrame.unionByName, reports)


def delivery_status_fill(spark: SparkSession, root: str) -> DataFrame:
    return cat.delivery_status_fill(tables(spark, root).fact_deliveries)


def weather_condition_class(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_weather_by_city(tables(spark, root).fact_weather)
    return latest.select("city", "condition", condition_class("condition").alias("condition_class"))
