"""Runnable cross-table analyses (see ``larder.operators.analytics``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import analytics as A
from larder.operators import prices, stock
from larder.plans.common import as_of_default, ingest_table, tables
from larder.session import new_run_dir


def demand_by_category_city(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return A.demand_by_category_city(t.fact_demand, t.dim_products, t.dim_stores)


def waste_cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return A.waste_cost_by_category(t.fact_waste, t.dim_products)


def store_service_level(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return A.store_service_level(t.fact_demand, t.dim_stores, as_of_default(as_of))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return A.supplier_scorecard(t.fact_deliveries, t.dim_suppliers)


def demand_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return A.demand_weather_daily(t.fact_demand, t.fact_weather, t.dim_stores)


def lost_sales_weekly_product(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return A.lost_sales_weekly_product(t.fact_demand, t.dim_products)


def stockout_episodes(spark: SparkSession, root: str) -> DataFrame:
    return A.stockout_episodes(tables(spark, root).fact_inventory)


def reorder_advice_by_supplier(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return A.reorder_advice_by_supplier(t.fact_inventory, t.dim_stores, t.dim_products, as_of_default(as_of))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return A.promotion_uplift(t.fact_demand, t.dim_products)


def alert_hotspots_by_store(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return A.alert_hotspots_by_store(t.supply_alerts, t.dim_stores, as_of_default(as_of))


def product_value_classes(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return A.product_value_classes(t.fact_orders, t.dim_products)


def lost_sales_by_stock_state(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return A.lost_sales_by_stock_state(t.fact_demand, t.fact_inventory, t.dim_stores, t.dim_products)


def stock_cover_outlook(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return A.stock_cover_outlook(t.fact_inventory, t.fact_demand, t.dim_stores, t.dim_products, t.dim_suppliers,
                                 as_of_default(as_of))


def stock_flow_audit(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return stock.stock_flow_audit(t.fact_inventory, t.fact_deliveries, t.fact_demand, t.fact_waste, t.dim_stores, t.dim_products)


def replenishment_policy(spark: SparkSession, root: str, as_of=None, service_factor: float = 1.645) -> DataFrame:
    t = tables(spark, root)
    return stock.replenishment_policy(t.fact_demand, t.fact_inventory, t.dim_stores, t.dim_products, t.dim_suppliers,
                                      as_of_default(as_of), service_factor)


def stock_transfer_plan(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return stock.stock_transfer_plan(t.fact_inventory, t.dim_stores, t.dim_products, as_of_default(as_of))


def order_price_audit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the price history to ``folder``, a new one by default, and compare all orders with it."""
    t, path = tables(spark, root), f"{folder or new_run_dir(spark, 'prices')}/price_history"
    history = prices.price_history(ingest_table(spark, root, "fact_prices"), t.dim_products)
    history.repartitionByRange("product_id", "valid_from").sortWithinPartitions("product_id", "valid_from").write.parquet(path)
    return prices.order_price_audit(t.fact_orders, spark.read.schema(history.schema).parquet(path), t.dim_products)
