"""Price history, and orders compared with the price in force when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ids import map_ids
from larder.functions.neighbours import with_neighbours
from larder.functions.time import utc_hour
from larder.operators.kpi import one_per_event


def price_history(fact_prices: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each price event with the time it is valid from and to; the latest price of a product has no end."""
    prices = map_ids(fact_prices, {"product": dim_products}, {"product_id": "product"}).select(
        "product_id", "event_time", "event_id", "unit_price", F.struct("event_time", "event_id").alias("at"))
    return with_neighbours(prices, ["product_id"], "at", utc_hour("event_time"), ["event_time", "event_id"]).select(
        "product_id", "event_id", "unit_price", F.col("event_time").alias("valid_from"), F.col("after.event_time").alias("valid_to"))


def order_price_audit(fact_orders: DataFrame, history: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Value of each product's orders, and how much of it lies above or below the price in force.

    Orders placed before a product's first price are counted as unpriced only.
    """
    orders = map_ids(one_per_event(fact_orders), {"product": dim_products}, {"product_id": "product"}).select(
        "product_id", "event_time", "event_id", F.lit(1).alias("is_order"), "quantity", "unit_price")
    prices = history.select("product_id", F.col("valid_from").alias("event_time"), "event_id", F.lit(0).alias("is_order"),
                            F.struct("valid_from", "event_id", "unit_price").alias("price"))
    # A price counts from its own instant on, so it goes before orders of that instant.
    rows = with_neighbours(orders.unionByName(prices, allowMissingColumns=True), ["product_id"], "price", utc_hour("event_time"),
                           ["event_time", "is_order", "event_id"]).where("is_order = 1")
    priced, above = F.col("before").isNotNull(), F.col("quantity") * (F.col("unit_price") - F.col("before.unit_price"))
    total = lambda value: F.coalesce(F.sum(F.when(priced, value)), F.lit(0.0))
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~priced).alias("unpriced"),
        total(F.col("quantity") * F.col("unit_price")).alias("charged"),
        total(F.greatest(above, F.lit(0.0))).alias("overcharged"), total(F.greatest(-above, F.lit(0.0))).alias("undercharged"))
