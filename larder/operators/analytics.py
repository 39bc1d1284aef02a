"""Cross-table analyses of the landed facts: demand by category and city,
waste cost, service level, supplier scorecards, weather impact, stockout
episodes, reorder advice, promotion uplift, alert hotspots, product classes,
lost sales by stock state and stock cover.

Facts are joined to the catalogs only after their ids are mapped to readable
ids; the catalogs are fixed-size (a few thousand rows), compacted to one row
per key and broadcast, so the facts are never shuffled for a lookup.
Aggregations group on the report's keys with partial aggregation before the
shuffle, which keeps hot products or stores from reaching one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.ids import map_ids
from larder.functions.latest import latest_row
from larder.functions.time import hours_between, recent, utc_date
from larder.operators.kpi import demand_sums, inventory_latest, one_per_event, otif_parts

_WS = r"(?U)^\s+|\s+$"


def _catalog(dim: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per key of a catalog, only the needed columns (broadcast side)."""
    return F.broadcast(dim.groupBy(key).agg(*[F.first(c).alias(c) for c in cols]))


def requested_as_read() -> F.Column:
    """requested_quantity with null read as 0 and 0 read as the fulfilled quantity."""
    req = F.coalesce(F.col("requested_quantity"), F.lit(0.0))
    return F.when(req == 0, F.col("quantity")).otherwise(req)


def demand_by_category_city(fact_demand: DataFrame, dim_products: DataFrame, dim_stores: DataFrame) -> DataFrame:
    mapped = map_ids(fact_demand, {"store": dim_stores, "product": dim_products},
                     {"store_id": "store", "product_id": "product"})
    joined = mapped.join(_catalog(dim_products, "product_id", "category"), "product_id", "left").join(
        _catalog(dim_stores, "store_id", "city"), "store_id", "left"
    )
    return joined.groupBy(utc_date("event_time").alias("day"), "category", "city").agg(
        F.sum("quantity").alias("fulfilled"),
        F.sum(requested_as_read()).alias("requested"),
        F.sum(F.coalesce(F.col("lost_sales_quantity"), F.lit(0.0))).alias("lost"),
    )


def waste_cost_by_category(fact_waste: DataFrame, dim_products: DataFrame) -> DataFrame:
    one = one_per_event(fact_waste)
    mapped = map_ids(one, {"product": dim_products}, {"product_id": "product"})
    joined = mapped.join(_catalog(dim_products, "product_id", "category"), "product_id", "left")
    reason = F.lower(F.regexp_replace(F.col("reason"), _WS, ""))
    return joined.groupBy("category", reason.alias("reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"),
    )


def _service(grouped) -> DataFrame:
    requested, fulfilled, lost = demand_sums()
    return grouped.agg(requested.alias("requested"), fulfilled.alias("fulfilled"), lost.alias("lost"))


def store_service_level(fact_demand: DataFrame, dim_stores: DataFrame, as_of=None) -> DataFrame:
    rows = map_ids(recent(fact_demand, as_of, 7), {"store": dim_stores},
                   {"store_id": "store"})
    out = _service(rows.groupBy("store_id"))
    return out.withColumn("service_level", F.col("fulfilled") / F.greatest(F.col("requested"), F.lit(1.0)))


def lost_sales_weekly_product(fact_demand: DataFrame, dim_products: DataFrame) -> DataFrame:
    rows = map_ids(fact_demand, {"product": dim_products}, {"product_id": "product"})
    day = utc_date("event_time")
    week = F.date_sub(day, F.weekday(day)).alias("week")
    out = _service(rows.groupBy("product_id", week))
    return out.withColumn("service_level", F.col("fulfilled") / F.greatest(F.col("requested"), F.lit(1.0)))


def supplier_scorecard(fact_deliveries: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    rows = map_ids(fact_deliveries, {"supplier": dim_suppliers}, {"supplier_id": "supplier"})
    eligible, hits = otif_parts(rows)
    both = F.col("expected_delivery_time").isNotNull() & F.col("actual_delivery_time").isNotNull()
    n = F.count(F.lit(1))
    scored = rows.groupBy("supplier_id").agg(
        n.cast("bigint").alias("deliveries"),
        F.when(eligible > 0, hits / eligible).alias("otif_rate"),
        (F.sum("delivered_quantity") / F.greatest(F.sum("ordered_quantity"), F.lit(1.0))).alias("fill_rate"),
        F.avg(F.when(both, hours_between(F.col("actual_delivery_time"), F.col("expected_delivery_time")))).alias(
            "mean_delay_hours"
        ),
        (F.count_if(F.col("status") == "delayed") / n).alias("delay_rate"),
    )
    return scored.join(_catalog(dim_suppliers, "supplier_id", "reliability_score"), "supplier_id", "left")


def demand_weather_daily(fact_demand: DataFrame, fact_weather: DataFrame, dim_stores: DataFrame) -> DataFrame:
    rows = map_ids(fact_demand, {"store": dim_stores}, {"store_id": "store"})
    demand = (
        rows.join(_catalog(dim_stores, "store_id", "city"), "store_id", "inner")
        .groupBy("city", utc_date("event_time").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    weather = (
        one_per_event(fact_weather)
        .groupBy("city", utc_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg("temperature_c").alias("mean_temperature_c"),
            F.sum("rain_1h_mm").alias("rain_mm"),
        )
    )
    return demand.join(weather, ["city", "day"], "left").select(
        "city",
        "day",
        "units",
        F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"),
        "mean_temperature_c",
        F.coalesce(F.col("rain_mm"), F.lit(0.0)).alias("rain_mm"),
    )


def stockout_episodes(fact_inventory: DataFrame) -> DataFrame:
    """Runs of consecutive zero-stock observations per stored (store, product).

    A running count of non-zero observations numbers the runs.  It is kept per
    day and carried over from day to day, so a task sorts one day of a series,
    never its whole history.
    """
    series = ["store_id", "product_id"]
    one = one_per_event(fact_inventory).select(*series, "event_time", "event_id", "quantity", utc_date("event_time").alias("day"))
    stocked = F.when(F.col("quantity") != 0, 1).otherwise(0)
    days = Window.partitionBy(*series).orderBy("day")
    carried = one.groupBy(*series, "day").agg(F.sum(stocked).alias("stocked"), F.min("event_time").alias("first_time")).select(
        *series, "day", F.coalesce(F.sum("stocked").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first_time").over(days).alias("next_day_time"))
    w = Window.partitionBy(*series, "day").orderBy("event_time", "event_id")
    marked = one.withColumns({
        "run": F.sum(stocked).over(w.rowsBetween(Window.unboundedPreceding, 0)), "next_time": F.lead("event_time").over(w),
    }).where(F.col("quantity") == 0).join(carried, [*series, "day"])
    order = F.struct("event_time", "event_id")
    return marked.groupBy(*series, (F.col("before") + F.col("run")).alias("run")).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.max_by(F.coalesce("next_time", "next_day_time"), order).alias("recovered_at"),
    ).drop("run")


def reorder_advice_by_supplier(fact_inventory: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                               as_of=None) -> DataFrame:
    low = inventory_latest(fact_inventory, dim_stores, dim_products, as_of).where(F.col("low_stock"))
    joined = low.join(_catalog(dim_products, "product_id", "supplier_id"), "product_id", "left")
    return joined.groupBy("supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count_distinct("store_id").cast("bigint").alias("stores"),
        F.sum("recommended_order_quantity").alias("units"),
    )


def promotion_uplift(fact_demand: DataFrame, dim_products: DataFrame) -> DataFrame:
    rows = map_ids(fact_demand.where(F.col("promotion").isNotNull()), {"product": dim_products},
                   {"product_id": "product"})
    joined = rows.join(_catalog(dim_products, "product_id", "category"), "product_id", "left")
    promo = F.col("promotion") == 1
    base = F.col("promotion") == 0
    out = joined.groupBy("category").agg(
        F.count_if(promo).cast("bigint").alias("promo_events"),
        F.count_if(base).cast("bigint").alias("base_events"),
        F.avg(F.when(promo, F.col("quantity"))).alias("promo_units_avg"),
        F.avg(F.when(base, F.col("quantity"))).alias("base_units_avg"),
    )
    uplift = F.when(F.col("base_units_avg") != 0, F.col("promo_units_avg") / F.col("base_units_avg") - 1)
    return out.withColumn("uplift", uplift)


ALERT_TYPES = ("stockout_risk", "demand_spike", "fill_rate", "supplier_delay")


def alert_hotspots_by_store(supply_alerts: DataFrame, dim_stores: DataFrame, as_of=None) -> DataFrame:
    rows = recent(supply_alerts, as_of, 7).where(F.col("store_id") != F.lit(""))
    mapped = map_ids(rows, {"store": dim_stores}, {"store_id": "store"})
    return mapped.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.count_if(F.col("severity") == "high").cast("bigint").alias("high"),
        *[F.count_if(F.col("alert_type") == t).cast("bigint").alias(t) for t in ALERT_TYPES],
    )


def product_value_classes(fact_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Products ranked by order value; A makes up the first 80% of it, B the next 15%, C the rest.

    The ranking runs over one row per product, so its size is the catalog's.
    """
    rows = map_ids(one_per_event(fact_orders), {"product": dim_products}, {"product_id": "product"})
    values = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity") * F.col("unit_price")).alias("value"))
    total = F.sum("value").over(Window.partitionBy())
    shared = values.withColumn("share", F.coalesce(F.try_divide(F.col("value"), total), F.lit(0.0)))
    order = Window.orderBy(F.col("value").desc(), "product_id")
    before = F.coalesce(F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return shared.select(
        "product_id", "orders", "value", F.row_number().over(order).alias("rank"), "share",
        F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_share"),
        F.when(before < 0.8, "A").when(before < 0.95, "B").otherwise("C").alias("class"),
    )


def with_last_stock(sales: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """``sales`` with ``stock``, the last observation of the same store and product up to each sale.

    Sales and observations are put in one order per series and day.  Each day
    starts with the last observation of the days before, so a task sorts one
    day of a series, never its whole history.
    """
    series = ["store_id", "product_id"]
    seen = fact_inventory.select(*series, "event_time", "event_id", F.struct(
        F.col("event_time").alias("seen_at"), "event_id", "quantity", "reorder_point").alias("stock"))
    rows = sales.select(*series, "event_time", "event_id", F.struct("*").alias("sale")).unionByName(
        seen, allowMissingColumns=True).withColumn("day", utc_date("event_time"))
    days = Window.partitionBy(*series).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*series, "day").agg(F.max("stock").alias("stock"), F.count("sale").alias("sales")).select(
        *series, "day", "sales", F.last("stock", ignorenulls=True).over(days).alias("stock")).where("sales > 0").drop("sales")
    # Observations go before sales of the same instant.
    order = Window.partitionBy(*series, "day").orderBy("event_time", F.col("sale").isNotNull(), "event_id")
    last = F.last("stock", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.unionByName(carried, allowMissingColumns=True).withColumn("stock", last).where("sale is not null").select("sale.*", "stock")


def lost_sales_by_stock_state(fact_demand: DataFrame, fact_inventory: DataFrame, dim_stores: DataFrame,
                              dim_products: DataFrame) -> DataFrame:
    """Lost sales per product and what the store's stock looked like just before them."""
    catalogs, ids = {"store": dim_stores, "product": dim_products}, {"store_id": "store", "product_id": "product"}
    lost = one_per_event(fact_demand.where("lost_sales_quantity > 0"))
    rows = with_last_stock(map_ids(lost, catalogs, ids), map_ids(fact_inventory, catalogs, ids))
    state = (F.when(F.col("stock").isNull(), "unknown").when(F.col("stock.quantity") <= 0, "empty")
             .when(F.col("stock.quantity") < F.col("stock.reorder_point"), "low").otherwise("in_stock"))
    return rows.groupBy("product_id", state.alias("stock_state")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("store_id").alias("stores"),
        F.sum("lost_sales_quantity").alias("lost_units"),
        F.avg(hours_between(F.col("event_time"), F.col("stock.seen_at"))).alias("mean_age_hours"),
    )


def lead_times(dim_products: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Days that each product's supplier needs to deliver; null if unknown."""
    return _catalog(dim_products, "product_id", "supplier_id").join(
        _catalog(dim_suppliers, "supplier_id", "lead_time_days"), "supplier_id", "left").select("product_id", "lead_time_days")


def stock_cover_outlook(fact_inventory: DataFrame, fact_demand: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                        dim_suppliers: DataFrame, as_of=None) -> DataFrame:
    """Days that each store's stock lasts at the demand of the last 30 days, beside the supplier's lead time."""
    catalogs, ids = {"store": dim_stores, "product": dim_products}, {"store_id": "store", "product_id": "product"}
    stock = map_ids(recent(fact_inventory, as_of, 7), catalogs, ids).groupBy("store_id", "product_id").agg(
        latest_row("quantity").getField("quantity").alias("quantity"))
    wanted = F.when(F.col("requested_quantity") > 0, F.col("requested_quantity")).otherwise(F.col("quantity"))
    demand = map_ids(one_per_event(recent(fact_demand, as_of, 30)), catalogs, ids).groupBy("store_id", "product_id").agg(
        (F.sum(wanted) / 30).alias("daily_demand"))
    daily = F.coalesce("daily_demand", F.lit(0.0))
    cover = F.when(daily != 0, F.try_divide("quantity", daily))
    return stock.join(demand, ["store_id", "product_id"], "left").join(lead_times(dim_products, dim_suppliers), "product_id", "left").select(
        "store_id", "product_id", "quantity", daily.alias("daily_demand"), cover.alias("cover_days"), "lead_time_days",
        F.coalesce(cover < F.col("lead_time_days"), F.lit(False)).alias("at_risk"))
