"""Operating KPIs over the landed facts.

Every function takes DataFrames and returns a DataFrame; nothing is collected.
Windows are bounded by an explicit ``as_of`` (see ``larder.functions.time``).
Latest-state views use ``max_by`` aggregates (partial aggregation before the
shuffle, no sort).  Ids are mapped to readable ids only after aggregation, so
a legacy id and its readable twin stay separate groups where the KPI says so.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.frames import combine_rows, top_n
from larder.functions.ids import map_ids
from larder.functions.latest import latest_non_null, latest_row
from larder.functions.time import recent, to_instant, ts_lit, utc_date, utc_hour
from larder.functions.weather import normalised_city

STORE_PRODUCT = {"store_id": "store", "product_id": "product"}


def _catalogs(dim_stores: DataFrame | None = None, dim_products: DataFrame | None = None,
              dim_suppliers: DataFrame | None = None) -> dict[str, DataFrame]:
    out = {}
    if dim_stores is not None:
        out["store"] = dim_stores
    if dim_products is not None:
        out["product"] = dim_products
    if dim_suppliers is not None:
        out["supplier"] = dim_suppliers
    return out


# ---------------------------------------------------------------- overview


def landed_events(arrivals: DataFrame) -> DataFrame:
    """Distinct events in the raw table, from the stream's counts: a record is landed, rejected or a replay."""
    landed = F.sum(F.col("records") - F.col("rejected") - F.col("replays"))
    return arrivals.agg(F.coalesce(landed, F.lit(0)).alias("events_processed"))


def overview_counts(arrivals: DataFrame, fact_orders: DataFrame, fact_inventory: DataFrame,
                    supply_alerts: DataFrame, as_of=None) -> DataFrame:
    """One row of observation counts; stockout rate over inventory rows."""
    events = landed_events(arrivals)
    orders = fact_orders.agg(F.count(F.lit(1)).alias("orders"))
    inventory = fact_inventory.agg(
        F.count(F.lit(1)).alias("inventory_observations"),
        F.count_if(F.col("quantity") < F.col("safety_stock")).alias("low_stock_observations"),
        F.round(F.count_if(F.col("quantity") == 0) / F.greatest(F.count(F.lit(1)), F.lit(1)), 4).alias("stockout_rate"),
    )
    alerts = recent(supply_alerts, as_of, 1).agg(F.count(F.lit(1)).alias("active_alerts"))
    return combine_rows(events, orders, inventory, alerts).select(
        F.col("events_processed").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.col("inventory_observations").cast("bigint"),
        F.col("low_stock_observations").cast("bigint"),
        F.col("stockout_rate").cast("double"),
        F.col("active_alerts").cast("bigint"),
    )


# ---------------------------------------------------------------- inventory


def inventory_groups(fact_inventory: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Latest row per stored (store_id, product_id) in the window, with advice.

    Ids are left as stored; callers map them when they report.
    """
    latest = (
        recent(fact_inventory, as_of, days)
        .groupBy("store_id", "product_id")
        .agg(latest_row("quantity", "safety_stock", "reorder_point", "recommended_order_quantity").alias("r"))
    )
    low = F.col("r.quantity") < F.col("r.reorder_point")
    advice = F.greatest(
        F.coalesce(F.col("r.recommended_order_quantity"), F.lit(0.0)),
        F.round(F.greatest(F.lit(0.0), F.lit(70.0) - F.col("r.quantity")), 2),
    )
    return latest.select(
        "store_id",
        "product_id",
        F.col("r.quantity").alias("quantity"),
        F.col("r.safety_stock").alias("safety_stock"),
        F.col("r.reorder_point").alias("reorder_point"),
        low.alias("low_stock"),
        F.when(low, advice).otherwise(F.lit(0.0)).alias("recommended_order_quantity"),
    )


def inventory_latest(fact_inventory: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                     as_of=None) -> DataFrame:
    groups = inventory_groups(fact_inventory, as_of)
    return map_ids(groups, _catalogs(dim_stores, dim_products), STORE_PRODUCT)


def store_inventory(fact_inventory: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                    store_id: str, as_of=None) -> DataFrame:
    """Latest inventory of one store (readable id, exact match)."""
    return inventory_latest(fact_inventory, dim_stores, dim_products, as_of).where(F.col("store_id") == F.lit(store_id))


def inventory_status(fact_inventory: DataFrame, as_of=None) -> DataFrame:
    """Pairs, pairs below their reorder point, and stockout rate of the latest state."""
    groups = inventory_groups(fact_inventory, as_of)
    total = F.count(F.lit(1))
    return groups.agg(
        total.cast("bigint").alias("total"),
        F.count_if(F.col("quantity") < F.col("reorder_point")).cast("bigint").alias("low_stock"),
        F.round(F.count_if(F.col("quantity") <= 0) / F.greatest(total, F.lit(1)), 4).alias("stockout_rate"),
    )


def low_inventory_top(fact_inventory: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                      as_of=None, n: int = 15) -> DataFrame:
    """The ``n`` lowest-stock pairs among those below their reorder point."""
    low = inventory_groups(fact_inventory, as_of).where(F.col("quantity") < F.col("reorder_point"))
    head = top_n(low, n, [F.col("quantity").asc(), F.col("store_id").asc(), F.col("product_id").asc()])
    mapped = map_ids(head, _catalogs(dim_stores, dim_products), STORE_PRODUCT)
    return mapped.select("rank", "store_id", "product_id", "quantity", "safety_stock",
                         "recommended_order_quantity").orderBy("rank")


# ---------------------------------------------------------------- operations


def demand_sums() -> list:
    """requested / fulfilled / lost aggregate expressions (null added columns as 0)."""
    req = F.coalesce(F.col("requested_quantity"), F.lit(0.0))
    requested = F.coalesce(F.sum(F.when(req > 0, req)), F.lit(0.0)) + F.coalesce(
        F.sum(F.when(req == 0, F.col("quantity"))), F.lit(0.0)
    )
    fulfilled = F.coalesce(F.sum("quantity"), F.lit(0.0))
    lost = F.coalesce(F.sum(F.coalesce(F.col("lost_sales_quantity"), F.lit(0.0))), F.lit(0.0))
    return [requested, fulfilled, lost]


def one_per_event(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Replace-by-key read: one row per ``key`` (rows sharing a key are copies)."""
    return df.dropDuplicates([key])


def otif_parts(fact_deliveries: DataFrame) -> list:
    eligible = F.col("actual_delivery_time").isNotNull() & (
        F.coalesce(F.col("source"), F.lit("simulator")) == F.lit("simulator_v2")
    )
    on_time_in_full = (
        eligible
        & F.coalesce(F.col("actual_delivery_time") <= F.col("expected_delivery_time"), F.lit(False))
        & (F.col("delivered_quantity") >= F.col("ordered_quantity"))
    )
    return [F.count_if(eligible), F.count_if(on_time_in_full)]


def _kpi_parts(fact_inventory, fact_demand, fact_waste, fact_deliveries, as_of):
    groups = inventory_groups(fact_inventory, as_of)
    availability = groups.agg(
        F.coalesce(F.avg(F.when(F.col("quantity") > 0, 1.0).otherwise(0.0)), F.lit(0.0)).alias("availability_rate")
    )
    requested, fulfilled, lost = demand_sums()
    demand = recent(fact_demand, as_of, 7).agg(
        requested.alias("requested"), fulfilled.alias("fulfilled"), lost.alias("lost")
    )
    waste = one_per_event(recent(fact_waste, as_of, 7)).agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("waste_units"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0.0)).alias("waste_cost"),
    )
    eligible, otif = otif_parts(fact_deliveries)
    deliveries = recent(fact_deliveries, as_of, 7).agg(
        eligible.alias("otif_observations"),
        otif.alias("otif_hits"),
        F.coalesce(F.sum("delivered_quantity"), F.lit(0.0)).alias("delivered"),
        F.coalesce(F.sum("ordered_quantity"), F.lit(0.0)).alias("ordered"),
    )
    return availability, demand, waste, deliveries


def operations_kpis(fact_inventory: DataFrame, fact_demand: DataFrame, fact_waste: DataFrame,
                    fact_deliveries: DataFrame, as_of=None) -> DataFrame:
    """Seven-day availability, service level, waste, OTIF and fill rate in one row."""
    row = combine_rows(*_kpi_parts(fact_inventory, fact_demand, fact_waste, fact_deliveries, as_of))
    obs = F.col("otif_observations")
    return row.select(
        F.round("availability_rate", 4).alias("availability_rate"),
        F.round("requested", 2).alias("requested_units_7d"),
        F.round("fulfilled", 2).alias("fulfilled_units_7d"),
        F.round("lost", 2).alias("lost_sales_units_7d"),
        F.round(F.col("fulfilled") / F.greatest(F.col("requested"), F.lit(1.0)), 4).alias("service_level_7d"),
        F.round("waste_units", 2).alias("waste_units_7d"),
        F.round("waste_cost", 2).alias("waste_cost_7d"),
        obs.cast("bigint").alias("otif_observations"),
        F.round(F.col("otif_hits") / F.greatest(obs, F.lit(1)), 4).alias("otif_rate"),
        F.when(obs < 30, "warming_up").otherwise("ready").alias("otif_status"),
        F.round(F.col("delivered") / F.greatest(F.col("ordered"), F.lit(1.0)), 4).alias("delivery_fill_rate"),
    )


def context_kpis(fact_demand: DataFrame, fact_waste: DataFrame, fact_deliveries: DataFrame, as_of=None) -> DataFrame:
    """The same seven-day parts, unrounded, for the question-answering context."""
    requested, fulfilled, lost = demand_sums()
    demand = recent(fact_demand, as_of, 7).agg(
        requested.alias("requested_units"), fulfilled.alias("fulfilled_units"), lost.alias("lost_sales_units")
    )
    waste = one_per_event(recent(fact_waste, as_of, 7)).agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("waste_units"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0.0)).alias("waste_cost_eur"),
    )
    eligible, otif = otif_parts(fact_deliveries)
    deliveries = recent(fact_deliveries, as_of, 7).agg(
        eligible.alias("otif_observations"), otif.alias("otif_hits")
    )
    row = combine_rows(demand, waste, deliveries)
    return row.select(
        F.col("requested_units").cast("double"),
        F.col("fulfilled_units").cast("double"),
        F.col("lost_sales_units").cast("double"),
        F.col("waste_units").cast("double"),
        F.col("waste_cost_eur").cast("double"),
        (F.col("otif_hits") / F.greatest(F.col("otif_observations"), F.lit(1))).alias("otif_rate"),
        F.col("otif_observations").cast("bigint"),
    )


def context_counters(arrivals: DataFrame, fact_orders: DataFrame, supply_alerts: DataFrame, as_of=None) -> DataFrame:
    """Landed events, orders and alerts of the last 24 hours."""
    events = landed_events(arrivals)
    orders = fact_orders.agg(F.count(F.lit(1)).alias("orders"))
    alerts = recent(supply_alerts, as_of, 1).agg(F.count(F.lit(1)).alias("active_alerts_24h"))
    return combine_rows(events, orders, alerts).select(
        F.col("events_processed").cast("bigint"), F.col("orders").cast("bigint"),
        F.col("active_alerts_24h").cast("bigint"),
    )


# ---------------------------------------------------------------- demand


def daily_product_demand(fact_demand: DataFrame, dim_products: DataFrame, as_of=None) -> DataFrame:
    """Units per UTC day and stored product over seven days, ids mapped afterwards."""
    daily = (
        recent(fact_demand, as_of, 7)
        .groupBy(utc_date("event_time").alias("day"), "product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return map_ids(daily, _catalogs(dim_products=dim_products), {"product_id": "product"}).select(
        "day", "product_id", "quantity"
    )


def product_demand(fact_demand: DataFrame, dim_products: DataFrame, product_id: str, as_of=None) -> DataFrame:
    return daily_product_demand(fact_demand, dim_products, as_of).where(F.col("product_id") == F.lit(product_id))


def top_products(fact_demand: DataFrame, dim_products: DataFrame, as_of=None, n: int = 10) -> DataFrame:
    """Products with most units in seven days (rounded), top ``n``."""
    units = (
        recent(fact_demand, as_of, 7)
        .groupBy("product_id")
        .agg(F.round(F.sum("quantity"), 2).alias("units_7d"))
    )
    head = top_n(units, n, [F.col("units_7d").desc(), F.col("product_id").asc()])
    mapped = map_ids(head, _catalogs(dim_products=dim_products), {"product_id": "product"})
    return mapped.select("rank", "product_id", "units_7d").orderBy("rank")


def hourly_demand_trend(spark, fact_demand: DataFrame, as_of=None, hours: int = 168) -> DataFrame:
    """Exactly ``hours`` hourly points ending at the hour of ``as_of``; gaps are 0."""
    end = to_instant(as_of)
    top = end.replace(minute=0, second=0, microsecond=0)
    spine = spark.range(hours).select(
        (ts_lit(top) - F.make_dt_interval(hours=F.lit(hours - 1) - F.col("id").cast("int"))).alias("hour")
    )
    sums = (
        recent(fact_demand, end, 7, inclusive_start=True)
        .groupBy(utc_hour("event_time").alias("hour"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    return (
        spine.join(sums, "hour", "left")
        .select("hour", F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"))
        .orderBy("hour")
    )


# ---------------------------------------------------------------- weather


WEATHER_FIELDS = [
    ("temperature_c", "temperature_c"),
    ("feels_like_c", "feels_like_c"),
    ("humidity_pct", "humidity_pct"),
    ("wind_speed_mps", "wind_speed_mps"),
    ("rain_1h_mm", "rain_1h_mm"),
    ("weather_main", "condition"),
    ("description", "description"),
    ("icon", "icon"),
]


def latest_weather_by_city(fact_weather: DataFrame) -> DataFrame:
    """Per normalised city, each field from its own newest non-null observation."""
    named = fact_weather.withColumn("city", normalised_city("city"))
    aggs = [latest_non_null(src).alias(dst) for src, dst in WEATHER_FIELDS]
    return named.groupBy("city").agg(*aggs, F.max("event_time").alias("observed_at"))


def weather_context(fact_weather: DataFrame, n: int = 20) -> DataFrame:
    latest = latest_weather_by_city(fact_weather)
    return top_n(latest, n, [F.col("city").asc()], rank_col=None).select(
        "city", "temperature_c", "humidity_pct", "wind_speed_mps", "rain_1h_mm", "condition", "description",
        "observed_at",
    ).orderBy("city")


# ---------------------------------------------------------------- suppliers


def supplier_groups(fact_deliveries: DataFrame) -> DataFrame:
    """Per stored supplier: deliveries, mean per-row fill rate, delayed share."""
    ratio = F.when(F.col("ordered_quantity") != 0, F.col("delivered_quantity") / F.col("ordered_quantity"))
    n = F.count(F.lit(1))
    return fact_deliveries.groupBy("supplier_id").agg(
        n.cast("bigint").alias("deliveries"),
        F.avg(ratio).alias("avg_fill_rate"),
        (F.count_if(F.col("status") == "delayed") / n).alias("delay_rate"),
    )


def supplier_performance(fact_deliveries: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    groups = supplier_groups(fact_deliveries)
    return map_ids(groups, _catalogs(dim_suppliers=dim_suppliers), {"supplier_id": "supplier"})


def supplier_performance_one(fact_deliveries: DataFrame, dim_suppliers: DataFrame, supplier_id: str) -> DataFrame:
    return supplier_performance(fact_deliveries, dim_suppliers).where(F.col("supplier_id") == F.lit(supplier_id))


def top_delay_suppliers(fact_deliveries: DataFrame, dim_suppliers: DataFrame, n: int = 10) -> DataFrame:
    rounded = supplier_groups(fact_deliveries).select(
        "supplier_id", "deliveries",
        F.round("avg_fill_rate", 3).alias("fill_rate"),
        F.round("delay_rate", 3).alias("delay_rate"),
    )
    head = top_n(rounded, n, [F.col("delay_rate").desc(), F.col("supplier_id").asc()])
    mapped = map_ids(head, _catalogs(dim_suppliers=dim_suppliers), {"supplier_id": "supplier"})
    return mapped.select("rank", "supplier_id", "deliveries", "fill_rate", "delay_rate").orderBy("rank")


def supplier_kpis(fact_deliveries: DataFrame) -> DataFrame:
    """On-time rate and ratio-of-sums fill rate over deliveries with both times."""
    timed = fact_deliveries.where(
        F.col("expected_delivery_time").isNotNull() & F.col("actual_delivery_time").isNotNull()
    )
    n = F.count(F.lit(1))
    return timed.groupBy("supplier_id").agg(
        n.cast("bigint").alias("deliveries"),
        F.round(F.count_if(F.col("actual_delivery_time") <= F.col("expected_delivery_time")) / n, 4).alias("on_time_rate"),
        F.round(F.sum("delivered_quantity") / F.greatest(F.sum("ordered_quantity"), F.lit(1.0)), 4).alias("fill_rate"),
    )


# ---------------------------------------------------------------- alerts

ALERT_COLUMNS = ["alert_id", "event_time", "type", "severity", "store_id", "product_id", "supplier_id", "message"]
ALERT_IDS = {"store_id": "store", "product_id": "product", "supplier_id": "supplier"}


def alert_order():
    """Newest first, ties by alert id."""
    return [F.col("event_time").desc(), F.col("alert_id").asc()]


def clamp_limit(limit: int | None, default: int = 50, low: int = 1, high: int = 500) -> int:
    value = default if limit is None else int(limit)
    return max(low, min(value, high))


def recent_alerts(supply_alerts: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                  dim_suppliers: DataFrame, limit: int | None = 50) -> DataFrame:
    """Newest alerts first (ties by id), ``limit`` clamped to 1..500."""
    head = top_n(supply_alerts, clamp_limit(limit), alert_order(), rank_col="__rank")
    mapped = map_ids(head, _catalogs(dim_stores, dim_products, dim_suppliers), ALERT_IDS)
    return mapped.orderBy("__rank").select(
        "alert_id", "event_time", F.col("alert_type").alias("type"), "severity", "store_id", "product_id",
        "supplier_id", "message",
    )


_ALERT_ID_CHARS = re.compile(r"[0-9A-Fa-f-]*")


def alert_lookup(supply_alerts: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                 dim_suppliers: DataFrame, alert_id: str) -> DataFrame:
    """The alert with this id (case-insensitive); a malformed id gives no row."""
    alert_id = alert_id if alert_id and _ALERT_ID_CHARS.fullmatch(alert_id) else ""
    # Ids are nearly always in one case; a plain comparison lets the scan skip most of the table.
    hit = supply_alerts.where(F.col("alert_id").isin(alert_id.lower(), alert_id.upper()) & F.lit(bool(alert_id))).limit(1)
    if alert_id and hit.isEmpty():
        # Only hex digits and '-' can match, so folding A-F is a full case fold here.
        hit = supply_alerts.where(F.translate(F.col("alert_id"), "ABCDEF", "abcdef") == F.lit(alert_id.lower())).limit(1)
    mapped = map_ids(hit, _catalogs(dim_stores, dim_products, dim_suppliers), ALERT_IDS)
    return mapped.select(
        "alert_id", "event_time", F.col("alert_type").alias("type"), "severity", "store_id", "product_id",
        "supplier_id", "message",
    )


RISK_EXPLANATION_SUFFIX = " detected from live operational events."
RISK_ACTION = "Review current stock and expedite replenishment where needed."


def risk_summary(supply_alerts: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                 dim_suppliers: DataFrame, as_of=None, n: int = 20) -> DataFrame:
    """System status and risk lists from the ``n`` newest alerts."""
    head = top_n(supply_alerts, n, alert_order(), rank_col="pos")
    mapped = map_ids(head, _catalogs(dim_stores, dim_products, dim_suppliers), ALERT_IDS)
    risk = F.struct(
        F.col("alert_type").alias("type"), F.col("store_id").alias("store"), F.col("product_id").alias("product"),
        F.col("severity").alias("severity"), F.col("supplier_id").alias("supplier"),
    )
    ranked = F.array_sort(F.collect_list(F.struct(F.col("pos"), risk.alias("risk"))))
    row = mapped.agg(
        ranked.alias("ranked"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("severity") == "high").alias("high"),
    )
    risks = F.transform(F.col("ranked"), lambda x: x["risk"])
    status = F.when(F.col("high") > 0, "critical").when(F.col("n") > 0, "warning").otherwise("healthy")
    actions = F.transform(
        risks,
        lambda r: F.struct(
            r["type"].alias("type"), r["store"].alias("store"), r["product"].alias("product"),
            r["severity"].alias("severity"), r["supplier"].alias("supplier"),
            F.concat(r["type"], F.lit(RISK_EXPLANATION_SUFFIX)).alias("explanation"),
            F.lit(RISK_ACTION).alias("recommended_action"),
        ),
    )
    return row.select(
        ts_lit(to_instant(as_of)).alias("generated_at"),
        status.alias("system_status"),
        risks.alias("top_risks"),
        F.filter(risks, lambda r: r["type"] == "supplier_delay").alias("supplier_risks"),
        F.filter(risks, lambda r: r["type"] == "demand_spike").alias("demand_anomalies"),
        actions.alias("recommended_actions"),
    )
