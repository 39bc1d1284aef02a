"""Stock between counts, reorder points from demand, and transfers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.ids import map_ids
from larder.functions.latest import latest_row
from larder.functions.neighbours import with_neighbours
from larder.functions.time import recent, to_instant, ts_lit, utc_date
from larder.operators.analytics import lead_times
from larder.operators.kpi import one_per_event

SERIES = ["store_id", "product_id"]
IDS = {"store_id": "store", "product_id": "product"}
TARGET_STOCK = 70.0
LEAST_TRANSFER = 0.005
DEMAND_DAYS = 30


def stock_flow_audit(fact_inventory: DataFrame, fact_deliveries: DataFrame, fact_demand: DataFrame, fact_waste: DataFrame,
                     dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each stock count beside the one before it and what moved in between; what that doesn't explain is lost or found stock."""
    catalogs = {"store": dim_stores, "product": dim_products}
    counts = map_ids(fact_inventory, catalogs, IDS).groupBy(*SERIES, "event_time").agg(F.max_by("quantity", "event_id").alias("quantity"))
    rows = counts.select(*SERIES, "event_time", F.lit(1).alias("is_count"), F.struct("event_time", "quantity").alias("count"))
    moved = {"delivered": (fact_deliveries, "delivered_quantity"), "sold": (fact_demand, "quantity"), "wasted": (fact_waste, "quantity")}
    for name, (facts, quantity) in moved.items():
        units = map_ids(one_per_event(facts), catalogs, IDS).select(*SERIES, "event_time", F.lit(0).alias("is_count"), F.col(quantity).alias(name))
        rows = rows.unionByName(units, allowMissingColumns=True)
    # What moved at the instant of a count was counted, so it goes before the count.
    near = with_neighbours(rows, SERIES, "count", utc_date("event_time"), ["event_time", "is_count"])
    periods = near.withColumn("until", F.coalesce("count", "after")).where("until is not null").groupBy(*SERIES, "until").agg(
        F.max(F.when(F.col("is_count") == 1, F.col("before"))).alias("previous"),
        *(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in moved))
    expected = F.col("previous.quantity") + F.col("delivered") - F.col("sold") - F.col("wasted")
    return periods.where("previous is not null").select(
        *SERIES, F.col("until.event_time").alias("counted_at"), F.col("previous.event_time").alias("previous_at"),
        F.col("previous.quantity").alias("previous_quantity"), *moved, F.col("until.quantity").alias("quantity"),
        F.round(F.col("until.quantity") - expected, 2).alias("unexplained"))


def replenishment_policy(fact_demand: DataFrame, fact_inventory: DataFrame, dim_stores: DataFrame, dim_products: DataFrame,
                         dim_suppliers: DataFrame, as_of=None, service_factor: float = 1.645) -> DataFrame:
    """Reorder point and target stock per store and product, from 30 days of demand and the supplier's lead time.

    ``service_factor`` is how many standard deviations of demand the safety stock
    covers; 1.645 serves 95% of the lead times in full.
    """
    catalogs, end = {"store": dim_stores, "product": dim_products}, ts_lit(to_instant(as_of))
    wanted = F.when(F.col("requested_quantity") > 0, F.col("requested_quantity")).otherwise(F.col("quantity"))
    days_ago = F.floor((F.unix_micros(end) - F.unix_micros("event_time")) / F.lit(86_400_000_000))
    days = map_ids(one_per_event(recent(fact_demand, as_of, DEMAND_DAYS)), catalogs, IDS).groupBy(
        *SERIES, days_ago.alias("days_ago")).agg(F.sum(wanted).alias("units"))
    # Days without rows count as 0: they add to the spread what lies between 0 and the mean of the others.
    n, mean = F.count("units"), F.avg("units")
    spread = n * F.var_pop("units") + n * (DEMAND_DAYS - n) / DEMAND_DAYS * mean * mean
    demand = days.groupBy(*SERIES).agg((F.sum("units") / DEMAND_DAYS).alias("mean_demand"), F.sqrt(spread / DEMAND_DAYS).alias("stddev_demand"))
    current = map_ids(fact_inventory.where(F.col("event_time") <= end), catalogs, IDS).groupBy(*SERIES).agg(
        latest_row("reorder_point").getField("reorder_point").alias("current_reorder_point"))
    safety = F.lit(float(service_factor)) * F.col("stddev_demand") * F.sqrt("lead_time_days")
    return demand.join(lead_times(dim_products, dim_suppliers), "product_id", "left").join(current, SERIES, "left").withColumn(
        "safety_stock", safety).withColumn("reorder_point", F.col("mean_demand") * F.col("lead_time_days") + F.col("safety_stock")).select(
        *SERIES, "mean_demand", "stddev_demand", "lead_time_days", "safety_stock", "reorder_point",
        (F.col("reorder_point") + 7 * F.col("mean_demand")).alias("target_stock"), "current_reorder_point")


def stock_transfer_plan(fact_inventory: DataFrame, dim_stores: DataFrame, dim_products: DataFrame, as_of=None) -> DataFrame:
    """Units to move from stores with stock to spare to those of the same region that lack it, largest first.

    The needs of a region and product are laid end to end on a line, and so is what
    others can spare.  Between two neighbouring ends on that line, units pass from
    one store to one other.
    """
    stock = map_ids(recent(fact_inventory, as_of, 7), {"store": dim_stores, "product": dim_products}, IDS).groupBy(*SERIES).agg(
        latest_row("quantity", "reorder_point").alias("now")).select(*SERIES, "now.*")
    regions = dim_stores.groupBy("store_id").agg(F.first("region").alias("region"))
    short = F.col("quantity") < F.least("reorder_point", F.lit(TARGET_STOCK))
    sides = stock.join(regions, "store_id").where(short | (F.col("quantity") > TARGET_STOCK)).select(
        "region", "product_id", "store_id", short.alias("short"), F.abs(F.col("quantity") - TARGET_STOCK).alias("size"))
    group = Window.partitionBy("region", "product_id")
    line = Window.partitionBy("region", "product_id", "short").orderBy(F.desc("size"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = sides.withColumn("end", F.sum("size").over(line))
    backwards = group.orderBy(F.desc("end"), "short", "store_id")
    seen = backwards.rowsBetween(Window.unboundedPreceding, 0)
    store = lambda of: F.last(F.when(of, F.col("store_id")), ignorenulls=True).over(seen)
    return ends.select(
        "region", "product_id", store(~F.col("short")).alias("from_store_id"), store(F.col("short")).alias("to_store_id"),
        (F.col("end") - F.lead("end", 1, 0.0).over(backwards)).alias("units"),
    ).where(F.col("from_store_id").isNotNull() & F.col("to_store_id").isNotNull() & (F.col("units") >= LEAST_TRANSFER))
