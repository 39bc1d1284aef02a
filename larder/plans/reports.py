"""Runnable KPI, series and model jobs over a folder of landed tables.

Each function takes ``(spark, root)`` -- the session and the folder holding
the tables -- plus optional parameters, and returns a DataFrame.  They bind
the table readers of ``larder.sources`` to the operators of
``larder.operators``; no work happens until the caller acts on the result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from larder.functions.time import DEFAULT_AS_OF
from larder.operators import kpi, models, series
from larder.operators.isolation import demand_anomaly_scores as _scores
from larder.plans.common import as_of_default, ingest_table, model_outputs_for, tables
from larder.session import new_run_dir


# ------------------------------------------------------------ overview and inventory


def overview_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.overview_counts(ingest_table(spark, root, "arrivals"), t.fact_orders, t.fact_inventory, t.supply_alerts, as_of_default(as_of))


def inventory_latest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.inventory_latest(t.fact_inventory, t.dim_stores, t.dim_products, as_of_default(as_of))


def store_inventory(spark: SparkSession, root: str, store_id: str = "muehltal01", as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.store_inventory(t.fact_inventory, t.dim_stores, t.dim_products, store_id, as_of_default(as_of))


def inventory_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return kpi.inventory_status(tables(spark, root).fact_inventory, as_of_default(as_of))


def low_inventory_top(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.low_inventory_top(t.fact_inventory, t.dim_stores, t.dim_products, as_of_default(as_of))


def operations_kpis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.operations_kpis(t.fact_inventory, t.fact_demand, t.fact_waste, t.fact_deliveries, as_of_default(as_of))


def context_kpis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.context_kpis(t.fact_demand, t.fact_waste, t.fact_deliveries, as_of_default(as_of))


def context_counters(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.context_counters(ingest_table(spark, root, "arrivals"), t.fact_orders, t.supply_alerts, as_of_default(as_of))


# ------------------------------------------------------------ demand


def daily_product_demand(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.daily_product_demand(t.fact_demand, t.dim_products, as_of_default(as_of))


def product_demand(spark: SparkSession, root: str, product_id: str = "tomatoFlakes_250g", as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.product_demand(t.fact_demand, t.dim_products, product_id, as_of_default(as_of))


def top_products_7d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.top_products(t.fact_demand, t.dim_products, as_of_default(as_of))


def hourly_demand_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return kpi.hourly_demand_trend(spark, tables(spark, root).fact_demand, as_of_default(as_of))


# ------------------------------------------------------------ weather


def latest_weather_by_city(spark: SparkSession, root: str) -> DataFrame:
    return kpi.latest_weather_by_city(tables(spark, root).fact_weather)


def weather_context(spark: SparkSession, root: str) -> DataFrame:
    return kpi.weather_context(tables(spark, root).fact_weather)


# ------------------------------------------------------------ suppliers


def supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return kpi.supplier_performance(t.fact_deliveries, t.dim_suppliers)


def supplier_performance_one(spark: SparkSession, root: str, supplier_id: str = "mobaFrische00") -> DataFrame:
    t = tables(spark, root)
    return kpi.supplier_performance_one(t.fact_deliveries, t.dim_suppliers, supplier_id)


def top_delay_suppliers(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return kpi.top_delay_suppliers(t.fact_deliveries, t.dim_suppliers)


def supplier_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpi.supplier_kpis(tables(spark, root).fact_deliveries)


# ------------------------------------------------------------ alerts


def recent_alerts(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    t = tables(spark, root)
    return kpi.recent_alerts(t.supply_alerts, t.dim_stores, t.dim_products, t.dim_suppliers, limit)


def alert_lookup(spark: SparkSession, root: str, alert_id: str | None = None) -> DataFrame:
    """Look one alert up; without an id, the newest alert's id is used."""
    t = tables(spark, root)
    if alert_id is None:
        newest = kpi.recent_alerts(t.supply_alerts, t.dim_stores, t.dim_products, t.dim_suppliers, 1).first()
        alert_id = newest["alert_id"].upper() if newest else ""
    return kpi.alert_lookup(t.supply_alerts, t.dim_stores, t.dim_products, t.dim_suppliers, alert_id)


def risk_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = tables(spark, root)
    return kpi.risk_summary(t.supply_alerts, t.dim_stores, t.dim_products, t.dim_suppliers, as_of_default(as_of))


# ------------------------------------------------------------ series and models


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    return series.demand_features(tables(spark, root).fact_demand)


def baseline_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return series.baseline_forecast(tables(spark, root).fact_demand, as_of_default(as_of))


def seasonal_naive_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return series.seasonal_naive_forecast(tables(spark, root).fact_demand, as_of_default(as_of))


def forecast_backtest(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return series.forecast_backtest(tables(spark, root).fact_demand, as_of_default(as_of))


def forecast_accuracy_by_product(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return series.forecast_accuracy_by_product(tables(spark, root).fact_demand, as_of_default(as_of))


def demand_anomaly_scores(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _scores(tables(spark, root).fact_demand, as_of_default(as_of))


def model_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Run the model pass, append it to the outputs table and read the pass back."""
    return model_outputs_for(spark, root, as_of_default(as_of))


MONDAYS = tuple(DEFAULT_AS_OF - timedelta(weeks=n) for n in range(12, -1, -1))


def model_outputs_history(spark: SparkSession, root: str, passes=MONDAYS) -> DataFrame:
    """Each series' forecast and anomaly score at every pass, beside its forecast at the pass before."""
    return models.with_previous_forecast(model_outputs_for(spark, root, *passes))


def product_forecast(spark: SparkSession, root: str, product_id: str = "tomatoFlakes_250g", as_of=None) -> DataFrame:
    from pyspark.sql import functions as F

    from larder.functions.frames import top_n
    from larder.functions.ids import map_ids

    t = tables(spark, root)
    outputs = model_outputs_for(spark, root, as_of_default(as_of)).where(F.col("product_id") == F.lit(product_id))
    head = top_n(outputs, 100, [F.col("generated_at").desc(), F.col("store_id").asc()], rank_col="__rank")
    mapped = map_ids(head, {"store": t.dim_stores}, {"store_id": "store"})
    return mapped.orderBy("__rank").select("store_id", "predicted_demand", "anomaly_score", "generated_at")


def recent_forecasts_context(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    from pyspark.sql import functions as F

    from larder.functions.frames import top_n
    from larder.functions.ids import map_ids

    t = tables(spark, root)
    outputs = model_outputs_for(spark, root, as_of_default(as_of))
    head = top_n(
        outputs, 10, [F.col("generated_at").desc(), F.col("product_id").asc(), F.col("store_id").asc()]
    )
    mapped = map_ids(head, {"store": t.dim_stores, "product": t.dim_products},
                     {"store_id": "store", "product_id": "product"})
    return mapped.orderBy("rank").select(
        "rank", "product_id", "store_id", "predicted_demand", "anomaly_score", "generated_at"
    )


def _trained(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Store the forecast table, fit and save the forecaster, and return its holdout rows."""
    path = new_run_dir(spark, "forecaster")
    table = models.forecast_table(tables(spark, root).fact_demand, as_of)
    table.write.parquet(f"{path}/table")
    return models.train_forecaster(spark.read.schema(table.schema).parquet(f"{path}/table"), as_of, f"{path}/model")[1]


def forecaster_training(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fit the forecaster, save it under the scratch root, return holdout predictions."""
    return _trained(spark, root, as_of_default(as_of)).select("product_id", "store_id", "day", "quantity", "prediction")


def forecast_holdout_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return models.holdout_metrics(_trained(spark, root, as_of_default(as_of)))
