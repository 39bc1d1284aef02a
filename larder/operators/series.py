"""Daily demand series per (product_id, store_id): features, baselines, backtests.

A series is the daily sum of ``fact_demand.quantity`` per stored product and
store.  Series work is partitioned by (product_id, store_id), never by product
alone, because one product carries a large share of all demand rows; the
daily aggregation runs with a partial (map-side) aggregate first, so a hot
product never reaches a single task as raw rows.

Two notions of "earlier" are kept apart on purpose: lag and rolling features
count observed rows of the series, while seasonal comparisons look up the
value exactly seven calendar days earlier (a range frame over the day number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import recent, utc_date

SERIES = ["product_id", "store_id"]
SEASONAL_METHOD = "seasonal naive · same weekday last week"


def daily_series(fact_demand: DataFrame, as_of=None, days: int | None = None) -> DataFrame:
    """(product_id, store_id, day, quantity): daily sums, optionally in a window."""
    rows = fact_demand
    if days is not None:
        rows = recent(rows, as_of, days)
    return rows.groupBy(*SERIES, utc_date("event_time").alias("day")).agg(F.sum("quantity").alias("quantity"))


def _by_day(desc: bool = False):
    order = F.col("day").desc() if desc else F.col("day").asc()
    return Window.partitionBy(*SERIES).orderBy(order)


def demand_features(fact_demand: DataFrame) -> DataFrame:
    """Leakage-free lag-1, lag-7 (rows), rolling mean of the 7 prior rows, weekday."""
    daily = daily_series(fact_demand)
    w = _by_day()
    return daily.select(
        *SERIES,
        "day",
        "quantity",
        F.lag("quantity", 1).over(w).alias("demand_lag_1"),
        F.lag("quantity", 7).over(w).alias("demand_lag_7"),
        F.avg("quantity").over(w.rowsBetween(-7, -1)).alias("rolling_demand_7"),
        F.weekday("day").alias("day_of_week"),
    )


def baseline_forecast(fact_demand: DataFrame, as_of=None) -> DataFrame:
    """Mean of the latest seven observed daily sums per series in 30 days."""
    daily = daily_series(fact_demand, as_of, 30)
    recent = daily.withColumn("k", F.row_number().over(_by_day(desc=True))).where(F.col("k") <= 7)
    return recent.groupBy(*SERIES).agg(F.avg("quantity").alias("predicted_demand"))


def seasonal_naive_forecast(fact_demand: DataFrame, as_of=None) -> DataFrame:
    """Next week's demand per day = the same weekday of the last seven days."""
    daily = daily_series(fact_demand, as_of, 7)
    return daily.select(
        *SERIES, F.date_add("day", 7).alias("target_day"), F.col("quantity").alias("predicted_demand")
    )


def with_week_earlier(daily: DataFrame) -> DataFrame:
    """Adds ``earlier``: the series' value exactly 7 calendar days before, or null."""
    day_number = F.unix_date("day")
    w = Window.partitionBy(*SERIES).orderBy(day_number).rangeBetween(-7, -7)
    return daily.withColumn("earlier", F.first("quantity").over(w))


def seasonal_comparisons(fact_demand: DataFrame, as_of=None, days: int = 35) -> DataFrame:
    """Series-days of the window that have a value 7 calendar days earlier."""
    daily = with_week_earlier(daily_series(fact_demand, as_of, days))
    return daily.withColumn("error", F.abs(F.col("quantity") - F.col("earlier")))


def forecast_backtest(fact_demand: DataFrame, as_of=None) -> DataFrame:
    """One-row seasonal-naive backtest over 35 days: comparisons, MAE, WAPE."""
    compared = seasonal_comparisons(fact_demand, as_of).where(F.col("earlier").isNotNull())
    n = F.count(F.lit(1))
    errors = F.coalesce(F.sum("error"), F.lit(0.0))
    actual = F.coalesce(F.sum("quantity"), F.lit(0.0))
    return compared.agg(
        F.lit(SEASONAL_METHOD).alias("method"),
        n.cast("bigint").alias("comparisons"),
        F.round(errors / F.greatest(n, F.lit(1)), 2).alias("mae_units"),
        F.round(errors / F.greatest(actual, F.lit(1.0)), 4).alias("wape"),
        F.when(n > 0, "ready").otherwise("warming_up").alias("status"),
    )


def forecast_accuracy_by_product(fact_demand: DataFrame, as_of=None) -> DataFrame:
    """Seasonal-naive comparisons, MAE and WAPE per product (unrounded)."""
    rows = seasonal_comparisons(fact_demand, as_of)
    hit = F.col("earlier").isNotNull()
    n = F.count_if(hit)
    errors = F.coalesce(F.sum(F.when(hit, F.col("error"))), F.lit(0.0))
    actual = F.coalesce(F.sum(F.when(hit, F.col("quantity"))), F.lit(0.0))
    return rows.groupBy("product_id").agg(
        n.cast("bigint").alias("comparisons"),
        (errors / F.greatest(n, F.lit(1))).alias("mae_units"),
        (errors / F.greatest(actual, F.lit(1.0))).alias("wape"),
    )
