"""Daily demand of the coming week per store and product, from one model of all series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ids import map_ids
from larder.functions.time import recent, to_instant, utc_date
from larder.operators.kpi import one_per_event

SERIES = ["product_id", "store_id"]
FEATURES = ["month_mean", "week_mean", "weekday_mean"]
WINDOW = 30
TRAINED_WEEKS = 2


def daily_units(fact_demand: DataFrame, dim_stores: DataFrame, dim_products: DataFrame, as_of=None) -> DataFrame:
    """Units sold per series and UTC date, as far back as training looks; ``recent`` tells rows of the last 30 days."""
    rows = map_ids(one_per_event(recent(fact_demand, as_of, WINDOW + 1 + 7 * TRAINED_WEEKS)), {"store": dim_stores, "product": dim_products},
                   {"store_id": "store", "product_id": "product"})
    in_window = F.col("event_time") > F.lit(to_instant(as_of) - timedelta(days=WINDOW))
    return rows.groupBy(*SERIES, utc_date("event_time").alias("day")).agg(F.sum("quantity").alias("units"), F.max(in_window).alias("recent"))


def week_features(daily: DataFrame, as_of, weeks_back: list[int]) -> DataFrame:
    """A row for each series and each day of the weeks that start so many weeks before ``as_of``.

    Features use only days before the week: the mean of 30 days, of the last 7, and
    of the four last days that share the weekday.
    """
    starts = F.array(*(F.lit(to_instant(as_of).date() - timedelta(weeks=back)) for back in weeks_back))
    aged = daily.select("*", F.explode(starts).alias("start")).withColumn("age", F.date_diff("start", "day")).where(f"age BETWEEN 1 AND {WINDOW}")
    share = lambda condition, days: F.sum(F.when(condition, F.col("units")).otherwise(0.0)) / days
    weekdays = [share(F.col("age").isin(*range(7 - k, 29 - k, 7)), 4) for k in range(7)]
    means = aged.groupBy(*SERIES, "start").agg((F.sum("units") / WINDOW).alias("month_mean"), share(F.col("age") <= 7, 7).alias("week_mean"),
                                               F.array(*weekdays).alias("weekdays"))
    return means.select(*SERIES, "start", "month_mean", "week_mean", F.posexplode("weekdays").alias("ahead", "weekday_mean")).withColumn(
        "day", F.date_add("start", F.col("ahead"))).drop("start", "ahead")


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def train(daily: DataFrame, as_of=None) -> LinearRegressionModel | None:
    """Fit the units of the last whole weeks on what was known before each; None if there is nothing to learn from."""
    rows = week_features(daily, as_of, list(range(1, TRAINED_WEEKS + 1))).join(daily.select(*SERIES, "day", "units"), [*SERIES, "day"], "left").fillna(0.0, ["units"])
    return None if rows.isEmpty() else LinearRegression(labelCol="units", regParam=1e-6, solver="normal").fit(_vectors(rows))


def forecast(daily: DataFrame, model: LinearRegressionModel | None, as_of=None) -> DataFrame:
    """Units expected for each series of the last 30 days on the date of ``as_of`` and the six after it."""
    days = F.array(*(F.lit(to_instant(as_of).date() + timedelta(days=k)) for k in range(7)))
    wanted = daily.where("recent").select(*SERIES).distinct().select("*", F.explode(days).alias("day"))
    rows = wanted.join(week_features(daily, as_of, [0]), [*SERIES, "day"], "left").fillna(0.0, FEATURES)
    rows = model.transform(_vectors(rows)) if model else rows.withColumn("prediction", F.col("month_mean"))
    return rows.select(*SERIES, "day", F.round(F.greatest("prediction", F.lit(0.0)), 6).alias("predicted_demand"))
