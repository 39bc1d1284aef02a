"""The forecast of the coming week: held-out error, repeatability and what it may look at."""

import os

import pytest
from pyspark.sql import functions as F

from larder.operators import weekly_forecast as W
from larder.plans.common import derived_folder
from larder.plans.forecasts import next_week_forecast
from larder.sources import Tables
from larder.streaming.sinks import path_exists

AS_OF = "2026-05-25"


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_error_on_the_following_week(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    t, found = Tables(spark, root), next_week_forecast(spark, root, AS_OF)
    sold = W.daily_units(t.fact_demand, t.dim_stores, t.dim_products, "2026-06-01").select(*W.SERIES, "day", "units")
    before = W.daily_units(t.fact_demand, t.dim_stores, t.dim_products, AS_OF).where("recent").groupBy(*W.SERIES).agg((F.sum("units") / 30).alias("mean"))
    rows = found.join(sold, [*W.SERIES, "day"], "left").fillna(0.0, ["units"]).join(before, W.SERIES)
    error = lambda name: F.sqrt(F.avg((F.col("units") - F.col(name)) ** 2))
    ours, simple, n, least = rows.agg(error("predicted_demand"), error("mean"), F.count(F.lit(1)), F.min("predicted_demand")).first()
    print(tables, ours, simple)
    assert n == found.count() == 7 * before.count() and least >= 0 and ours <= 1.05 * simple


def test_same_rows_again_and_nothing_later_is_used(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t, first = Tables(spark, root), next_week_forecast(spark, root, AS_OF).collect()
    assert path_exists(spark, f"{derived_folder(spark, 'week-forecasts', root)}/models/20260525T000000/data/_SUCCESS")
    assert sorted(next_week_forecast(spark, root, AS_OF).collect()) == sorted(first)
    known = W.daily_units(t.fact_demand.where("event_time <= timestamp'2026-05-25 00:00:00Z'"), t.dim_stores, t.dim_products, AS_OF).cache()
    assert sorted(W.forecast(known, W.train(known, AS_OF), AS_OF).collect()) == sorted(first)


def test_no_demand_gives_no_rows(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    none = W.daily_units(t.fact_demand.limit(0), t.dim_stores, t.dim_products)
    assert W.forecast(none, W.train(none), None).count() == 0
