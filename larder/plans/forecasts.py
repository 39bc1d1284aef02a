"""Forecast of the coming week, with its models and results in lasting tables."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from larder.functions.time import to_instant
from larder.operators import weekly_forecast as W
from larder.plans.common import derived_folder, tables
from larder.session import new_run_dir
from larder.streaming.sinks import path_exists


def next_week_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily demand of the week from ``as_of`` on, per store and product.

    The model is saved under its ``as_of`` and used again when that is asked for
    once more.  Forecasts go to one table, where each run replaces its own rows.
    """
    t, run = tables(spark, root), f"{to_instant(as_of):%Y%m%dT%H%M%S}"
    folder, scratch = derived_folder(spark, "week-forecasts", root), f"{new_run_dir(spark, 'daily-units')}/data"
    W.daily_units(t.fact_demand, t.dim_stores, t.dim_products, as_of).write.parquet(scratch)
    daily, saved = spark.read.parquet(scratch), f"{folder}/models/{run}"
    if path_exists(spark, f"{saved}/data/_SUCCESS"):
        model = LinearRegressionModel.load(saved)
    elif model := W.train(daily, as_of):
        model.write().overwrite().save(saved)
    found, path = W.forecast(daily, model, as_of), f"{folder}/forecasts/run={run}"
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)
