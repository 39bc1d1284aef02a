"""Runnable question-answering jobs over the prompts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.time import ts_lit
from larder.operators import prompts as P
from larder.plans import reports
from larder.plans.common import as_of_default, tables


def prompt_validation(spark: SparkSession, root: str) -> DataFrame:
    return P.validate(tables(spark, root).prompts)


def prompt_topics(spark: SparkSession, root: str) -> DataFrame:
    return P.route(prompt_validation(spark, root))


def question_context(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The facts behind every answer at ``as_of``, as one structured record."""
    as_of = as_of_default(as_of)
    alerts = reports.recent_alerts(spark, root, 20).withColumn("rank", -F.unix_micros("event_time"))
    return P.question_context(
        ts_lit(as_of),
        records={
            "overview": reports.context_counters(spark, root, as_of),
            "operational_kpis_7d": reports.context_kpis(spark, root, as_of),
        },
        lists={
            "low_inventory": (reports.low_inventory_top(spark, root, as_of), ["rank"]),
            "demand_top_7d": (reports.top_products_7d(spark, root, as_of), ["rank"]),
            "supplier_performance": (reports.top_delay_suppliers(spark, root), ["rank"]),
            "recent_alerts": (alerts, ["rank", "alert_id"]),
            "recent_forecasts": (reports.recent_forecasts_context(spark, root, as_of), ["rank"]),
            "weather_by_city": (reports.weather_context(spark, root), ["city"]),
        },
    )


def prompt_sections(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return P.sections(prompt_topics(spark, root), P.write_sections(question_context(spark, root, as_of).first()))


def prompt_answers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return P.answers(prompt_validation(spark, root), P.write_sections(question_context(spark, root, as_of).first()))
