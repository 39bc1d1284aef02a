"""Weather-provider responses -> weather observation events.

The provider answers a call for one city of the store catalog with a nested
JSON document (epoch-second ``dt``, ``main`` readings, ``wind``, an optional
``rain`` map and a ``weather`` list).  ``flatten_responses`` turns each usable
answer into an event of the form the ingest stream accepts; ``failed_responses``
keeps the others with what is wrong with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import envelope as E

RESPONSE_SCHEMA = (
    "dt BIGINT, name STRING, "
    "coord STRUCT<lat: DOUBLE, lon: DOUBLE>, "
    "sys STRUCT<country: STRING>, "
    "main STRUCT<temp: DOUBLE, feels_like: DOUBLE, humidity: INT, pressure: INT>, "
    "wind STRUCT<speed: DOUBLE>, "
    "rain MAP<STRING, DOUBLE>, "
    "weather ARRAY<STRUCT<main: STRING, description: STRING, icon: STRING>>"
)
EVENT_TYPE = "weather_observation"


def _problem() -> Column:
    """Why a response holds no observation; null if it does."""
    document = F.try_parse_json("body")
    return (
        F.when(~F.col("http_status").eqNullSafe(200), "http_status")
        .when(F.coalesce(F.trim("body"), F.lit("")) == "", "empty_body")
        .when(document.isNull(), "not_json")
        .when(~E.is_object(document), "not_an_object")
        .when(~E.is_object(E.field(document, "$.main")), "no_readings")
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses without an observation, and the reason."""
    return responses.select("response_id", "city", "fetched_at", "http_status", "body", _problem().alias("reason")).where("reason is not null")


def flatten_responses(responses: DataFrame, source: str = "weather_feed") -> DataFrame:
    """One weather event per usable response: response_id, event_id, event_type,
    event_time, source, payload (JSON), city.

    The event belongs to the city that was asked for; the provider's own name
    for the place is kept as source_city.  A missing position is the one asked
    for, a missing time the time of the call, a missing condition 'Unknown'; no
    rain entry means no rain.
    """
    usable = responses.where(_problem().isNull()).withColumn("r", F.from_json("body", RESPONSE_SCHEMA))
    first = F.get(F.col("r.weather"), 0)
    event_time = F.coalesce(F.timestamp_seconds(F.col("r.dt")), F.col("fetched_at"))
    payload = F.struct(
        "city",
        F.coalesce(F.col("r.sys.country"), F.lit("DE")).alias("country"),
        F.coalesce(F.col("r.coord.lat"), F.col("latitude")).alias("latitude"),
        F.coalesce(F.col("r.coord.lon"), F.col("longitude")).alias("longitude"),
        F.col("r.main.temp").alias("temperature_c"),
        F.col("r.main.feels_like").alias("feels_like_c"),
        F.col("r.main.humidity").alias("humidity_pct"),
        F.col("r.main.pressure").alias("pressure_hpa"),
        F.col("r.wind.speed").alias("wind_speed_mps"),
        F.coalesce(F.try_element_at(F.col("r.rain"), F.lit("1h")), F.lit(0.0)).alias("rain_1h_mm"),
        F.coalesce(first["main"], F.lit("Unknown")).alias("weather_main"),
        F.coalesce(first["description"], F.lit("")).alias("description"),
        F.coalesce(first["icon"], F.lit("")).alias("icon"),
        F.lit(source).alias("source"),
        F.col("r.name").alias("source_city"),
    )
    return usable.select(
        "response_id",
        E.dashed(F.md5(F.concat_ws(":", F.lit(source), "response_id"))).alias("event_id"),
        F.lit(EVENT_TYPE).alias("event_type"),
        event_time.alias("event_time"),
        F.lit(source).alias("source"),
        F.to_json(payload).alias("payload"),
        "city",
    )


def envelope_json(events: DataFrame) -> Column:
    """The JSON envelope text of an event row (ISO-8601 UTC event time)."""
    return F.to_json(
        F.struct(
            "event_id",
            "event_type",
            F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("event_time"),
            "source",
            F.parse_json("payload").alias("payload"),
        )
    )


def to_messages(events: DataFrame, topic: str = "weather", key: str = "city") -> DataFrame:
    """Keyed log records (topic, key, value) ready for a Kafka or file sink."""
    return events.select(F.lit(topic).alias("topic"), F.col(key).alias("key"), envelope_json(events).alias("value"))
