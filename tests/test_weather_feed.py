"""Weather responses become events that the ingest stream accepts."""

import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from larder.operators import ingest as ops
from larder.operators.weather_feed import failed_responses, flatten_responses, to_messages

ASKED = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)
SCHEMA = "response_id long, city string, latitude double, longitude double, fetched_at timestamp, http_status int, body string"


def test_flattening_and_failures(spark):
    """Made-up responses, one for each fault."""
    full = {"coord": {"lat": 1.5, "lon": 2.5}, "weather": [{"main": "Rain", "description": "drizzle", "icon": "09d"}, {"main": "Fog"}],
            "main": {"temp": 3.5, "humidity": 80}, "wind": {"speed": 4.0}, "rain": {"1h": 0.7}, "dt": 1777633200, "sys": {"country": "AT"}, "name": "Koeln"}
    bodies = [(200, json.dumps(full)), (200, '{"main": {}, "rain": {"3h": 2}, "weather": []}'), (404, "{}"), (200, None), (200, " "), (200, '{"main"'),
              (200, "[]"), (200, '{"dt": 1}'), (None, "{}")]
    rows = spark.createDataFrame([(n, "Köln", 50.9, 6.9, ASKED, status, body) for n, (status, body) in enumerate(bodies)], SCHEMA)
    events = {row.response_id: row for row in flatten_responses(rows).collect()}
    assert set(events) == {0, 1}
    first, bare = (json.loads(events[n].payload) for n in (0, 1))
    assert (first["city"], first["source_city"], first["latitude"], first["country"], first["rain_1h_mm"], first["weather_main"]) == (
        "Köln", "Koeln", 1.5, "AT", 0.7, "Rain")
    assert (bare["city"], bare["latitude"], bare["country"], bare["rain_1h_mm"], bare["weather_main"]) == ("Köln", 50.9, "DE", 0.0, "Unknown")
    assert events[0].event_time == datetime(2026, 5, 1, 11) and events[1].event_time == datetime(2026, 5, 1, 12)
    assert {row.response_id: row.reason for row in failed_responses(rows).collect()} == {
        2: "http_status", 3: "empty_body", 4: "empty_body", 5: "not_json", 6: "not_an_object", 7: "no_readings", 8: "http_status"}


def test_every_response_is_an_event_or_a_failure(spark, data_dir):
    responses = spark.read.parquet(os.path.join(data_dir, "sf0.01", "weather_responses.parquet"))
    events = flatten_responses(responses)
    assert events.count() + failed_responses(responses).count() == responses.count()
    messages = to_messages(events).select("topic", F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                                          F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.lit(ASKED).alias("msg_time"))
    assert ops.rejects(ops.checked(messages)).count() == 0
