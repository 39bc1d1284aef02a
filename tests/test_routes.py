"""Values of the fact tables that events are routed to.

All records are made up for the test: for each event type one with every
field and one with only what the contract requires.
"""

import json
from datetime import datetime

import pytest

from larder.operators import ingest as ops
from larder.plans import ingest_jobs
from larder.sources.message_log import MESSAGE_SCHEMA

AT, TIME = datetime(2026, 5, 4, 8, 30), "2026-05-04T10:30:00+02:00"
IDS = {"store_id": "north", "product_id": "bread"}
CITY = {"city": " Köln", "latitude": 50.9, "longitude": 6.9}

CASES = {
    "fact_orders": ("orders", IDS, {"quantity": 3, "unit_price": 1.25}, ("north", "bread", 3.0, 1.25), ("north", "bread", 0.0, 0.0)),
    "fact_inventory": ("inventory", IDS, {"quantity": 3, "reorder_point": 9, "safety_stock": 4, "recommended_order_quantity": 6},
                       ("north", "bread", 3.0, 9.0, 4.0, 6.0), ("north", "bread", 0.0, 0.0, 0.0, 0.0)),
    "fact_prices": ("prices", IDS, {"unit_price": 2.5}, ("bread", 2.5), ("bread", 0.0)),
    "fact_deliveries": ("deliveries", IDS, {"supplier_id": "mill", "ordered_quantity": 8, "delivered_quantity": 7, "status": "lost",
                                            "expected_delivery_time": TIME, "actual_delivery_time": TIME},
                        ("mill", "north", "bread", 8.0, 7.0, AT, AT, "lost", "till"), ("", "north", "bread", 0.0, 0.0, None, None, "", "simulator")),
    "fact_waste": ("waste", IDS, {"quantity": 2, "unit_cost": 0.5, "reason": "Mould "}, ("north", "bread", 2.0, 0.5, "Mould "),
                   ("north", "bread", 0.0, 0.0, "unknown")),
    "fact_weather": ("weather_observation", CITY, {"country": "AT", "temperature_c": 3.5, "feels_like_c": 1.5, "humidity_pct": 80, "pressure_hpa": 1001,
                                                   "wind_speed_mps": 4.5, "rain_1h_mm": 0.5, "weather_main": "Rain", "description": "wet", "icon": "09d"},
                     (" Köln", "AT", 50.9, 6.9, 3.5, 1.5, 80, 1001, 4.5, 0.5, "Rain", "wet", "09d", "till"),
                     (" Köln", "DE", 50.9, 6.9, None, None, None, None, None, 0.0, "Unknown", "", "", "simulator")),
}


@pytest.fixture(scope="module")
def kept(spark):
    values = []
    for kind, needed, more, *_ in CASES.values():
        event = {"event_type": kind, "event_time": TIME}
        values += [event | {"source": "till", "payload": needed | more}, event | {"payload": needed}]
    rows = [("t", 0, n, None, json.dumps(value), AT) for n, value in enumerate(values)]
    accepted = ops.accepted(ops.checked(spark.createDataFrame(rows, MESSAGE_SCHEMA)))
    assert accepted.count() == len(values)
    return ops.with_raw(accepted).cache()


@pytest.mark.parametrize("table", CASES)
def test_route_values_and_defaults(kept, table):
    rows = ops.ROUTES[table](kept).drop("event_month").collect()
    assert all(row.event_time == AT for row in rows)
    assert sorted((tuple(row)[2:] for row in rows), key=repr) == sorted(CASES[table][3:], key=repr)


def test_latest_price(spark, tmp_path):
    """Of two prices the later counts, whichever arrived first."""
    values = [{"event_type": "prices", "event_time": time, "payload": IDS | {"unit_price": price}} for time, price in ((TIME, 3.0), ("2026-05-01", 9.0))]
    root = str(tmp_path)
    log = spark.createDataFrame([("prices", 0, n, None, json.dumps(value), AT) for n, value in enumerate(values)], MESSAGE_SCHEMA)
    log.coalesce(1).write.parquet(f"{root}/topic_messages.parquet")
    spark.createDataFrame([("bread", 2.0)], "product_id string, unit_price double").write.parquet(f"{root}/dim_products.parquet")
    row, = ingest_jobs.latest_price_by_product(spark, root).collect()
    assert tuple(row) == ("bread", 3.0, AT, 2, 2.0, 0.5)
    report, = ingest_jobs.stream_arrival_report(spark, root).collect()
    assert tuple(report)[2:] == (2, 0, 0, 1)
