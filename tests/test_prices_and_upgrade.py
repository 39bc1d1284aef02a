"""Orders against the price in force, and tables with declared column defaults.

Prices and orders are made up for the tests.
"""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larder.operators.prices import order_price_audit, price_history
from larder.plans.common import derived_folder
from larder.plans.maintenance import fact_schema_upgrade
from larder.sources.tables import SCHEMAS, read_table

START = datetime(2026, 5, 1, tzinfo=timezone.utc)


def test_audit_matches_a_search_through_all_prices(spark):
    draw = random.Random(3)
    at = lambda: START + timedelta(minutes=30 * draw.randrange(300))  # instants repeat
    prices = [(f"p{i:03}", at(), draw.choice("ab"), float(draw.randrange(1, 9))) for i in range(60)]
    orders = [(f"o{i:03}", at(), "s", draw.choice("abc"), float(draw.randrange(1, 5)), float(draw.randrange(1, 9))) for i in range(300)]
    want = {}
    for _, when, _, product, quantity, charged in orders:
        sums = want.setdefault(product, [0, 0, 0.0, 0.0, 0.0])
        known = [(since, event, price) for event, since, of, price in prices if of == product and since <= when]
        sums[0] += 1
        if not known:
            sums[1] += 1
            continue
        above = quantity * (charged - max(known)[2])
        for place, value in ((2, quantity * charged), (3, max(above, 0)), (4, max(-above, 0))):
            sums[place] += value
    catalog = spark.createDataFrame([], SCHEMAS["dim_products"])
    history = price_history(spark.createDataFrame(prices, SCHEMAS["fact_prices"]), catalog).cache()
    twice = spark.createDataFrame(orders + orders[:50], SCHEMAS["fact_orders"])
    assert {row[0]: list(row[1:]) for row in order_price_audit(twice, history, catalog).collect()} == want
    for product in "ab":
        spans = sorted((r.valid_from, r.event_id, r.valid_to) for r in history.where(F.col("product_id") == product).collect())
        assert [span[2] for span in spans] == [span[0] for span in spans[1:]] + [None]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_upgraded_tables_declare_their_defaults(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    report = sorted(map(tuple, fact_schema_upgrade(spark, root).collect()))
    assert [row[:2] for row in report] == [
        ("fact_deliveries", "source"), ("fact_demand", "lost_sales_quantity"), ("fact_demand", "promotion"), ("fact_demand", "requested_quantity"),
        ("fact_inventory", "recommended_order_quantity")]
    database = derived_folder(spark, "facts", root).rsplit("/", 1)[-1].replace("-", "_")
    demand, before = spark.table(f"`{database}`.fact_demand"), read_table(spark, root, "fact_demand")
    added = {"requested_quantity": 0.0, "lost_sales_quantity": 0.0, "promotion": 0}
    filled = before.select(*(F.coalesce(c, F.lit(added[c])).cast(before.schema[c].dataType).alias(c) if c in added else c for c in before.columns))
    assert demand.exceptAll(filled).count() == filled.exceptAll(demand).count() == 0
    assert sorted(map(tuple, fact_schema_upgrade(spark, root).collect())) == report
    spark.sql(f"INSERT INTO `{database}`.fact_demand (event_id, event_time, store_id, product_id, quantity) VALUES ('new', now(), 's', 'p', 3)")
    new = spark.table(f"`{database}`.fact_demand").where("event_id = 'new'").first()
    assert (new.quantity, new.requested_quantity, new.lost_sales_quantity, new.promotion) == (3.0, 0.0, 0.0, 0)
