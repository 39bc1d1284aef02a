"""Validate, flatten and route broker records of the event stream.

These are plain DataFrame -> DataFrame functions.  The streaming job
(``larder.streaming.ingest``) applies them to each micro-batch and the backfill
job applies them to the whole log at once, so both produce the same rows.

Record flow::

    messages --checked()--> checked rows (parsed envelope + reasons)
        rejected: reasons not empty           -> rejects()
        accepted: first record per event_id   -> raw_rows() -> route_*() / rule_alerts()
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import envelope as E
from larder.functions.ids import map_ids
from larder.functions.time import truncate_ms, utc_date, utc_hour, utc_month
from larder.sources.message_log import spread

EVENT_TYPES = ("orders", "inventory", "deliveries", "prices", "demand_signals", "weather_observation", "waste")
WEATHER = "weather_observation"

# Payload keys that, when present, must be finite numbers >= 0.
CHECKED_NUMBERS = (
    "quantity",
    "requested_quantity",
    "lost_sales_quantity",
    "unit_price",
    "ordered_quantity",
    "delivered_quantity",
    "reorder_point",
    "safety_stock",
    "recommended_order_quantity",
    "unit_cost",
)

# Reject reasons in the order they are listed.
REASONS = (
    "not_json",
    "bad_envelope",
    "bad_event_type",
    "missing_ids",
    "missing_city",
    "bad_number",
    "bad_event_id",
    "bad_event_time",
)

RECORD_ORDER = ["msg_time", "topic", "kafka_partition", "kafka_offset"]
LOG_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "msg_time"]


# The parts of a record, read in one pass.
ENVELOPE = "struct<event_type: string, event_id: string, event_time: string, source: string, payload: variant>"

# What payloads say that checks and tables need.  A field of another JSON type than the one named here is read as null.
FIELDS = ", ".join((
    *(f"{name} double" for name in (*CHECKED_NUMBERS, "latitude", "longitude", "rain_1h_mm")),
    *(f"{name} string" for name in ("store_id", "product_id", "supplier_id", "city", "status", "reason", "expected_delivery_time", "actual_delivery_time")),
    "promotion boolean",
))


def with_fields(rows: DataFrame) -> DataFrame:
    """The rows with the ``FIELDS`` of their JSON text ``payload``, all read in one pass."""
    is_object = F.col("payload").startswith("{")
    return rows.withColumn("fields", F.from_json(F.when(is_object, F.col("payload")), FIELDS, {"allowNonNumericNumbers": "false"}))


def _p(name: str) -> Column:
    """Payload field ``name`` as a VARIANT (null when absent), for the few values whose JSON type ``fields`` leaves open."""
    return E.field(F.try_parse_json("payload"), f"$.{name}")


def _num(name: str, default: float | None = 0.0) -> Column:
    value = F.col(f"fields.{name}")
    return value if default is None else F.coalesce(value, F.lit(default))


def _text(name: str) -> Column:
    """The field as text.  One that begins with a letter is written alike whatever its type."""
    read = F.col(f"fields.{name}")
    return F.when(read.isNull() | read.rlike(r"^\p{L}"), read).otherwise(E.as_string(_p(name)))


def _time_text(name: str) -> Column:
    """The field if it is a JSON string, which anything that begins like a date with dashes is."""
    read = F.col(f"fields.{name}")
    return F.when(read.isNull() | read.rlike(E.DASHED_DATE), read).when(E.is_string(_p(name)), E.as_string(_p(name)))


def _number_ok(name: str) -> Column:
    """Whether the field is a number from 0 on or absent, as one is whose name the payload's text doesn't have."""
    read = F.col(f"fields.{name}")
    return F.when(read.isNotNull(), read >= 0).when(~F.col("payload").contains(f'{name}":'), True).otherwise(
        E.field(F.col("payload_v"), f"$.{name}").isNull())


def _non_empty_text(name: str) -> Column:
    read = F.col(f"fields.{name}")
    sure = read.rlike(r"^\p{L}") & ~read.isin("true", "false")
    return F.when(sure, F.lit(True)).otherwise(E.non_empty_string(E.field(F.col("payload_v"), f"$.{name}")))


def checked(messages: DataFrame) -> DataFrame:
    """Parse each record and compute its reject reasons and normalised keys.

    Adds: env and payload_v (VARIANT), payload (its JSON text), fields (``FIELDS``),
    event_type, source, reasons (array<string>), event_id (canonical), event_time
    (UTC instant).

    The work is staged in narrow projections -- parse, extract, type, test --
    so that every step is done once per record and the generated code of each
    stage stays small.
    """
    return _with_reasons(_typed(messages))


def _typed(messages: DataFrame) -> DataFrame:
    """Parsed envelope and the per-check inputs of every record.

    A JSON type is looked up only where the text of a value leaves it open.  That
    is in later branches of ``when``: Spark may work out both sides of an ``|`` first.
    """
    read = messages.select(*LOG_COLUMNS, E.listed_items(F.col("msg_value")).alias("items"))
    parsed = read.select(*LOG_COLUMNS, E.only_item(F.col("items"), F.col("msg_value")).alias("items"))
    opened = parsed.select(*LOG_COLUMNS, "items", F.try_variant_get("items", "$[0]", ENVELOPE).alias("opened"))
    parts = opened.select(
        *LOG_COLUMNS, "items", F.col("opened.payload").alias("payload_v"), F.col("opened.event_type").alias("type_text"),
        F.col("opened.event_id").alias("id_text"), F.col("opened.event_time").alias("time_text"),
        F.coalesce("opened.source", F.lit("simulator")).alias("source"))
    fields = with_fields(parts.withColumn("payload", F.to_json("payload_v")))
    given = lambda name: E.field(F.col("items"), f"$[0].{name}")
    known_type, usual_id, usual_time = F.col("type_text").isin(*EVENT_TYPES), F.col("id_text").rlike(E.USUAL_UUID), F.col("time_text").rlike(E.DASHED_DATE)
    string = lambda sure, name, column: F.when(sure, F.col(column)).when(E.is_string(given(name)), F.col(column))
    kinds = fields.select(
        *LOG_COLUMNS, "items", "payload_v", "payload", "fields", "source",
        string(known_type, "event_type", "type_text").alias("event_type"),
        string(usual_id, "event_id", "id_text").alias("id_text"),
        string(usual_time, "event_time", "time_text").alias("time_text"),
        F.when(F.col("id_text").isNotNull(), True).otherwise(given("event_id").isNotNull()).alias("has_id"),
        F.when(F.col("time_text").isNotNull(), True).otherwise(given("event_time").isNotNull()).alias("has_time"),
        F.coalesce(usual_id, F.lit(False)).alias("usual_id"),
        reduce(Column.__and__, map(_number_ok, CHECKED_NUMBERS)).alias("numbers_ok"),
        (_non_empty_text("store_id") & _non_empty_text("product_id")).alias("has_ids"),
        F.coalesce(F.col("fields.city") != F.lit(""), F.lit(False)).alias("has_city"),
        (F.col("fields.latitude").isNotNull() & F.col("fields.longitude").isNotNull()).alias("has_position"),
    )
    record_hex = F.md5(F.concat_ws(":", F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset")))
    return kinds.select(
        "*",
        F.when(~F.col("has_id"), record_hex).when(~F.col("usual_id"), E.uuid_hex(F.col("id_text"))).alias("id_hex"),
        E.parse_instant(F.col("time_text")).alias("parsed_time"),
    )


def _with_reasons(typed: DataFrame) -> DataFrame:
    not_json = F.col("items").isNull()
    bad_envelope = F.col("event_type").isNull() | ~F.coalesce(F.col("payload").startswith("{"), F.lit(False))
    bad_type = ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))
    is_weather = F.coalesce(F.col("event_type") == F.lit(WEATHER), F.lit(False))
    missing_ids = ~is_weather & ~F.col("has_ids")
    missing_city = is_weather & ~(F.col("has_city") & F.col("has_position"))
    bad_id = ~F.col("usual_id") & F.col("id_hex").isNull()
    bad_time = F.col("has_time") & F.col("parsed_time").isNull()

    flags = [not_json, bad_envelope, bad_type, missing_ids, missing_city, ~F.col("numbers_ok"), bad_id, bad_time]
    listed = F.array_compact(
        F.array(*[F.when(F.coalesce(flag, F.lit(False)), F.lit(name)) for name, flag in zip(REASONS, flags)])
    )
    passed = ~reduce(Column.__or__, (F.coalesce(flag, F.lit(False)) for flag in flags))
    reasons = F.when(passed, F.array().cast("array<string>")).when(not_json, F.array(F.lit("not_json"))).otherwise(listed)

    event_id = F.when(F.col("usual_id"), F.col("id_text")).otherwise(E.dashed(F.col("id_hex")))
    event_time = F.when(~F.col("has_time"), F.col("msg_time")).otherwise(truncate_ms(F.col("parsed_time")))
    judged = typed.select(*LOG_COLUMNS, E.field(F.col("items"), "$[0]").alias("env"), "payload_v", "payload", "fields", "event_type", "source",
                          F.struct(reasons.alias("reasons"), event_id.alias("event_id"), event_time.alias("event_time")).alias("outcome"))
    # The outcome columns come out of a one-element generator.  A later filter
    # on them (accepted / rejected) then stays above the checks: the optimizer
    # cannot push it through a generator's output, whereas pushing it through
    # the staged projections would substitute every staged column into the
    # condition and repeat the parse and each lookup once per reference.
    return judged.select("*", F.inline(F.array("outcome"))).drop("outcome")


def rejects(checked_rows: DataFrame) -> DataFrame:
    """Records failing the contract: coordinates, raw value and every reason."""
    return checked_rows.where(F.size("reasons") > 0).select(
        "topic", "kafka_partition", "kafka_offset", F.col("msg_value").alias("raw"), "reasons"
    )


def accepted(checked_rows: DataFrame) -> DataFrame:
    return checked_rows.where(F.size("reasons") == 0)


def outcome_rows(checked_rows: DataFrame) -> DataFrame:
    """What landing needs of checked rows: the raw value of rejected records and the flattened one of others."""
    failed = F.size("reasons") > 0
    return _flattened(checked_rows).select(
        "topic", "kafka_partition", "kafka_offset", "msg_time", F.when(failed, F.col("msg_value")).alias("msg_value"), "reasons",
        "event_id", "event_type", "event_time", "source", "store_id", "product_id", "supplier_id",
        _num("quantity").alias("quantity"), _num("unit_price").alias("unit_price"), "expected_delivery_time", "actual_delivery_time",
        F.when(~failed, F.col("payload")).alias("payload"))


def first_per_event(rows: DataFrame) -> DataFrame:
    """Keep the first record per event_id by (msg_time, topic, partition, offset)."""
    w = Window.partitionBy("event_id").orderBy(*RECORD_ORDER)
    return rows.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def not_preceded(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose event isn't in the ledger yet, or only with a later record.

    ``old`` is that later ledger row, null for a new event.
    """
    seen = ledger.select("event_id", F.struct(*RECORD_ORDER, "event_time", "run", "batch_id").alias("old"))
    earlier = F.struct(*RECORD_ORDER) < F.struct(*(F.col(f"old.{name}") for name in RECORD_ORDER))
    return rows.join(seen, "event_id", "left").where(F.col("old").isNull() | earlier)


def superseded_rows(kept: DataFrame) -> DataFrame:
    return kept.where("old is not null").select("event_id", F.col("old.run").alias("old_run"), F.col("old.batch_id").alias("old_batch"),
                                                utc_month("old.event_time").alias("old_month"))


def raw_rows(kept: DataFrame) -> DataFrame:
    """Flattened raw event rows (one per kept event) from ``outcome_rows``."""
    return kept.select(
        "event_id", "topic", "kafka_partition", "kafka_offset", "event_type", "event_time", "source", "store_id", "product_id", "supplier_id",
        "quantity", "unit_price", "expected_delivery_time", "actual_delivery_time", "payload", utc_month("event_time").alias("event_month"))


def _flattened(rows: DataFrame) -> DataFrame:
    """Rows with ``fields`` and, in columns of their own, the ids and delivery times that the tables share."""
    texts = rows.withColumns({"expected_text": _time_text("expected_delivery_time"), "actual_text": _time_text("actual_delivery_time")})
    return texts.withColumns({
        "store_id": F.coalesce(_text("store_id"), _text("city"), F.lit("")),
        "product_id": F.coalesce(_text("product_id"), F.lit("")),
        "supplier_id": F.coalesce(_text("supplier_id"), F.lit("")),
        "expected_delivery_time": E.parse_instant(F.col("expected_text")),
        "actual_delivery_time": E.parse_instant(F.col("actual_text")),
    }).drop("expected_text", "actual_text")


# ------------------------------------------------------------------ fact routes
# Each route takes the output of ``with_raw`` or ``from_raw``: kept rows with the
# fields of their payload beside the shared flattened columns.


def with_raw(kept: DataFrame) -> DataFrame:
    """Kept rows carrying the fields of their payload beside the flattened id, time and
    source columns the routes share (one narrow projection, no join)."""
    rows = kept if "fields" in kept.columns else with_fields(kept)
    return _flattened(rows).select(
        "payload", "fields", "event_id", "event_type", "event_time", "source", "store_id", "product_id", "supplier_id",
        "expected_delivery_time", "actual_delivery_time", utc_month("event_time").alias("event_month"))


def from_raw(raw: DataFrame) -> DataFrame:
    """The same rows as ``with_raw`` gives, from a raw table."""
    return with_fields(raw)


def route_orders(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("event_type") == "orders").select(
        "event_id", "event_time", "store_id", "product_id",
        _num("quantity").alias("quantity"), _num("unit_price").alias("unit_price"), "event_month",
    )


def route_demand(rows: DataFrame) -> DataFrame:
    quantity = _num("quantity")
    promoted = F.when(F.col("fields.promotion").isNotNull(), F.col("fields.promotion")).otherwise(
        F.col("payload").contains('"promotion":') & E.truthy(_p("promotion")))
    return rows.where(F.col("event_type") == "demand_signals").select(
        "event_id", "event_time", "store_id", "product_id",
        quantity.alias("quantity"),
        F.coalesce(_num("requested_quantity", None), quantity).alias("requested_quantity"),
        _num("lost_sales_quantity").alias("lost_sales_quantity"),
        F.when(promoted, 1).otherwise(0).cast("smallint").alias("promotion"),
        "event_month",
    )


def route_inventory(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("event_type") == "inventory").select(
        "event_id", "event_time", "store_id", "product_id",
        _num("quantity").alias("quantity"),
        _num("reorder_point").alias("reorder_point"),
        _num("safety_stock").alias("safety_stock"),
        _num("recommended_order_quantity").alias("recommended_order_quantity"),
        "event_month",
    )


def route_prices(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("event_type") == "prices").select(
        "event_id", "event_time", "product_id", _num("unit_price").alias("unit_price"), "event_month",
    )


def route_deliveries(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("event_type") == "deliveries").select(
        "event_id", "event_time", "supplier_id", "store_id", "product_id",
        _num("ordered_quantity").alias("ordered_quantity"),
        _num("delivered_quantity").alias("delivered_quantity"),
        "expected_delivery_time", "actual_delivery_time",
        F.coalesce(_text("status"), F.lit("")).alias("status"),
        "source",
        "event_month",
    )


def _typed_number(name: str, dtype: str) -> Column:
    v = E.field(F.col("payload_v"), f"$.{name}")
    return F.when(E.is_number(v), F.try_variant_get(v, "$", dtype))


def route_weather(rows: DataFrame) -> DataFrame:
    text = lambda name, default: F.coalesce(E.as_string(E.field(F.col("payload_v"), f"$.{name}")), F.lit(default))
    weather = rows.where(F.col("event_type") == WEATHER).withColumn("payload_v", F.try_parse_json("payload"))
    return weather.select(
        "event_id", "event_time",
        text("city", None).alias("city"),
        text("country", "DE").alias("country"),
        _num("latitude", None).alias("latitude"),
        _num("longitude", None).alias("longitude"),
        _typed_number("temperature_c", "double").alias("temperature_c"),
        _typed_number("feels_like_c", "double").alias("feels_like_c"),
        _typed_number("humidity_pct", "smallint").alias("humidity_pct"),
        _typed_number("pressure_hpa", "int").alias("pressure_hpa"),
        _typed_number("wind_speed_mps", "double").alias("wind_speed_mps"),
        _num("rain_1h_mm").alias("rain_1h_mm"),
        text("weather_main", "Unknown").alias("weather_main"),
        text("description", "").alias("description"),
        text("icon", "").alias("icon"),
        "source",
        "event_month",
    )


def route_waste(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("event_type") == "waste").select(
        "event_id", "event_time", "store_id", "product_id",
        _num("quantity").alias("quantity"),
        _num("unit_cost").alias("unit_cost"),
        F.coalesce(_text("reason"), F.lit("unknown")).alias("reason"),
        "event_month",
    )


ROUTES = {
    "fact_orders": route_orders,
    "fact_demand": route_demand,
    "fact_inventory": route_inventory,
    "fact_prices": route_prices,
    "fact_deliveries": route_deliveries,
    "fact_weather": route_weather,
    "fact_waste": route_waste,
}


# ------------------------------------------------------------------ rule alerts

ALERT_RULES = (
    # (alert_type, severity, message)
    ("stockout_risk", "high", "Inventory below safety stock"),
    ("demand_spike", "medium", "Demand materially above expected level"),
    ("fill_rate", "high", "Delivery fill rate below 85%"),
    ("supplier_delay", "high", "Delivery more than 12 hours late"),
)
ALERT_TYPES = ("inventory", "demand_signals", "deliveries")  # of events that a rule looks at
DEMAND_SPIKE_UNITS = 55.0
FILL_RATE_FLOOR = 0.85
LATE_HOURS = 12


def _rule_conditions() -> list[Column]:
    et = F.col("event_type")
    quantity = _num("quantity", None)
    stockout = (et == "inventory") & (
        F.coalesce(quantity, F.lit(float("inf"))) < F.coalesce(_num("safety_stock", None), F.lit(0.0))
    )
    spike = (et == "demand_signals") & (F.coalesce(quantity, F.lit(0.0)) > DEMAND_SPIKE_UNITS)
    ratio = F.coalesce(_num("delivered_quantity", None), F.lit(0.0)) / F.greatest(
        F.coalesce(_num("ordered_quantity", None), F.lit(1.0)), F.lit(0.01)
    )
    fill = (et == "deliveries") & (ratio < FILL_RATE_FLOOR)
    late = (
        (et == "deliveries")
        & F.col("expected_delivery_time").isNotNull()
        & F.col("actual_delivery_time").isNotNull()
        & (F.col("actual_delivery_time") > F.col("expected_delivery_time") + F.expr(f"INTERVAL {LATE_HOURS} HOURS"))
    )
    return [stockout, spike, fill, late]


def rule_alerts(rows: DataFrame) -> DataFrame:
    """One alert row per (event, fired rule); the alert id is derived from both,
    so a retried batch writes the same ids."""
    fired = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)),
                       F.struct(F.lit(t).alias("alert_type"), F.lit(s).alias("severity"), F.lit(m).alias("message")))
                for (t, s, m), cond in zip(ALERT_RULES, _rule_conditions())
            ]
        )
    )
    exploded = rows.where(F.col("event_type").isin(*ALERT_TYPES)).select("*", F.explode(fired).alias("a"))
    return exploded.select(
        "event_id",
        F.col("a.alert_type").alias("alert_type"),
        E.dashed(F.md5(F.concat_ws(":", F.col("event_id"), F.col("a.alert_type")))).alias("alert_id"),
        "event_time",
        F.col("a.severity").alias("severity"),
        "store_id",
        "product_id",
        "supplier_id",
        F.col("a.message").alias("message"),
        "event_month",
    )


LATE_ARRIVAL_HOURS = 1


def _is_late(msg_time: str, event_time: str) -> Column:
    return (F.unix_micros(msg_time) - F.unix_micros(event_time)) > F.lit(LATE_ARRIVAL_HOURS * 3_600_000_000)


def arrival_counts(checked_rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Per (topic, UTC day of msg_time): records, rejected, replays, late.

    Additive counts, so per-batch parts sum to the counts of the whole log: a
    kept record takes one off the replays, and a landed record that it takes
    the place of becomes a replay.
    """
    count = lambda condition: F.when(condition, 1).otherwise(0)
    none = F.lit(0)
    seen = checked_rows.select("topic", "msg_time", F.lit(1).alias("records"), count(F.size("reasons") > 0).alias("rejected"),
                               count(F.size("reasons") == 0).alias("replays"), none.alias("late"))
    landed = kept.select("topic", "msg_time", none, none, F.lit(-1), count(_is_late("msg_time", "event_time")))
    gone = kept.where("old is not null").select("old.topic", "old.msg_time", none, none, F.lit(1), -count(_is_late("old.msg_time", "old.event_time")))
    return seen.union(landed).union(gone).groupBy("topic", utc_date("msg_time").alias("day")).agg(
        *(F.sum(name).cast("bigint").alias(name) for name in ("records", "rejected", "replays", "late")))


def demand_hours(demand: DataFrame, old: DataFrame) -> DataFrame:
    """Units and events to add per product and UTC hour: those of ``demand`` less those of the ``old`` rows it replaces."""
    change = demand.select("*", F.lit(1).alias("sign")).unionByName(old.select(*demand.columns, F.lit(-1).alias("sign")))
    return change.groupBy("product_id", utc_hour("event_time").alias("hour")).agg(
        F.sum(F.col("sign") * F.col("quantity")).alias("units"), F.sum("sign").alias("events"))


def alert_hours(alerts: DataFrame, old: DataFrame) -> DataFrame:
    """Alerts to add per UTC hour and type, less those of the ``old`` rows."""
    change = alerts.select("*", F.lit(1).alias("sign")).unionByName(old.select(*alerts.columns, F.lit(-1).alias("sign")))
    return change.groupBy(utc_hour("event_time").alias("hour"), "alert_type").agg(
        F.sum("sign").alias("alerts"), F.sum(F.when(F.col("severity") == "high", F.col("sign")).otherwise(0)).alias("high"))


# ------------------------------------------------------------------ daily figures

DAY_KEY = ("day", "store_id", "product_id")
# What each fact adds to its day, store and product.  A request of 0 follows an older convention and means the quantity.
DAY_SUMS = {
    "fact_orders": {"orders": "1", "order_value": "quantity * unit_price"},
    "fact_demand": {"requested": "if(requested_quantity = 0, quantity, requested_quantity)", "fulfilled": "quantity", "lost": "lost_sales_quantity"},
    "fact_inventory": {},
    "fact_deliveries": {"delivered": "delivered_quantity"},
    "fact_waste": {"wasted": "quantity", "waste_cost": "quantity * unit_cost"},
}
DAY_FIGURES = ("facts", *(name for sums in DAY_SUMS.values() for name in sums))
STOCK = "struct<event_time: timestamp, event_id: string, quantity: double>"


def day_changes(facts: dict[str, DataFrame], sign: int) -> DataFrame:
    """What fact rows add to the daily figures, or take back if ``sign`` is -1.

    stock is the inventory row itself; rows that are taken back have none.
    """
    parts = []
    for table, sums in DAY_SUMS.items():
        figures = {"facts": "1", **sums}
        stock = F.struct("event_time", "event_id", "quantity") if table == "fact_inventory" and sign > 0 else F.lit(None)
        parts.append(facts[table].select(
            utc_date("event_time").alias("day"), "store_id", "product_id", stock.cast(STOCK).alias("stock"),
            *((F.expr(figures.get(name, "0")).cast("double") * sign).alias(name) for name in DAY_FIGURES)))
    return reduce(DataFrame.union, parts)


def stock_again(landed: DataFrame, gone: DataFrame) -> DataFrame:
    """The last inventory of the days from which the rows ``gone`` were taken, from all rows ``landed`` that are left."""
    days = gone.select("event_month", utc_date("event_time").alias("day"), "store_id", "product_id").distinct()
    left = landed.select("event_month", utc_date("event_time").alias("day"), "store_id", "product_id",
                         F.struct("event_time", "event_id", "quantity").cast(STOCK).alias("stock"))
    return days.join(left, days.columns, "left").select(*DAY_KEY, "stock", *(F.lit(0.0).alias(name) for name in DAY_FIGURES))


def merge_days(changes: DataFrame) -> DataFrame:
    """One row per day, store and product from any number of changes.

    A change with ``anew`` holds the last inventory as found anew at ``at``; what
    changes before it say of the inventory no longer counts.
    """
    since = F.max(F.when(F.col("anew"), F.col("at"))).over(Window.partitionBy(*DAY_KEY))
    counted = changes.withColumn("since", since).withColumn("stock", F.when(F.col("since").isNull() | (F.col("at") >= F.col("since")), F.col("stock")))
    return sum_days(counted)


def sum_days(changes: DataFrame) -> DataFrame:
    """``merge_days`` for changes none of which finds the inventory anew."""
    return changes.groupBy(*DAY_KEY).agg(F.max("stock").alias("stock"), *(F.sum(name).alias(name) for name in DAY_FIGURES),
                                         F.max("anew").alias("anew"), F.max("at").alias("at"))


def daily_summary(changes: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The daily figures by readable ids; days of which every fact was taken back are left out."""
    days = map_ids(merge_days(changes).where("facts > 0"), {"store": dim_stores, "product": dim_products}, {"store_id": "store", "product_id": "product"})
    merged = days.groupBy(*DAY_KEY).agg(F.max("stock").alias("stock"), *(F.sum(name).alias(name) for name in DAY_FIGURES))
    return merged.select(*DAY_KEY, F.col("orders").cast("bigint").alias("orders"), *DAY_FIGURES[2:], F.col("stock.quantity").alias("closing_stock"))


def ledger_rows(kept: DataFrame) -> DataFrame:
    return kept.select("event_id", "topic", "kafka_partition", "kafka_offset", "msg_time", "event_time",
                       utc_month("event_time").alias("event_month"))


def derived_status(expected: Column, actual: Column) -> Column:
    """'delayed' when more than 12 hours late, 'delivered' otherwise, '' without both times."""
    late = actual > expected + F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    return F.when(expected.isNull() | actual.isNull(), F.lit("")).when(late, "delayed").otherwise("delivered")


def reconciliation(messages: DataFrame, raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Accepted events of the log beside what was landed, per event type and month.

    ``raw`` and ``facts`` have event_id, event_type and event_month of the rows
    in the raw table and in all fact tables.
    """
    wanted = first_per_event(accepted(checked(spread(messages)))).withColumn("event_month", utc_month("event_time"))
    key = ["event_id", "event_type", "event_month"]
    counted = reduce(DataFrame.unionByName, (
        rows.select(*key, *((F.lit(1) if name == kind else F.lit(0)).alias(name) for name in ("accepted", "raw_rows", "fact_rows")))
        for kind, rows in (("accepted", wanted), ("raw_rows", raw), ("fact_rows", facts))))
    events = counted.groupBy(*key).agg(*(F.sum(name).alias(name) for name in ("accepted", "raw_rows", "fact_rows")))
    return events.groupBy("event_type", "event_month").agg(
        *(F.sum(name).alias(name) for name in ("accepted", "raw_rows", "fact_rows")),
        F.count_if((F.col("accepted") > 0) & (F.col("fact_rows") == 0)).alias("missing"),
        F.sum(F.greatest(F.col("fact_rows") - F.col("accepted"), F.lit(0))).alias("surplus"),
    ).where("accepted > 0")
