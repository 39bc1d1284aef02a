"""Brute-force, record-at-a-time version of the ingest contract in plain
Python (json module), used only to check the Spark jobs on small inputs."""

from __future__ import annotations

import hashlib
import json
import math
import re
from datetime import datetime, timedelta, timezone

EVENT_TYPES = {"orders", "inventory", "deliveries", "prices", "demand_signals", "weather_observation", "waste"}
NUMBERS = (
    "quantity", "requested_quantity", "lost_sales_quantity", "unit_price", "ordered_quantity",
    "delivered_quantity", "reorder_point", "safety_stock", "recommended_order_quantity", "unit_cost",
)


def _is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _uuid(x):
    if not isinstance(x, str):
        return None
    h = x.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    if not re.fullmatch(r"[0-9a-fA-F]{32}", h):
        return None
    h = h.lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def _time(x):
    if not isinstance(x, str):
        return None
    try:
        t = datetime.fromisoformat(x.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def check(topic, partition, offset, value, msg_time):
    """(reasons, event_id, event_time, envelope) of one record."""
    try:
        if value is None or value == "":
            raise ValueError
        env = json.loads(value)
    except ValueError:
        return ["not_json"], None, None, None
    reasons = []
    obj = isinstance(env, dict)
    e = env if obj else {}
    et = e.get("event_type")
    payload = e.get("payload")
    p = payload if isinstance(payload, dict) else {}
    if not (obj and isinstance(et, str) and isinstance(payload, dict)):
        reasons.append("bad_envelope")
    if not (isinstance(et, str) and et in EVENT_TYPES):
        reasons.append("bad_event_type")
    weather = et == "weather_observation"
    if not weather and not all(isinstance(p.get(k), str) and p.get(k) != "" for k in ("store_id", "product_id")):
        reasons.append("missing_ids")
    if weather:
        city = p.get("city")
        city_ok = city is not None and str(city) != ""
        if not (city_ok and _is_num(p.get("latitude")) and _is_num(p.get("longitude"))):
            reasons.append("missing_city")
    for k in NUMBERS:
        if k in p:
            x = p[k]
            if not (_is_num(x) and math.isfinite(x) and x >= 0):
                reasons.append("bad_number")
                break
    if "event_id" in e and _uuid(e["event_id"]) is None:
        reasons.append("bad_event_id")
    if "event_time" in e and _time(e["event_time"]) is None:
        reasons.append("bad_event_time")
    if "event_id" in e:
        event_id = _uuid(e["event_id"])
    else:
        h = hashlib.md5(f"{topic}:{partition}:{offset}".encode()).hexdigest()
        event_id = f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    event_time = _time(e["event_time"]) if "event_time" in e else msg_time
    return reasons, event_id, event_time, env


def run(records):
    """records: (topic, partition, offset, value, msg_time) tuples, msg_time naive UTC.

    Returns (rejects {coords: reasons}, kept {event_id: (record, env, event_time)}).
    """
    rejects, accepted = {}, []
    for rec in records:
        reasons, event_id, event_time, env = check(*rec)
        if reasons:
            rejects[rec[:3]] = reasons
        else:
            accepted.append((rec, event_id, event_time, env))
    accepted.sort(key=lambda a: (a[0][4], a[0][0], a[0][1], a[0][2]))
    kept = {}
    for rec, event_id, event_time, env in accepted:
        kept.setdefault(event_id, (rec, env, event_time))
    return rejects, kept


def raw_row(event_id, rec, env, event_time):
    p = env["payload"]

    def text(k):
        v = p.get(k)
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    store = text("store_id")
    if store is None:
        store = text("city")
    return {
        "event_id": event_id,
        "event_type": env["event_type"],
        "event_time": event_time,
        "source": env.get("source") if env.get("source") is not None else "simulator",
        "store_id": store if store is not None else "",
        "product_id": text("product_id") or "",
        "supplier_id": text("supplier_id") or "",
        "quantity": float(p["quantity"]) if _is_num(p.get("quantity")) else 0.0,
        "unit_price": float(p["unit_price"]) if _is_num(p.get("unit_price")) else 0.0,
        "expected_delivery_time": _time(p.get("expected_delivery_time")),
        "actual_delivery_time": _time(p.get("actual_delivery_time")),
        "event_month": event_time.strftime("%Y%m"),
    }


def alerts(env, raw):
    p = env["payload"]
    et = env["event_type"]
    out = []
    q = p.get("quantity")
    if et == "inventory" and (q if q is not None else math.inf) < (p.get("safety_stock") or 0):
        out.append("stockout_risk")
    if et == "demand_signals" and (q or 0) > 55:
        out.append("demand_spike")
    if et == "deliveries":
        ordered = p.get("ordered_quantity")
        ordered = 1 if ordered is None else ordered
        if (p.get("delivered_quantity") or 0) / max(ordered, 0.01) < 0.85:
            out.append("fill_rate")
        e, a = raw["expected_delivery_time"], raw["actual_delivery_time"]
        if e is not None and a is not None and a - e > timedelta(hours=12):
            out.append("supplier_delay")
    return out
