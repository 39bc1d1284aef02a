"""Helpers to compare a Spark result with a DuckDB result as a multiset."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from larder.sources.tables import SCHEMAS


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _one_unit_apart(a: float, b: float) -> bool:
    """Equal up to float noise, or one unit apart in the last place of a value
    both sides rounded to 2 or 4 decimals (a sum rounded at a .5 boundary can
    land either side when engines add in different orders)."""
    if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
        return True
    for places in (2, 3, 4):
        unit = 10.0 ** -places
        if round(a, places) == a and round(b, places) == b and abs(a - b) <= unit * 1.0001:
            return True
    return False


def assert_same_rows(got_rows, want_rows):
    """Multiset equality with exact non-float values and rounding-tolerant floats."""
    def split(row):
        values = tuple(_norm(x) for x in row)
        key = tuple(v for v in values if not isinstance(v, float))
        floats = tuple(v for v in values if isinstance(v, float))
        return key, floats

    got = sorted((split(r) for r in got_rows), key=lambda kf: (repr(kf[0]), [round(x, 1) for x in kf[1]]))
    want = sorted((split(r) for r in want_rows), key=lambda kf: (repr(kf[0]), [round(x, 1) for x in kf[1]]))
    assert len(got) == len(want)
    for (gk, gf), (wk, wf) in zip(got, want):
        assert gk == wk
        assert len(gf) == len(wf) and all(_one_unit_apart(a, b) for a, b in zip(gf, wf)), (gk, gf, wf)
