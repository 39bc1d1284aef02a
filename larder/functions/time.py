"""Time helpers that do not depend on the session time zone.

Windows are bounded on both sides by an explicit ``as_of`` instant, never by
the wall clock, so a job re-run with the same ``as_of`` gives the same rows.
The bounds are literals, so they are pushed to the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def to_instant(as_of: datetime | str | None) -> datetime:
    """Normalise an ``as_of`` argument to an aware UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    elif isinstance(as_of, date) and not isinstance(as_of, datetime):
        as_of = datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def ts_lit(instant: datetime) -> Column:
    return F.lit(instant).cast("timestamp")


def in_window(col: Column | str, as_of, days: float, inclusive_start: bool = False) -> Column:
    """``as_of - days < col <= as_of`` (``>=`` at the start when ``inclusive_start``)."""
    c = F.col(col) if isinstance(col, str) else col
    end = to_instant(as_of)
    start = end - timedelta(days=days)
    lower = c >= ts_lit(start) if inclusive_start else c > ts_lit(start)
    return lower & (c <= ts_lit(end))


def recent(facts: DataFrame, as_of, days: float, inclusive_start: bool = False) -> DataFrame:
    """Rows with event_time in the window.

    Of a table laid out by month (column event_month), only the months that the
    window touches are read.
    """
    rows = facts.where(in_window("event_time", as_of, days, inclusive_start))
    if "event_month" in facts.columns:
        end = to_instant(as_of)
        rows = rows.where(F.col("event_month").between(f"{end - timedelta(days=days):%Y%m}", f"{end:%Y%m}"))
    return rows


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """Instant truncated to its UTC hour."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_month(col: Column | str) -> Column:
    """'yyyyMM' of an instant in UTC."""
    return F.date_format(utc_date(col), "yyyyMM")


def truncate_ms(col: Column | str) -> Column:
    """Instant truncated to whole milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(F.floor(F.unix_micros(c) / F.lit(1000)))


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
