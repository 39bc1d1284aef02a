"""Latest-row aggregates.

"Latest" is always a total order: the greatest ``(event_time, event_id)``, so
ties at the same instant resolve the same way on every run.  These are
ordinary aggregate expressions, so Spark computes them with a partial
aggregate before the shuffle and needs no sort or window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_key(time_col: str = "event_time", id_col: str = "event_id") -> Column:
    return F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i"))


def latest_row(*cols: str, time_col: str = "event_time", id_col: str = "event_id") -> Column:
    """Struct of ``cols`` taken from the latest row of the group."""
    return F.max_by(F.struct(*[F.col(c) for c in cols]), order_key(time_col, id_col))


def latest_non_null(col: str, time_col: str = "event_time", id_col: str = "event_id") -> Column:
    """Value of ``col`` from the latest row of the group where it is not null."""
    key = F.when(F.col(col).isNotNull(), order_key(time_col, id_col))
    return F.max_by(F.col(col), key)
