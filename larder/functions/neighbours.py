"""The values just before and after each row of a series.

A window over a whole series would sort its full history in one task.  Here each
series is cut into pieces of time; a piece starts with the last value of the
pieces before it and ends with the first of those after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(rows: DataFrame, series: list[str], value: str, piece: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``before`` and ``after``: the nearest non-null ``value`` ahead of and behind each row.

    ``order`` names the columns that order a series; ``piece`` must grow with it,
    and ``value`` must be a struct that sorts in the same way.
    """
    cut = rows.withColumn("piece", piece).withColumn("side", F.lit(0))
    pieces = Window.partitionBy(*series)
    earlier = pieces.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    later = pieces.orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    edges = cut.groupBy(*series, "piece").agg(F.min(value).alias("first"), F.max(value).alias("last")).select(
        *series, "piece", F.last("last", ignorenulls=True).over(earlier).alias("last"), F.last("first", ignorenulls=True).over(later).alias("first"))
    edges = edges.select(*series, "piece", F.inline(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("last").alias(value)), F.struct(F.lit(1).alias("side"), F.col("first").alias(value)))))
    within = Window.partitionBy(*series, "piece")
    forwards = within.orderBy("side", *order).rowsBetween(Window.unboundedPreceding, -1)
    backwards = within.orderBy(*(F.desc(name) for name in ("side", *order))).rowsBetween(Window.unboundedPreceding, -1)
    near = cut.unionByName(edges.where(F.col(value).isNotNull()), allowMissingColumns=True).select(
        "*", F.last(value, ignorenulls=True).over(forwards).alias("before"), F.last(value, ignorenulls=True).over(backwards).alias("after"))
    return near.where("side = 0").drop("side", "piece")
