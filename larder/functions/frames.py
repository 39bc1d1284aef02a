"""Small DataFrame combinators used by several jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def combine_rows(*parts: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row.

    The parts are stacked (each contributes its own columns, null elsewhere)
    and folded by one global aggregate, so the plan has a single final
    aggregation instead of a chain of joins.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """First ``n`` rows by ``order`` (a bounded report), with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top ``n`` and only those reach the final merge.
    """
    head = df.orderBy(*order).limit(n)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
