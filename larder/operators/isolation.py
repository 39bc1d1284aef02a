"""Isolation-forest anomaly score of each series' latest day.

The forest is the classic one-dimensional isolation forest (Liu, Ting & Zhou,
2008): every tree sees all ``n`` points of the series (a 30-day window holds at
most 31 daily sums, below the usual sub-sample size of 256), splits a node at a
threshold drawn uniformly between the node's min and max, stops at one value,
at equal values or at depth ``ceil(log2 n)``, and credits a stopped node of
``m`` values with ``c(m)``, the mean path length of an unsuccessful search in
a binary search tree.

Instead of averaging a finite number of random trees, the expected isolation
depth of the scored value is computed exactly by recursion over the sorted
distinct values: a split lands between neighbours ``u[g]`` and ``u[g+1]`` with
probability ``(u[g+1] - u[g]) / (max - min)``, and the scored value continues
in the side that holds it.  The score is ``2 ** (-E / c(n))``; it is the limit
of the averaged random forest, deterministic and testable.

Spark groups and shuffles the series into one bounded array each (at most 31
values); an Arrow-batched pandas UDF scores many series per call.
"""

from __future__ import annotations

import math
import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from larder.operators.series import SERIES, daily_series

# Ship this module's scoring code with the UDF itself, so executors need
# numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
MIN_POINTS = 8


def c_factor(m: int) -> float:
    """Mean path length of an unsuccessful BST search over ``m`` points."""
    if m > 2:
        return 2.0 * (math.log(m - 1) + EULER_GAMMA) - 2.0 * (m - 1) / m
    if m == 2:
        return 1.0
    return 0.0


def expected_depth(values, target: float) -> float:
    """Exact expected isolation depth of ``target`` among ``values``."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    distinct, counts = np.unique(x, return_counts=True)
    prefix = np.concatenate([[0], np.cumsum(counts)])
    k = int(np.searchsorted(distinct, target))
    cap = math.ceil(math.log2(n)) if n > 1 else 0

    @lru_cache(maxsize=None)
    def depth(lo: int, hi: int, d: int) -> float:
        size = int(prefix[hi + 1] - prefix[lo])
        if d >= cap or lo == hi:
            return d + c_factor(size)
        span = distinct[hi] - distinct[lo]
        total = 0.0
        for g in range(lo, hi):
            p = (distinct[g + 1] - distinct[g]) / span
            if p == 0.0:
                continue
            total += p * (depth(lo, g, d + 1) if k <= g else depth(g + 1, hi, d + 1))
        return total

    return depth(0, len(distinct) - 1, 0)


def isolation_score(values, target: float) -> float:
    """Anomaly score of ``target``; 0 for series with fewer than 8 points."""
    n = len(values)
    if n < MIN_POINTS:
        return 0.0
    return float(2.0 ** (-expected_depth(values, target) / c_factor(n)))


@pandas_udf(T.DoubleType())
def _latest_day_scores(values: pd.Series) -> pd.Series:
    """Score of the last element of each array against the whole array.

    Arrow hands over many series per call, so the Python cost is one loop
    iteration per series, not one pandas frame per group.
    """
    return values.map(lambda v: isolation_score(v, float(v[-1])))


def daily_arrays(fact_demand: DataFrame, as_of=None) -> DataFrame:
    """Each series' daily sums of 30 days, at most 31 values, as one array in order of days."""
    points = F.array_sort(F.collect_list(F.struct("day", "quantity")))
    return daily_series(fact_demand, as_of, 30).groupBy(*SERIES).agg(points.getField("quantity").alias("sums"))


def latest_day_score(sums: Column | str) -> Column:
    """Score of a series' latest day against its own 30 days; 0 with fewer than 8 of them."""
    return F.coalesce(_latest_day_scores(sums), F.lit(0.0))


def demand_anomaly_scores(fact_demand: DataFrame, as_of=None) -> DataFrame:
    """Score of each series' latest day, and how many days it is compared with."""
    return daily_arrays(fact_demand, as_of).select(
        *SERIES, F.size("sums").alias("days"), latest_day_score("sums").alias("anomaly_score"))
