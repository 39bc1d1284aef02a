"""Series features, the isolation-forest score and the forecaster."""

import math
import os
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import models, series
from larder.operators.isolation import c_factor, demand_anomaly_scores, expected_depth, isolation_score
from larder.plans import reports


def _demand(spark, rows):
    """fact_demand rows (event_id, event_time, store, product, quantity)."""
    return spark.createDataFrame(
        [(f"e{i}", t, s, p, float(q), None, None, None) for i, (t, s, p, q) in enumerate(rows)],
        "event_id string, event_time timestamp, store_id string, product_id string, quantity double, "
        "requested_quantity double, lost_sales_quantity double, promotion smallint",
    )


def test_lag_features_do_not_leak(spark):
    days = [datetime(2025, 1, d, 12, tzinfo=timezone.utc) for d in (1, 2, 3)]
    df = _demand(spark, [(t, "s", "p", q) for t, q in zip(days, (1, 2, 3))])
    rows = series.demand_features(df).orderBy("day").collect()
    assert rows[0].demand_lag_1 is None and rows[0].rolling_demand_7 is None
    assert rows[1].demand_lag_1 == 1.0 and rows[1].rolling_demand_7 == 1.0
    assert rows[2].rolling_demand_7 == 1.5 and rows[2].demand_lag_7 is None
    assert [r.day_of_week for r in rows] == [2, 3, 4]


def test_row_lag_versus_calendar_lag(spark):
    # One series with a gap: day 8 is seven rows after day 0 only if no day is missing.
    base = datetime(2026, 5, 1, 9, tzinfo=timezone.utc)
    offsets = [0, 1, 2, 3, 4, 5, 6, 8, 14]
    df = _demand(spark, [(base + timedelta(days=o), "s", "p", o + 1) for o in offsets])
    feats = {r.day: r for r in series.demand_features(df).collect()}
    assert feats[date(2026, 5, 9)].demand_lag_7 == 1.0  # seven rows back, not seven days
    earlier = {r.day: r.earlier for r in series.with_week_earlier(series.daily_series(df)).collect()}
    assert earlier[date(2026, 5, 9)] == 2.0  # day 8 -> day 1, seven calendar days back
    assert earlier[date(2026, 5, 15)] is None  # day 14 -> day 7 does not exist


def _simulated_depth(values, target, trees, rng):
    x = np.asarray(values, dtype=float)
    cap = math.ceil(math.log2(len(x)))
    total = 0.0
    for _ in range(trees):
        node, depth = x, 0
        while True:
            if depth >= cap or len(node) <= 1 or node.min() == node.max():
                total += depth + c_factor(len(node))
                break
            cut = rng.uniform(node.min(), node.max())
            node = node[node < cut] if target < cut else node[node >= cut]
            depth += 1
    return total / trees


@pytest.mark.parametrize("n", [8, 20, 31])
def test_expected_depth_matches_random_trees(n):
    rng = np.random.default_rng(n)
    values = list(np.round(rng.gamma(4.0, 5.0, size=n), 2))
    values[-1] = values[3]  # a repeated value
    values.append(90.0)
    target = values[-1]
    exact = expected_depth(values, target)
    simulated = _simulated_depth(values, target, 20000, rng)
    assert abs(exact - simulated) < 0.05
    assert abs(2 ** (-exact / c_factor(len(values))) - 2 ** (-simulated / c_factor(len(values)))) < 0.03


def test_score_gate_and_constant_series():
    assert isolation_score([1.0] * 7, 1.0) == 0.0
    flat = isolation_score([5.0] * 8, 5.0)
    assert flat == pytest.approx(2 ** (-c_factor(8) / c_factor(8)))


def test_anomaly_scores_per_series(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    fact = reports.tables(spark, root).fact_demand
    scores = {(r.product_id, r.store_id): r for r in demand_anomaly_scores(fact).collect()}
    daily = series.daily_series(fact, None, 30).collect()
    by_series = {}
    for r in daily:
        by_series.setdefault((r.product_id, r.store_id), []).append((r.day, r.quantity))
    assert set(scores) == set(by_series)
    for key, points in by_series.items():
        points.sort()
        values = [q for _, q in points]
        assert scores[key].days == len(values)
        assert scores[key].anomaly_score == pytest.approx(isolation_score(values, values[-1]), abs=1e-9)


def test_forecaster_law(spark, data_dir):
    fact = reports.tables(spark, os.path.join(data_dir, "sf0.01")).fact_demand
    table = models.forecast_table(fact)
    train, _ = models.split_holdout(table)
    _, predictions = models.train_forecaster(table)
    top = train.agg(F.max("quantity")).first()[0]
    rows = predictions.collect()
    assert rows
    assert all(math.isfinite(r.prediction) and 0 <= r.prediction <= top + 1e-9 for r in rows)
    metrics = {r.model: r for r in models.holdout_metrics(predictions).collect()}
    assert metrics["random_forest"].mae <= 1.05 * metrics["rolling_mean_7"].mae


def test_model_run_joins_baseline_and_score(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    baseline = {(r.product_id, r.store_id): r.predicted_demand for r in reports.baseline_forecast(spark, root).collect()}
    scores = {(r.product_id, r.store_id): r.anomaly_score for r in reports.demand_anomaly_scores(spark, root).collect()}
    rows = {(r.product_id, r.store_id): r for r in reports.model_run(spark, root).collect()}
    assert set(rows) == set(baseline)
    for key, row in rows.items():
        assert row.predicted_demand == pytest.approx(baseline[key]) and row.anomaly_score == scores[key]
