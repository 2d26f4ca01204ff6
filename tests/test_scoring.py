"""Stored models, timing forecasts, replayed alerts and dashboard tables."""

from __future__ import annotations

import math
import threading
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import forecast, lifecycle
from churnlens.operators.alerts import CRITICAL, STABLE, WARNING
from churnlens.operators.cox import CoxModel
from churnlens.operators.drift import drift
from churnlens.plans import scoring


def by_hand(rows: list[tuple], b: float) -> dict:
    """The forecast as its formulas state it; rows are (id, x, tenure, left)."""
    mean = sum(r[1] for r in rows) / len(rows)
    w = {r[0]: math.exp(b * (r[1] - mean)) for r in rows}
    last = max(r[2] for r in rows)

    def hazard(t):
        return sum(sum(r[3] for r in rows if r[2] == u) / sum(w[r[0]] for r in rows if r[2] >= u) for u in {r[2] for r in rows} if u <= t)

    def stays(i, t, k):
        return math.exp(-w[i] * (hazard(t + k) - hazard(t)))

    return {i: (t, stays(i, t, 90) if t + 90 <= last else None, next((k for k in range(1, last - t + 1) if stays(i, t, k) <= 0.5), None))
            for i, _, t, left in rows if not left}


def test_churn_timing_matches_its_formulas(spark):
    rng = np.random.default_rng(4)
    rows = [(i, float(rng.normal()), int(rng.integers(0, 300)), int(rng.random() < 0.6)) for i in range(80)]
    rows += [(100, 9.0, 10, 0), (101, -9.0, 10, 0), (102, 0.0, 320, 0)]
    x = np.array([r[1] for r in rows])
    model = CoxModel(["x"], np.array([0.7 * x.std(ddof=1)]), np.array([x.mean()]), np.array([x.std(ddof=1)]), np.eye(1), len(rows), 1, 0.1, 0.0, 0.0, 1)
    frame = spark.createDataFrame(rows, "user_id long, x double, tenure_days int, is_churned int")
    found = {r["user_id"]: tuple(r)[1:] for r in forecast.churn_timing(frame, model, "tenure_days", "is_churned").collect()}
    wanted = by_hand(rows, 0.7)
    assert found.keys() == wanted.keys()
    for i, (tenure, stays, left) in wanted.items():
        assert found[i] == (tenure, None if stays is None else pytest.approx(stays), left)
    assert found[102] == (320, None, None) and found[100][2] is not None

    nobody_left = forecast.churn_timing(frame.withColumn("is_churned", F.lit(0)), model, "tenure_days", "is_churned")
    assert {r["survival_90d"] for r in nobody_left.where("tenure_days <= 230").collect()} == {1.0}


def test_expected_days_and_spend_match_their_formulas(spark, monkeypatch):
    monkeypatch.setattr(forecast, "CELLS", 100)
    rows = [(1, 0.0, 0, 1), (2, 1.0, 2, 1), (3, -1.0, 2, 0), (4, 2.0, 3, 0), (5, 0.5, 4, 1), (6, -0.5, 7, 0), (7, 1.0, 0, 0)]
    x = np.array([r[1] for r in rows])
    model = CoxModel(["x"], np.array([0.7 * x.std(ddof=1)]), np.array([x.mean()]), np.array([x.std(ddof=1)]), np.eye(1), len(rows), 3, 0.1, 0.0, 0.0, 1)
    frame = spark.createDataFrame(rows, "user_id long, x double, tenure_days int, is_churned int")
    active = forecast.expected_active_days(frame, model, "tenure_days", "is_churned", ahead=4)
    w = {r[0]: math.exp(0.7 * (r[1] - x.mean())) for r in rows}
    step = {u: sum(r[3] for r in rows if r[2] == u) / sum(w[r[0]] for r in rows if r[2] >= u) for u in (0, 2, 4)}

    def wanted(i, t):
        return sum(math.exp(-w[i] * sum(h for u, h in step.items() if t < u <= t + k)) for k in (1, 2, 3, 4))

    bought = spark.createDataFrame([(3, 6.0), (3, 4.0), (6, 7.0), (7, 1.0), (9, 5.0), (None, 5.0)], "user_id long, sale_price double")
    found = {r["user_id"]: tuple(r)[1:] for r in forecast.expected_spend(active, bought, "tenure_days").collect()}
    assert found == {
        3: (5.0, pytest.approx(wanted(3, 2)), pytest.approx(5 * wanted(3, 2))),
        4: (0.0, pytest.approx(wanted(4, 3)), 0.0),
        6: (1.0, None, None),
        7: (None, pytest.approx(wanted(7, 0)), None),
    }


def test_what_was_known_at_a_time(spark):
    # Made-up order items: returned later, returned before, and loaded later.
    then = datetime(2024, 5, 1)
    rows = [(1, "Returned", then + timedelta(days=1), then), (2, "Returned", then, then), (3, "Complete", None, then + timedelta(seconds=1)),
            (4, None, None, then), (5, "Cancelled", None, then)]
    items = spark.createDataFrame(rows, "id long, status string, returned_at timestamp_ntz, loaded_at timestamp_ntz")
    known, clicks = scoring.known_at(items, items, then)
    assert sorted((r["id"], r["status"]) for r in known.collect()) == [(1, "Complete"), (2, "Returned"), (4, None), (5, "Cancelled")]
    assert clicks.count() == 4


def test_drift_of_numbers_and_categories(spark):
    schema = "age int, gender string, cart_add_velocity_mean double"
    trained = spark.createDataFrame([(20, "F", 999.0), (30, "M", 5.0), (30, "m", 5.0), (None, None, 999.0)], schema)
    fresh = spark.createDataFrame([(30, "M", None), (40, "M", 999.0)], schema)
    there = {r["feature"]: tuple(r)[1:] for r in drift(trained, fresh, trained.columns).collect()}
    back = {r["feature"]: tuple(r)[1:] for r in drift(fresh, trained, trained.columns).collect()}
    # Up to 30 lie all known ages of one mart and half of the other; two of three genders moved.
    assert there == {"age": (0.25, 0.0, 0.5), "gender": (0.25, 0.0, pytest.approx(2 / 3)), "cart_add_velocity_mean": (0.5, 1.0, None)}
    assert {k: v[2] for k, v in back.items()} == {k: v[2] for k, v in there.items()}


def test_tier_changes_and_outcomes(spark):
    schema = "user_id long, alert_level string, has_left int"
    old = spark.createDataFrame([(1, STABLE, 0), (2, CRITICAL, 1), (3, WARNING, 0), (5, WARNING, 1)], schema)
    new = spark.createDataFrame([(1, CRITICAL, 0), (2, STABLE, 0), (3, WARNING, 0), (4, WARNING, 0), (5, CRITICAL, 0)], schema)
    changes = {r["user_id"]: (r["old_level"], r["tier_change"]) for r in scoring.tier_changes(old, new).collect()}
    assert changes == {1: (STABLE, 2), 2: (CRITICAL, -2), 3: (WARNING, 0), 4: (None, None), 5: (WARNING, 1)}
    outcomes = {r["alert_level"]: (r["customers"], r["left_share"]) for r in scoring.tier_outcomes(old).collect()}
    assert outcomes == {STABLE: (1, 0.0), CRITICAL: (1, 1.0), WARNING: (2, 0.5)}
