"""The feature job on a hand-worked set of source rows with boundary cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from churnlens.operators import clickstream, lifecycle, mart, prepare

# Every account, order item and click below is made up for the test.
USERS = [
    (1, 30, "F", "Search"), (2, 41, "M", "Email"), (3, 25, "M", "Search"), (4, 52, "F", "Organic"),
    (5, 33, "F", "Search"), (6, 19, "M", "Email"), (7, 60, "F", "Display"),
]


def ts(text):
    return datetime.fromisoformat(text)


ITEMS = [
    (1, 1, "2024-01-05 03:00:00", "Cancelled", 10.0),
    (2, 1, "2024-01-10 10:00:00", "Complete", 40.0),
    (3, 1, "2024-01-11 10:59:59", "Complete", 20.0),
    (4, 1, "2024-01-11 11:00:00", "Returned", 10.0),
    (5, 1, "2024-02-09 10:00:00", "Complete", 20.0),
    (6, 1, "2024-02-09 10:00:01", "Complete", 500.0),
    (7, 2, "2024-03-01 04:59:59", "Complete", 25.0),
    (8, 3, "2024-06-01 05:00:00", "Shipped", 30.0),
    (9, 3, "2024-10-03 00:00:00", "Complete", 30.0),
    (10, 4, "2024-10-02 23:59:59", "Complete", 0.0),
    (11, 4, "2024-10-20 02:00:00", None, 0.0),
    (12, 5, "2024-12-31 12:00:00", "Cancelled", 99.0),
    (13, 6, "2024-10-03 00:00:00", "Complete", 15.0),
    # An exact repeat of item 2, as a re-run load would deliver it.
    (2, 1, "2024-01-10 10:00:00", "Complete", 40.0),
]

EVENTS = [
    (1, 1, "a", 1, "product", "2024-01-09 09:00:00"), (2, 1, "a", 2, "cart", "2024-01-09 09:00:30"),
    (3, 1, "a", 3, "product", "2024-01-09 09:01:00"), (4, 1, "a", 4, "cart", "2024-01-09 09:02:00"),
    (5, 1, "b", 1, "product", "2024-01-10 09:59:00"), (6, 1, "b", 2, "cart", "2024-01-10 09:59:10"),
    (7, 1, "b", 3, "purchase", "2024-01-10 10:00:00"), (8, 1, "c", 1, "product", "2024-02-09 10:00:00"),
    (9, 1, "c", 2, "cart", "2024-02-09 10:00:05"), (10, 3, "d", 1, "home", "2024-06-01 04:58:00"),
    (11, None, "e", 1, "product", "2024-01-09 09:00:00"),
    # A repeated click and a click without a time.
    (2, 1, "a", 2, "cart", "2024-01-09 09:00:30"), (12, 1, "a", 5, "cart", None),
]


@pytest.fixture(scope="module")
def sources(spark):
    users = spark.createDataFrame(USERS, "id bigint, age int, gender string, traffic_source string")
    items = spark.createDataFrame(
        [(i, u, ts(t), s, p) for i, u, t, s, p in ITEMS],
        "id bigint, user_id bigint, created_at timestamp_ntz, status string, sale_price double")
    events = spark.createDataFrame(
        [(i, u, s, n, e, ts(t) if t else None) for i, u, s, n, e, t in EVENTS],
        "event_id bigint, user_id bigint, session_id string, sequence_number int, event_type string, "
        "created_at timestamp_ntz")
    return users, items, events


def test_as_of_and_lifecycle(sources):
    _, items, _ = sources
    assert lifecycle.dataset_as_of(items).first()[0] == ts("2024-12-31 12:00:00")
    lc = {r["user_id"]: r for r in lifecycle.purchase_lifecycle(items).collect()}
    assert set(lc) == {1, 2, 3, 4, 6}
    assert lc[1]["first_purchase_time"] == ts("2024-01-10 10:00:00")
    assert lc[1]["last_purchase_time"] == ts("2024-02-09 10:00:01")


def test_expected_mart(sources):
    users, items, events = sources
    rows = {r["user_id"]: r for r in mart.feature_mart(users, items, events).collect()}
    assert set(rows) == {1, 2, 3, 4}
    expected = {
        1: (27.5, 1.28, 492.15, 0.2, 0.4, 0.7, 30, 1),
        2: (999.0, 0.0, 0.0, 1.0, 0.0, 1.0, 0, 1),
        3: (999.0, 1.0, 0.0, 0.0, 0.0, 1.0, 213, 0),
        4: (999.0, 0.0, 0.0, 0.5, 0.0, 0.0, 0, 1),
    }
    cols = ["cart_add_velocity_mean", "context_switch_density_mean", "session_interval_volatility_30d",
            "midnight_purchase_ratio", "cancel_return_rate_30d", "first_day_burnout_ratio", "tenure_days",
            "is_churned"]
    for uid, exp in expected.items():
        assert tuple(rows[uid][c] for c in cols) == pytest.approx(exp), uid
    assert rows[1]["acquisition_channel"] == "Search"


def test_session_level_values(sources):
    _, items, events = sources
    fr = mart.feature_frames(items, events)
    ses = {r["session_id"]: r for r in fr.sessions.collect()}
    assert ses["a"]["context_switch_density"] == pytest.approx(4 / 3)
    assert ses["b"]["context_switch_density"] == pytest.approx(1.5)
    assert ses["c"]["context_switch_density"] == pytest.approx(1.0)
    assert ses["a"]["avg_cart_add_velocity"] == pytest.approx(45.0)
    assert ses["b"]["avg_cart_add_velocity"] == pytest.approx(10.0)
    assert ses["c"]["avg_cart_add_velocity"] is None
    gaps = {r["session_id"]: r["hours_since_last_session"] for r in fr.gaps.collect()}
    assert gaps == {"a": None, "b": 24, "c": 720, "d": None}


def test_preparation_of_expected_mart(sources, spark):
    users, items, events = sources
    m = mart.feature_mart(users, items, events)
    d = prepare.design_matrix(m)
    assert d.velocity_median == 27.5
    assert d.features[-3:] == ["gender_M", "acquisition_channel_Organic", "acquisition_channel_Search"]
    signed = {r["user_id"]: r["survival_target"] for r in prepare.signed_survival_label(m).collect()}
    assert signed == {1: 31, 2: 1, 3: -214, 4: 1}


def test_burnout_rounds_into_cohort(spark):
    ratio = 9996 / 10000
    df = spark.createDataFrame([(1, ratio)], "user_id long, r double")
    from churnlens.functions.columns import round_half_up

    assert df.select(round_half_up("r", 3)).first()[0] == 1.0


def test_neighbour_lookup_equals_plain_window(spark):
    from pyspark.sql import Window

    from churnlens.operators.neighbours import with_neighbour

    rows = [(s, n, f"t{(s * 7 + n) % 5}") for s in range(3) for n in range(1, 40)]
    df = spark.createDataFrame(rows, "s int, n int, v string")
    got = with_neighbour(df, ["s"], ["n"], F.floor(F.col("n") / 4), ["v"], ["nv"]).collect()
    plain = df.select("*", F.lead("v").over(Window.partitionBy("s").orderBy("n")).alias("nv")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, plain))
    prev = with_neighbour(df, ["s"], ["n"], F.floor(F.col("n") / 3), ["v"], ["pv"], direction="previous").collect()
    plain_prev = df.select("*", F.lag("v").over(Window.partitionBy("s").orderBy("n")).alias("pv")).collect()
    assert sorted(map(tuple, prev)) == sorted(map(tuple, plain_prev))


def test_mart_plan_has_no_python_and_no_single_partition(spark, sources):
    users, items, events = sources
    plan = mart.feature_mart(users, items, events)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            # Only a global aggregate may gather, and only its partial results.
            assert "partial_" in lines[i + 1], lines[i + 1]
