"""Alert tiers and dashboard tables on small hand-made scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.operators import alerts
from churnlens.sources.schemas import MART_COLUMNS


def scored(spark, risks):
    """Mart rows made up for the test, with the given risk values."""
    rows = [(i + 1, 30, "F", "Search", 10.0, 1.0, 0.0, 0.0, 0.0, 1.0, 5, 1, float(r)) for i, r in enumerate(risks)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(MART_COLUMNS + ["risk"], [
        "bigint", "int", "string", "string", "double", "double", "double", "double", "double", "double", "int",
        "int", "double"]))
    return spark.createDataFrame(rows, schema)


def test_ten_row_scaled_risk_and_tiers(spark):
    risks = [9, 7, 7, 4, 5, 2, 3, 3, 1, 1.5]
    out = {r["user_id"]: r for r in alerts.risk_alerts(scored(spark, risks), "risk").collect()}
    expected = [1, 0.75, 0.75, 0.375, 0.5, 0.125, 0.25, 0.25, 0, 0.0625]
    for i, e in enumerate(expected):
        assert out[i + 1]["predicted_risk_score"] == pytest.approx(e)
    crit = sorted(k for k, r in out.items() if r["alert_level"] == alerts.CRITICAL)
    warn = sorted(k for k, r in out.items() if r["alert_level"] == alerts.WARNING)
    assert crit == [1, 2, 3] and warn == [5]


def test_exact_threshold_is_warning_and_constant_risk_is_stable(spark):
    out = alerts.risk_alerts(scored(spark, [1, 3, 6]), "risk").orderBy("user_id").collect()
    assert out[1]["predicted_risk_score"] == pytest.approx(0.4)
    assert out[1]["alert_level"] == alerts.WARNING
    flat = alerts.risk_alerts(scored(spark, [2, 2]), "risk").collect()
    assert all(r["predicted_risk_score"] is None and r["alert_level"] == alerts.STABLE for r in flat)


def test_priorities_are_dense_and_ordered(spark):
    risks = [9, 9, 8.5, 9, 1, 0, 8.9]
    crit = alerts.critical_alert_list(alerts.risk_alerts(scored(spark, risks).repartition(3), "risk")).collect()
    order = sorted(crit, key=lambda r: r["priority"])
    assert [r["priority"] for r in order] == list(range(1, len(order) + 1))
    assert [r["user_id"] for r in order] == [1, 2, 4, 7, 3]


def test_tier_counts_include_empty_tiers(spark):
    counts = {r["alert_level"]: r for r in alerts.alert_tier_counts(
        alerts.risk_alerts(scored(spark, [2, 2]), "risk")).collect()}
    assert counts[alerts.CRITICAL]["customers"] == 0 and counts[alerts.CRITICAL]["mean_score"] is None
    assert counts[alerts.STABLE]["share"] == pytest.approx(1.0)


def test_csv_handover_round_trip_and_missing_path(spark, tmp_path):
    from churnlens.sources.csv_handoff import hand_over, read_csv
    from churnlens.sources.schemas import ALERTS
    from churnlens.sources.tables import InputMissing

    df = alerts.risk_alerts(scored(spark, [1, 3, 6]), "risk").withColumn("gender", F.lit(None).cast("string"))
    back = hand_over(df, str(tmp_path / "alerts"), ALERTS).orderBy("user_id").collect()
    assert [r["alert_level"] for r in back] == [r["alert_level"] for r in df.orderBy("user_id").collect()]
    assert all(r["gender"] is None for r in back)
    with pytest.raises(InputMissing):
        read_csv(spark, str(tmp_path / "nothing-here"), ALERTS)


def test_csv_handover_keeps_blanks_quotes_and_empty_text(spark, tmp_path):
    from pyspark.sql import types as T

    from churnlens.sources.csv_handoff import hand_over

    # Made up to break a careless CSV file.
    texts = ["Search ", " Search", "", None, 'say "hi"', '"', "back\\slash", "\\", "a,b", "é", "two\nlines", "\r", "a\r\n\"b\"\n"]
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType())])
    df = spark.createDataFrame(list(enumerate(texts)), schema)
    assert [r["text"] for r in hand_over(df, str(tmp_path / "texts"), schema).orderBy("id").collect()] == texts
