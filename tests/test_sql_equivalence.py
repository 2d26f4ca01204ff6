"""Each query with expected-result SQL equals that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from churnlens.operators import feature_sql as fs
from churnlens.plans import alerting, campaigns, data_quality, features, preparation, statistics
from churnlens.streaming import help_prompts, sessions
from tests.conftest import assert_same_rows, run_duckdb, tables_dir, to_pandas

CASES = [
    (data_quality.source_scan, data_quality.SOURCE_SCAN_SQL, ["table_name"]),
    (data_quality.order_item_ingest, data_quality.ORDER_ITEM_INGEST_SQL, ["id"]),
    (data_quality.event_ingest, data_quality.EVENT_INGEST_SQL, ["event_id"]),
    (alerting.mart_csv_roundtrip, alerting.MART_CSV_ROUNDTRIP_SQL, ["user_id"]),
    (alerting.mart_validation, alerting.MART_VALIDATION_SQL, ["user_id", "rule"]),
    (features.dataset_as_of, fs.DATASET_AS_OF_SQL, ["max_dataset_time"]),
    (features.valid_purchases, fs.VALID_PURCHASES_SQL, ["id"]),
    (features.purchase_lifecycle, fs.PURCHASE_LIFECYCLE_SQL, ["user_id"]),
    (features.observed_events, fs.OBSERVED_EVENTS_SQL, ["event_id"]),
    (features.observed_items, fs.OBSERVED_ITEMS_SQL, ["id"]),
    (features.survival_labels, fs.SURVIVAL_LABELS_SQL, ["user_id"]),
    (features.eligible_cohort, fs.ELIGIBLE_COHORT_SQL, ["user_id"]),
    (features.event_transitions, fs.EVENT_TRANSITIONS_SQL, ["event_id"]),
    (features.session_density, fs.SESSION_DENSITY_SQL, ["user_id", "session_id"]),
    (features.session_cart_velocity, fs.SESSION_CART_VELOCITY_SQL, ["user_id", "session_id"]),
    (features.session_gaps, fs.SESSION_GAPS_SQL, ["user_id", "session_id"]),
    (features.user_session_features, fs.USER_SESSION_FEATURES_SQL, ["user_id"]),
    (features.purchase_window_features, fs.PURCHASE_WINDOW_FEATURES_SQL, ["user_id"]),
    (features.behavioral_feature_mart, fs.FEATURE_MART_SQL, ["user_id"]),
    (preparation.sentinel_median_impute, preparation.SENTINEL_MEDIAN_IMPUTE_SQL, ["user_id"]),
    (preparation.one_hot_encode, preparation.ONE_HOT_ENCODE_SQL, ["user_id"]),
    (preparation.design_matrix, preparation.DESIGN_MATRIX_SQL, ["user_id"]),
    (preparation.signed_survival_label, preparation.SIGNED_SURVIVAL_LABEL_SQL, ["user_id"]),
    (preparation.stratified_split, preparation.STRATIFIED_SPLIT_SQL, ["user_id"]),
    (preparation.stratified_folds, preparation.STRATIFIED_FOLDS_SQL, ["user_id"]),
    (statistics.burnout_cohorts, statistics.BURNOUT_COHORTS_SQL, ["user_id"]),
    (statistics.kaplan_meier, statistics.KAPLAN_MEIER_SQL, ["is_burnout", "t"]),
    (statistics.cumulative_hazard_by_channel, statistics.CUMULATIVE_HAZARD_BY_CHANNEL_SQL,
     ["acquisition_channel", "t"]),
    (statistics.channel_retention_curves, statistics.CHANNEL_RETENTION_CURVES_SQL, ["traffic_source", "t"]),
    (statistics.signup_cohort_retention, statistics.SIGNUP_COHORT_RETENTION_SQL, ["signup_month", "t"]),
    (statistics.cox_gradient_hessian, statistics.COX_GRADIENT_HESSIAN_SQL, ["user_id"]),
    (statistics.cox_nloglik_at_margin, statistics.COX_NLOGLIK_AT_MARGIN_SQL, ["loss_at_zero"]),
    (statistics.concordance_index, statistics.CONCORDANCE_INDEX_SQL, ["c_index"]),
    (alerting.risk_alerts, alerting.RISK_ALERTS_SQL, ["user_id"]),
    (alerting.alert_csv_export, alerting.ALERT_CSV_EXPORT_SQL, ["user_id"]),
    (alerting.critical_alert_list, alerting.CRITICAL_ALERT_LIST_SQL, ["user_id"]),
    (alerting.segment_critical_list, alerting.SEGMENT_CRITICAL_LIST_SQL, ["user_id"]),
    (alerting.behaviour_segment_map, alerting.BEHAVIOUR_SEGMENT_MAP_SQL, ["user_id"]),
    (campaigns.first_day_followup_mails, campaigns.FIRST_DAY_FOLLOWUP_MAILS_SQL, ["user_id", "message_day"]),
    (alerting.alert_tier_counts, alerting.ALERT_TIER_COUNTS_SQL, ["alert_level"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_expected_sql(spark, folder, fn, sql, key):
    where = tables_dir(folder)
    got = to_pandas(fn(spark, where))
    assert_same_rows(got, run_duckdb(sql, where), key, rel=1e-7, abs_tol=1e-9)


def test_session_table_matches_expected_sql(spark):
    from churnlens.sources.tables import read_site_events

    where = tables_dir("sf0.001")
    got = to_pandas(sessions.session_table(sessions.signed_in_clicks(read_site_events(spark, where))))
    assert_same_rows(got, run_duckdb(sessions.STREAMING_SESSION_METRICS_SQL, where), ["user_id", "session_id"],
                     rel=1e-9)


def test_help_prompts_match_expected_sql(spark):
    from churnlens.sources.tables import read_site_events

    where = tables_dir("sf0.01")
    clicks = help_prompts.session_clicks(read_site_events(spark, where))
    found = clicks.select("user_id", "session_id", help_prompts.first_prompt(clicks["clicks"]).alias("prompt"))
    got = to_pandas(found.where("prompt IS NOT NULL").select("user_id", "session_id", "prompt.*"))
    assert_same_rows(got, run_duckdb(help_prompts.HELP_PROMPTS_SQL, where), ["user_id", "session_id"])
