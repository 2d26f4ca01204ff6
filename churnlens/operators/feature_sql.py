"""Expected-result SQL (DuckDB dialect) stating what each feature-job query returns.

The tests run these texts in DuckDB over the same parquet tables, registered
as views named ``shoppers``, ``order_items``, ``site_events`` and
``mart_snapshot``, and compare them with the Spark jobs.  They are written
for clarity, not speed.
"""

from __future__ import annotations


def round_sql(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding that absorbs binary noise at midpoints."""
    scale = 10 ** digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5 + 1e-9) / {scale})"


FEATURE_CTES = f"""
items AS (SELECT DISTINCT * FROM order_items),
as_of AS (SELECT max(created_at) AS max_dataset_time FROM order_items),
lifecycle AS (
  SELECT user_id, min(created_at) AS first_purchase_time, max(created_at) AS last_purchase_time
  FROM order_items WHERE status NOT IN ('Cancelled', 'Returned') GROUP BY user_id),
obs_items AS (
  SELECT i.id, i.user_id, i.status, i.created_at, i.sale_price, l.first_purchase_time
  FROM items i JOIN lifecycle l ON i.user_id = l.user_id
  WHERE i.created_at <= l.first_purchase_time + INTERVAL 30 DAY),
clicks AS (SELECT DISTINCT * FROM site_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
obs_events AS (
  SELECT e.event_id, e.user_id, e.session_id, e.sequence_number, e.event_type, e.created_at,
         l.first_purchase_time
  FROM clicks e JOIN lifecycle l ON e.user_id = l.user_id
  WHERE e.created_at <= l.first_purchase_time + INTERVAL 30 DAY),
transitions AS (
  SELECT event_id, user_id, session_id, sequence_number, event_type, created_at,
         lead(event_type) OVER w AS next_event_type,
         date_sub('second', created_at, lead(created_at) OVER w) AS seconds_to_next
  FROM obs_events
  WINDOW w AS (PARTITION BY session_id ORDER BY sequence_number, created_at, event_type, event_id)),
sessions AS (
  SELECT user_id, session_id, min(created_at) AS session_start_time,
         CAST(count(*) AS DOUBLE)
           / (CAST(date_sub('second', min(created_at), max(created_at)) AS DOUBLE) / 60.0 + 1.0)
           AS context_switch_density,
         avg(CASE WHEN event_type = 'product' AND next_event_type = 'cart' THEN seconds_to_next END)
           AS avg_cart_add_velocity
  FROM transitions GROUP BY user_id, session_id),
gaps AS (
  SELECT user_id, session_id, session_start_time,
         date_sub('hour', lag(session_start_time) OVER (PARTITION BY user_id ORDER BY session_start_time, session_id),
                  session_start_time) AS hours_since_last_session,
         context_switch_density, avg_cart_add_velocity
  FROM sessions),
user_features AS (
  SELECT user_id,
         {round_sql("coalesce(avg(avg_cart_add_velocity), 999)", 2)} AS cart_add_velocity_mean,
         {round_sql("avg(context_switch_density)", 2)} AS context_switch_density_mean,
         {round_sql("coalesce(stddev_samp(hours_since_last_session), 0)", 2)} AS session_interval_volatility_30d
  FROM gaps GROUP BY user_id),
purchase_features AS (
  SELECT user_id,
         CAST(count(*) FILTER (WHERE hour(created_at) IN (0, 1, 2, 3, 4)) AS DOUBLE) / count(*)
           AS midnight_purchase_ratio,
         CAST(count(*) FILTER (WHERE status IN ('Cancelled', 'Returned')) AS DOUBLE) / count(*)
           AS cancel_return_rate_30d,
         CAST(sum(CASE WHEN date_sub('hour', first_purchase_time, created_at) <= 24
                       THEN CAST(sale_price AS DECIMAL(38, 2)) ELSE 0 END) AS DOUBLE)
           / nullif(CAST(sum(CAST(sale_price AS DECIMAL(38, 2))) AS DOUBLE), 0) AS first_day_burnout_ratio
  FROM obs_items GROUP BY user_id),
labels AS (
  SELECT l.user_id, l.first_purchase_time, l.last_purchase_time,
         CAST(CASE WHEN date_diff('day', CAST(l.last_purchase_time AS DATE), CAST(a.max_dataset_time AS DATE)) >= 90
                   THEN date_diff('day', CAST(l.first_purchase_time AS DATE), CAST(l.last_purchase_time AS DATE))
                   ELSE date_diff('day', CAST(l.first_purchase_time AS DATE), CAST(a.max_dataset_time AS DATE)) END AS INTEGER)
           AS tenure_days,
         CAST(CASE WHEN date_diff('day', CAST(l.last_purchase_time AS DATE), CAST(a.max_dataset_time AS DATE)) >= 90
                   THEN 1 ELSE 0 END AS INTEGER) AS is_churned,
         date_diff('day', CAST(l.first_purchase_time AS DATE), CAST(a.max_dataset_time AS DATE)) AS followed_days
  FROM lifecycle l, as_of a),
mart AS (
  SELECT s.id AS user_id, s.age, s.gender, s.traffic_source AS acquisition_channel,
         coalesce(u.cart_add_velocity_mean, 999) AS cart_add_velocity_mean,
         coalesce(u.context_switch_density_mean, 0) AS context_switch_density_mean,
         coalesce(u.session_interval_volatility_30d, 0) AS session_interval_volatility_30d,
         {round_sql("coalesce(p.midnight_purchase_ratio, 0)", 3)} AS midnight_purchase_ratio,
         {round_sql("coalesce(p.cancel_return_rate_30d, 0)", 3)} AS cancel_return_rate_30d,
         {round_sql("coalesce(p.first_day_burnout_ratio, 0)", 3)} AS first_day_burnout_ratio,
         b.tenure_days, b.is_churned
  FROM shoppers s
  JOIN labels b ON s.id = b.user_id
  LEFT JOIN user_features u ON s.id = u.user_id
  LEFT JOIN purchase_features p ON s.id = p.user_id
  WHERE b.followed_days >= 90)
"""


def _with(select: str) -> str:
    return "WITH " + FEATURE_CTES.strip() + "\n" + select


DATASET_AS_OF_SQL = _with("SELECT max_dataset_time FROM as_of")
VALID_PURCHASES_SQL = _with(
    "SELECT id, user_id, status, created_at, sale_price FROM items "
    "WHERE status NOT IN ('Cancelled', 'Returned')")
PURCHASE_LIFECYCLE_SQL = _with("SELECT user_id, first_purchase_time, last_purchase_time FROM lifecycle")
OBSERVED_EVENTS_SQL = _with("SELECT * FROM obs_events")
OBSERVED_ITEMS_SQL = _with("SELECT * FROM obs_items")
EVENT_TRANSITIONS_SQL = _with("SELECT * FROM transitions")
SESSION_DENSITY_SQL = _with("SELECT user_id, session_id, session_start_time, context_switch_density FROM sessions")
SESSION_CART_VELOCITY_SQL = _with("SELECT user_id, session_id, avg_cart_add_velocity FROM sessions")
SESSION_GAPS_SQL = _with("SELECT * FROM gaps")
USER_SESSION_FEATURES_SQL = _with("SELECT * FROM user_features")
MIDNIGHT_PURCHASE_RATIO_SQL = _with("SELECT user_id, midnight_purchase_ratio FROM purchase_features")
CANCEL_RETURN_RATE_SQL = _with("SELECT user_id, cancel_return_rate_30d FROM purchase_features")
FIRST_DAY_BURNOUT_RATIO_SQL = _with("SELECT user_id, first_day_burnout_ratio FROM purchase_features")
PURCHASE_WINDOW_FEATURES_SQL = _with("SELECT * FROM purchase_features")
SURVIVAL_LABELS_SQL = _with("SELECT user_id, tenure_days, is_churned FROM labels")
ELIGIBLE_COHORT_SQL = _with(
    "SELECT user_id, first_purchase_time, last_purchase_time FROM labels WHERE followed_days >= 90")
FEATURE_MART_SQL = _with("SELECT * FROM mart")
