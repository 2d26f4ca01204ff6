"""Mailing lists built from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import exact_money_sum, ratio, round_half_up, whole_hours
from churnlens.operators import lifecycle
from churnlens.operators.purchases import FIRST_DAY_HOURS
from churnlens.sources.tables import read_order_items, read_shoppers

MESSAGE_DAYS = (3, 7)


def first_day_followup_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who gets a follow-up 3 and 7 days after the first purchase, when, and at which address.

    A message is due if all that the customer has spent before its day was spent on the
    first day.  Orders of that day or later never change it.
    """
    items = lifecycle.distinct_items(read_order_items(spark, tables_dir).select("id", "user_id", "status", "created_at", "sale_price"))
    today = F.to_date(lifecycle.as_of_value(items))
    first = lifecycle.purchase_lifecycle(items).select("user_id", "first_purchase_time")
    bought = items.select("user_id", "created_at", "sale_price").join(first, "user_id")
    early = whole_hours("first_purchase_time", "created_at") <= FIRST_DAY_HOURS

    def due(day: int):
        return F.date_add(F.to_date("first_purchase_time"), day)

    def spent(day: int):
        before = F.col("created_at") < due(day).cast("timestamp_ntz")
        return ratio(exact_money_sum(F.when(before & early, F.col("sale_price")).otherwise(F.when(before, 0.0))),
                     exact_money_sum(F.when(before, F.col("sale_price"))))

    shares = bought.groupBy("user_id", "first_purchase_time").agg(*[spent(d).alias(f"share_{d}") for d in MESSAGE_DAYS])
    messages = F.array(*[F.struct(F.lit(d).alias("message_day"), due(d).alias("due_date"), F.col(f"share_{d}").alias("share")) for d in MESSAGE_DAYS])
    messages = shares.select("user_id", F.explode(messages).alias("m")).select("user_id", "m.*")
    messages = messages.where((F.col("due_date") <= today) & (round_half_up("share", 3) == 1.0))
    addresses = read_shoppers(spark, tables_dir).select(F.col("id").alias("user_id"), F.trim("email").alias("email"))
    return messages.join(addresses, "user_id").select("user_id", "message_day", "due_date", "email")


FIRST_DAY_FOLLOWUP_MAILS_SQL = """
WITH items AS (SELECT DISTINCT id, user_id, status, created_at, sale_price FROM order_items),
firsts AS (
  SELECT user_id, min(created_at) AS t0 FROM items WHERE status NOT IN ('Cancelled', 'Returned') GROUP BY user_id),
due AS (
  SELECT user_id, t0, d AS message_day, CAST(CAST(t0 AS DATE) + CAST(d AS INTEGER) AS DATE) AS due_date
  FROM firsts, (VALUES (3), (7)) AS days(d)),
spent AS (
  SELECT due.user_id, message_day, due_date,
         sum(CASE WHEN date_sub('hour', t0, created_at) <= 24 THEN CAST(sale_price AS DECIMAL(18, 2)) ELSE 0 END) AS early,
         sum(CAST(sale_price AS DECIMAL(18, 2))) AS spend
  FROM due JOIN items ON items.user_id = due.user_id AND created_at < due_date GROUP BY ALL)
SELECT user_id, CAST(message_day AS INTEGER) AS message_day, due_date, trim(email, ' ') AS email
FROM spent JOIN shoppers ON shoppers.id = user_id
WHERE due_date <= (SELECT CAST(max(created_at) AS DATE) FROM items)
  AND spend > 0 AND floor(CAST(early AS DOUBLE) / CAST(spend AS DOUBLE) * 1000 + 0.5 + 1e-9) = 1000
"""
