"""When active customers will leave, and what they spend until then, from a fitted ridge Cox model.

The model says how customers differ; the baseline hazard says when customers leave.  It is
summed per day of tenure over all rows, one number for each distinct duration, and every
customer's forecast is looked up in that curve on the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.breslow import accumulate, duration_sums
from churnlens.operators.cox import CoxModel

#: Chances held at once while days are summed up.
CELLS = 1 << 20


def churn_timing(rows: DataFrame, model: CoxModel, duration: str, event: str, key: str = "user_id",
                 ahead: int = 90) -> DataFrame:
    """Each active customer's chance to stay ``ahead`` more days, and median days left.

    With w = exp(x·b) and the baseline hazard H, the chance to stay k more days after t is
    exp(-w·(H(t + k) - H(t))).  ``median_days_left`` is the least k of one day or more
    where it is a half or less.  Nothing is known past the longest duration of ``rows``:
    there, both are null.  Customers who left are not returned.
    """
    rows = rows.withColumn("__margin", model.linear_predictor())
    days, sums, deaths, _, shift = duration_sums(rows, duration, event, "__margin")
    _, hazard, _ = accumulate(sums, deaths)
    steps, step_hazard = days[deaths > 0], hazard[deaths > 0]

    @F.arrow_udf("struct<stays: double, days: int>")
    def forecast(tenure: pa.Array, margin: pa.Array) -> pa.Array:
        t, w = tenure.to_numpy().astype(np.int64), np.exp(margin.to_numpy() - shift)
        now = hazard[np.searchsorted(days, t)]
        then = hazard[np.searchsorted(days, t + ahead, side="right") - 1]
        stays = pa.array(np.exp(-w * (then - now)), mask=t + ahead > days[-1])
        # The day by the curve, then the next ones in case rounding put it a step too early.
        at = np.maximum(np.searchsorted(step_hazard, now + np.log(2) / w) - 1, 0)
        for _ in range(3):
            inside = np.minimum(at, len(steps) - 1)
            at += (at < len(steps)) & ((np.exp(-w * (step_hazard[inside] - now)) > 0.5) | (steps[inside] <= t))
        left = steps[np.minimum(at, len(steps) - 1)] - t
        return pa.StructArray.from_arrays([stays, pa.array(left.astype(np.int32), mask=at == len(steps))], ["stays", "days"])

    active = rows.where(F.col(event) == 0)
    if not len(steps):
        stays = F.when(F.col(duration) + ahead <= int(days[-1]), 1.0) if len(days) else F.lit(None).cast("double")
        return active.select(key, duration, stays.alias(f"survival_{ahead}d"), F.lit(None).cast("int").alias("median_days_left"))
    found = active.select(key, duration, forecast(duration, "__margin").alias("found"))
    return found.select(key, duration, F.col("found.stays").alias(f"survival_{ahead}d"), F.col("found.days").alias("median_days_left"))


def expected_active_days(rows: DataFrame, model: CoxModel, duration: str, event: str, key: str = "user_id",
                         ahead: int = 180) -> DataFrame:
    """How many of the next ``ahead`` days each active customer is expected to stay.

    Adds up the chances to stay 1, 2, ... ``ahead`` more days, as ``churn_timing`` has them.  Null
    where these days reach past the longest duration of ``rows``.
    """
    rows = rows.withColumn("__margin", model.linear_predictor())
    days, sums, deaths, _, shift = duration_sums(rows, duration, event, "__margin")
    _, hazard, _ = accumulate(sums, deaths)

    @F.arrow_udf("double")
    def expected(tenure: pa.Array, margin: pa.Array) -> pa.Array:
        t, w = tenure.to_numpy().astype(np.int64), np.exp(margin.to_numpy() - shift)
        total, step = np.zeros(len(t)), CELLS // ahead + 1
        for begin in range(0, len(t), step):
            part = slice(begin, begin + step)
            then = t[part, None] + np.arange(ahead + 1)
            curve = hazard[np.searchsorted(days, then, side="right") - 1]
            total[part] = np.exp(-w[part, None] * (curve[:, 1:] - curve[:, :1])).sum(axis=1)
        return pa.array(total, mask=t + ahead > days[-1])

    return rows.where(F.col(event) == 0).select(key, duration, expected(duration, "__margin").alias("expected_active_days"))


def expected_spend(active: DataFrame, purchases: DataFrame, duration: str, key: str = "user_id") -> DataFrame:
    """``expected_active_days`` times what each customer of ``active`` has spent a day so far.

    ``purchases`` has one row for each item bought.  Someone in their first day (duration 0) has no
    daily rate yet, so both spend columns are null.
    """
    spent = purchases.groupBy(key).agg(F.sum("sale_price").alias("__spent"))
    rate = F.try_divide(F.coalesce("__spent", F.lit(0.0)), F.col(duration)).alias("spend_per_day")
    found = active.join(spent, key, "left").select(key, rate, "expected_active_days")
    return found.withColumn("expected_spend", F.col("spend_per_day") * F.col("expected_active_days"))
