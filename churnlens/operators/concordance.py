"""Harrell's concordance index without an all-pairs join.

With k = 2·t + (1 - event), a pair (i, j) is comparable exactly when i is an
event and k_i < k_j.  Rows are first grouped by (risk, k), which collapses the
heavy ties of tree models and of integer scores.  Risk is then cut into
buckets at sketched quantiles, so equal scores always share a bucket:

* Pairs in different buckets are counted level by level.  Halve the buckets again and
  again: each pair is parted exactly once, with the higher risk in the upper half.  So for
  every half that is halved, events of its upper part meet later rows of its lower part,
  which a running sum over k counts.
* Pairs inside a bucket are counted by one pandas task per bucket, sweeping the bucket's
  grouped rows in risk order with a running histogram over k.

No pair is ever materialised, counts are whole numbers, and all of them stay on the
executors until one row per group is left.  A task holds one bucket, or the distinct k
(whole days) of one half.

``approx`` skips the in-bucket sweep and counts in-bucket pairs as half
concordant, which is exact for single-valued buckets and otherwise errs by at
most half the in-bucket share of comparable pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

ROWS_PER_BUCKET = 500_000
APPROX_BUCKETS = 2_000
SWEEP_CHUNK = 512


def _order_key(duration: str, event: str):
    return (F.col(duration).cast("long") * 2 + (1 - F.col(event).cast("long"))).alias("k")


def _sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """Concordant and tied pairs among the rows of one bucket."""
    rows = rows.sort_values(["risk", "k"], kind="stable")
    risk, n, events = (rows[c].to_numpy() for c in ("risk", "n", "events"))
    levels, k = np.unique(rows["k"].to_numpy(), return_inverse=True)
    seen = np.zeros(len(levels) + 1, np.int64)
    concordant = tied = 0
    # Chunks end between distinct risks only.
    starts = np.r_[0, np.flatnonzero(np.diff(risk)) + 1]
    bounds = np.r_[starts[np.unique(np.searchsorted(starts, np.arange(0, len(risk), SWEEP_CHUNK)).clip(max=len(starts) - 1))], len(risk)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        # All rows of earlier chunks have a lower risk: count those with a larger k.
        after = np.cumsum(seen[::-1])[::-1]
        concordant += int((events[a:b] * after[k[a:b] + 1]).sum())
        later = k[a:b, None] < k[None, a:b]
        pairs = events[a:b, None] * n[None, a:b]
        concordant += int(pairs[later & (risk[a:b, None] > risk[None, a:b])].sum())
        tied += int(pairs[later & (risk[a:b, None] == risk[None, a:b])].sum())
        np.add.at(seen, k[a:b], n[a:b])
    first = rows.iloc[:1].drop(columns=["risk", "k", "n", "events"])
    return first.assign(concordant=concordant, tied=tied)


def _bucketed(grouped: DataFrame, scores: DataFrame, by: list[str], buckets: int) -> DataFrame:
    """``grouped`` with its risk's ``bucket``, cut at quantiles of all rows' ``scores``: a score
    that many rows share gets a bucket of its own."""
    quantiles = F.percentile_approx("risk", [i / buckets for i in range(1, buckets)], max(10_000, 10 * buckets))
    if buckets == 1:
        return grouped.withColumn("bucket", F.lit(0))
    if by:
        cuts = scores.groupBy(*by).agg(F.array_distinct(quantiles).alias("cuts"))
        return grouped.join(cuts, by).withColumn("bucket", F.size(F.filter("cuts", lambda c: c < F.col("risk")))).drop("cuts")
    cuts = sorted({float(c) for c in scores.agg(quantiles).first()[0] or [] if np.isfinite(c)})
    found = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="risk", outputCol="place").transform(grouped)
    return found.withColumn("bucket", F.col("place").cast("int")).drop("place")


def _later(rows: DataFrame, keys: list[str], events: str, n: str) -> DataFrame:
    """Per ``keys``: pairs of an event and a row with a larger ``k``."""
    after = Window.partitionBy(*keys).orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col(events).cast("decimal(38,0)") * F.coalesce(F.sum(n).over(after), F.lit(0))
    return rows.withColumn("pairs", pairs.cast("decimal(38,0)"))


def concordance_counts(df: DataFrame, duration: str, event: str, risk: str, by: Sequence[str] = (),
                       approx: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``concordant``, ``tied`` and ``comparable`` pairs, one row per group of ``by``.

    With ``approx``, ``unknown`` pairs lie within a bucket, and neither of the first two has them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [f"g{i}" for i in range(len(by))]
    own = df.select(*[F.col(c).alias(g) for c, g in zip(by, keys)], F.col(risk).cast("double").alias("risk"),
                    _order_key(duration, event), F.col(event).cast("long").alias("e"))
    grouped = own.groupBy(*keys, "risk", "k").agg(F.count("*").alias("n"), F.sum("e").alias("events")).checkpoint()
    most = grouped.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    buckets = APPROX_BUCKETS if approx else max(1, -(-most // rows_per_bucket))
    placed = _bucketed(grouped, own, keys, buckets)
    grid = placed.groupBy(*keys, "bucket", "k").agg(F.sum("n").alias("n"), F.sum("events").alias("events"))

    by_k = grid.groupBy(*keys, "k").agg(F.sum("n").alias("n"), F.sum("events").alias("events"))
    parts = [_later(by_k, keys, "events", "n").select(*keys, F.col("pairs").alias("comparable"))]
    if buckets > 1:
        level = F.explode(F.sequence(F.lit(0), F.lit((buckets - 1).bit_length() - 1)))
        halves = grid.select("*", level.alias("level")).withColumn("upper", F.expr("shiftright(bucket, level) & 1"))
        halves = halves.groupBy(*keys, "level", F.expr("shiftright(bucket, level + 1)").alias("half"), "k").agg(
            F.sum(F.col("events") * F.col("upper")).alias("events"), F.sum(F.col("n") * (1 - F.col("upper"))).alias("n"))
        parts.append(_later(halves, [*keys, "level", "half"], "events", "n").select(*keys, F.col("pairs").alias("concordant")))
    if approx:
        parts.append(_later(grid, [*keys, "bucket"], "events", "n").select(*keys, F.col("pairs").alias("unknown")))
    else:
        schema = ", ".join([f"{c} {t}" for c, t in placed.select(*keys, "bucket").dtypes] + ["concordant long", "tied long"])
        parts.append(placed.groupBy(*keys, "bucket").applyInPandas(_sweep, schema).drop("bucket"))
    names = ["concordant", "tied", "comparable", "unknown"]
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, placed.limit(0).select(*keys, *[
        F.lit(None).cast("decimal(38,0)").alias(n) for n in names]))
    sums = [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names]
    return counts.groupBy(*keys).agg(*sums).select(*[F.col(g).alias(c) for c, g in zip(by, keys)], *names)


def concordance_index(df: DataFrame, duration: str, event: str, risk: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact Harrell's C: concordant, tied, comparable and c_index (per ``by`` group)."""
    counts = concordance_counts(df, duration, event, risk, by)
    c = F.try_divide(F.col("concordant") + F.col("tied") / 2.0, F.col("comparable").cast("double"))
    return counts.select(*by, "concordant", "tied", "comparable", c.alias("c_index"))


def approx_concordance_index(df: DataFrame, duration: str, event: str, risk: str) -> DataFrame:
    """Concordance from counts per bucket only (no in-bucket sweep)."""
    counts = concordance_counts(df, duration, event, risk, approx=True)
    return counts.select(F.try_divide(F.col("concordant") + F.col("unknown") / 2.0, F.col("comparable").cast("double")).alias("c_index"))


def c_index_value(df: DataFrame, duration: str, event: str, risk: str) -> float | None:
    return concordance_index(df, duration, event, risk).first()["c_index"]
