"""How far the columns of one mart have moved from those of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.prepare import CATEGORY_COLUMNS, SENTINEL, VELOCITY


def drift(trained: DataFrame, fresh: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, trained_missing, fresh_missing, distance)`` for each of ``columns``.

    The missing shares count nulls, and 999 for cart velocity.  For numbers, ``distance`` is
    the largest gap between the two shares of rows up to any value (Kolmogorov-Smirnov);
    for categories, half the sum of the gaps between the shares of each level.  It is null
    where either mart has no value.

    Both marts are first counted per column and value.  The running sum over the values of
    a column is one task's work; mart values have two or three decimals, so there are far
    fewer of them than customers.
    """
    def values(mart: DataFrame, own: str) -> DataFrame:
        def present(c: str) -> Column:
            known = F.when(F.col(c) != SENTINEL, F.col(c)) if c == VELOCITY else F.col(c)
            number = F.lit(None).cast("double") if c in CATEGORY_COLUMNS else known.cast("double")
            level = known.cast("string") if c in CATEGORY_COLUMNS else F.lit(None).cast("string")
            return F.struct(F.lit(c).alias("feature"), number.alias("number"), level.alias("level"))

        rows = mart.select(F.explode(F.array(*map(present, columns))).alias("v")).select("v.*")
        return rows.groupBy("feature", "number", "level").agg(F.count("*").alias(own))

    keys = ["feature", "number", "level"]
    both = values(trained, "trained").unionByName(values(fresh, "fresh"), allowMissingColumns=True)
    counted = both.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("trained", "fresh")])
    known = F.col("number").isNotNull() | F.col("level").isNotNull()
    whole, so_far = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("number", "level")

    def share(mart: str, upto: Window) -> Column:
        return F.try_divide(F.sum(F.when(known, F.col(mart))).over(upto).cast("double"), F.sum(F.when(known, F.col(mart))).over(whole).cast("double"))

    own = [F.try_divide(F.when(known, F.col(m)).cast("double"), F.sum(F.when(known, F.col(m))).over(whole).cast("double")) for m in ("trained", "fresh")]
    gaps = counted.select("*", known.alias("known"), F.abs(share("trained", so_far) - share("fresh", so_far)).alias("gap"),
                          F.abs(own[0] - own[1]).alias("level_gap"))
    missing = [(F.sum(F.when(~F.col("known"), F.col(m)).otherwise(0)) / F.sum(m)).alias(f"{m}_missing") for m in ("trained", "fresh")]
    distance = F.when(F.col("feature").isin(*CATEGORY_COLUMNS), F.sum(F.when(F.col("known"), F.col("level_gap"))) / 2)
    return gaps.groupBy("feature").agg(*missing, distance.otherwise(F.max(F.when(F.col("known"), F.col("gap")))).alias("distance"))
