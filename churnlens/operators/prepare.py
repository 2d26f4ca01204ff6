"""Model preparation: imputation, dummies, design matrix, labels, splits and folds."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.quantiles import approx_median, exact_median
from churnlens.sources.schemas import BEHAVIOUR_COLUMNS

VELOCITY = "cart_add_velocity_mean"
SENTINEL = 999.0
CATEGORY_COLUMNS = ("gender", "acquisition_channel")
MAX_LEVELS = 1000
DURATION, EVENT = "tenure_days", "is_churned"


def sentinel_median(mart: DataFrame, column: str = VELOCITY, sentinel: float = SENTINEL,
                    exact: bool = True) -> float | None:
    """Median of ``column`` over rows not equal to the sentinel (None if none)."""
    rest = mart.filter(F.col(column) != F.lit(sentinel))
    return exact_median(rest, column) if exact else approx_median(rest, column)


def impute_sentinel(mart: DataFrame, value: float | None, column: str = VELOCITY,
                    sentinel: float = SENTINEL) -> DataFrame:
    """Replace exact sentinel values with ``value`` (null when there is none)."""
    fill = F.lit(value).cast("double")
    return mart.withColumn(column, F.when(F.col(column) == F.lit(sentinel), fill).otherwise(F.col(column)))


def sentinel_median_impute(mart: DataFrame, column: str = VELOCITY, sentinel: float = SENTINEL,
                           exact: bool = True) -> DataFrame:
    """The mart with the sentinel replaced by the (exact or sketched) median."""
    return impute_sentinel(mart, sentinel_median(mart, column, sentinel, exact), column, sentinel)


def category_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Distinct non-null values, sorted by code point; fails beyond ``max_levels``."""
    rows = df.select(column).filter(F.col(column).isNotNull()).distinct().limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return sorted(r[0] for r in rows)


@dataclass(frozen=True)
class Encoder:
    """Fitted dummy coding: the levels of each category column, first one dropped."""

    levels: dict[str, list[str]]

    @property
    def dummy_names(self) -> list[str]:
        return [f"{c}_{lv}" for c, lvs in self.levels.items() for lv in lvs[1:]]

    def dummies(self):
        return [
            F.when(F.col(c) == F.lit(lv), 1).otherwise(0).cast("int").alias(f"{c}_{lv}")
            for c, lvs in self.levels.items() for lv in lvs[1:]
        ]


def fit_encoder(df: DataFrame, columns=CATEGORY_COLUMNS, max_levels: int = MAX_LEVELS) -> Encoder:
    return Encoder({c: category_levels(df, c, max_levels) for c in columns})


def one_hot_encode(df: DataFrame, columns=CATEGORY_COLUMNS, key: str = "user_id") -> DataFrame:
    """``key`` and one int dummy per level after the first; null gives all zeros."""
    enc = fit_encoder(df, columns)
    return df.select(key, *enc.dummies())


@dataclass(frozen=True)
class Design:
    """All-numeric model rows and the ordered model feature names."""

    frame: DataFrame
    features: list[str]
    velocity_median: float | None
    encoder: Encoder

    def numbered(self) -> Design:
        """The same rows with features named x0, x1, ...: levels that differ only in case are one name to Spark."""
        names = [f"x{i}" for i in range(len(self.features))]
        key, *_, duration, event = self.frame.columns
        return replace(self, frame=self.frame.toDF(key, *names, duration, event), features=names)


def design_matrix(mart: DataFrame, key: str = "user_id") -> Design:
    """Age, six behavioural columns (velocity imputed), dummies, then the outcome.

    The median and the levels come from the whole mart; rows without an age
    cannot enter a model and are left out afterwards.
    """
    med = sentinel_median(mart)
    enc = fit_encoder(mart)
    return Design(design_rows(mart, med, enc, key), ["age", *BEHAVIOUR_COLUMNS, *enc.dummy_names], med, enc)


def design_rows(mart: DataFrame, median: float | None, encoder: Encoder, key: str = "user_id") -> DataFrame:
    """Model rows of ``mart`` with a median and levels that are already known."""
    return impute_sentinel(mart, median).filter(F.col("age").isNotNull()).select(
        key, "age", *BEHAVIOUR_COLUMNS, *encoder.dummies(), DURATION, EVENT)


def signed_survival_label(df: DataFrame, duration: str = DURATION, event: str = EVENT,
                          name: str = "survival_target") -> DataFrame:
    """Tenure + 1, negated when censored (never zero)."""
    t1 = F.col(duration) + 1
    return df.withColumn(name, F.when(F.col(event) == 1, t1).otherwise(-t1).cast("int"))


def split_hash(key: str = "user_id", seed: int = 42):
    """Lower-case hex md5 of '<seed>:<key>' — the same text in Spark and SQL engines."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


ROWS_PER_RANK_BUCKET = 50_000


def stratum_ranks(df: DataFrame, strata: str = EVENT, key: str = "user_id", seed: int = 42) -> tuple[DataFrame, dict]:
    """1-based rank of each row inside its stratum, ordered by the seeded hash.

    A window over a whole stratum would put it in one task.  Instead rows are
    ranked inside (stratum, hash prefix) buckets and shifted by the sizes of
    the earlier buckets, which come from one small count table.  The prefix
    length grows with the row count so buckets stay near
    ``ROWS_PER_RANK_BUCKET`` rows.
    """
    h = split_hash(key, seed)
    d = df.select(key, strata).withColumn("__h", h)
    counts = {r[0]: r[1] for r in d.groupBy(strata).count().collect()}
    n = sum(counts.values())
    digits = max(1, math.ceil(math.log(max(n, 2) / ROWS_PER_RANK_BUCKET, 16))) if n > ROWS_PER_RANK_BUCKET else 1
    d = d.withColumn("__p", F.substring("__h", 1, digits))
    sizes = d.groupBy(strata, "__p").count().collect()
    offsets, running = [], {}
    for r in sorted(sizes, key=lambda r: (r[strata] is None, r[strata], r["__p"])):
        s = r[strata]
        offsets.append((s, r["__p"], running.get(s, 0)))
        running[s] = running.get(s, 0) + r["count"]
    spark = df.sparkSession
    off = spark.createDataFrame(offsets, f"{strata} int, __p string, __offset long")
    w = Window.partitionBy(strata, "__p").orderBy("__h", key)
    ranked = (
        d.join(F.broadcast(off), [strata, "__p"])
        .withColumn("rank", F.col("__offset") + F.row_number().over(w))
        .select(key, strata, "rank")
    )
    return ranked, counts


def test_quotas(counts: dict, test_size=Fraction(1, 5)) -> dict:
    """Test rows per stratum: floor shares of ceil(test_size·N), leftovers by largest remainder."""
    n = sum(counts.values())
    frac = Fraction(str(test_size)) if not isinstance(test_size, Fraction) else test_size
    total = math.ceil(frac * n)
    quotas, rema = {}, []
    for s, ns in counts.items():
        quotas[s] = (total * ns) // n
        rema.append(((total * ns) % n, s))
    left = total - sum(quotas.values())
    rema.sort(key=lambda x: (-x[0], x[1] is None, x[1]))
    for _, s in rema[:left]:
        quotas[s] += 1
    return quotas


def stratified_split(df: DataFrame, strata: str = EVENT, key: str = "user_id", test_size=Fraction(1, 5),
                     seed: int = 42) -> DataFrame:
    """Exact stratified hold-out: the smallest hashes of each stratum form the test set."""
    ranked, counts = stratum_ranks(df, strata, key, seed)
    quotas = test_quotas(counts, test_size)
    quota = F.lit(None).cast("long")
    for s, q in quotas.items():
        quota = F.when(F.col(strata) == F.lit(s), F.lit(q)).otherwise(quota)
    return ranked.select(
        key, strata, F.when(F.col("rank") <= quota, "test").otherwise("train").alias("split"))


def stratified_folds(df: DataFrame, k: int = 3, strata: str = EVENT, key: str = "user_id",
                     seed: int = 42) -> DataFrame:
    """Fold ``(rank - 1) mod k`` inside each stratum, ranked by the seeded hash."""
    ranked, _ = stratum_ranks(df, strata, key, seed)
    return ranked.select(key, strata, ((F.col("rank") - 1) % k).cast("int").alias("fold"))
