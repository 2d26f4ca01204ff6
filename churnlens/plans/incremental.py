"""Incremental refresh of the feature mart as order items and clicks arrive.

Each refresh takes the source rows that arrived after the last committed run
(by ``loaded_at``, or a micro-batch of a stream) and recomputes only the buyers
whose features those rows can change.  A buyer's features look at the first 30
days after the first valid purchase, and that purchase can only move to an
earlier time.  So later rows are never stored: they do no more than move a
buyer's last purchase.  The rows that still count lie in folders by a hash of
the user, and a refresh reads and rewrites only the folders it touches; each
commit says which version of a folder holds.

The as-of time only moves forward, and labels and eligibility are rebuilt for
every buyer from the small per-buyer state, so censored tenures grow as new
data arrives.  The mart version is committed last (see ``VersionedState``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import ntz_literal, plus_days
from churnlens.operators import lifecycle, mart
from churnlens.session import ensure_checkpoint_dir
from churnlens.sources.schemas import MART, MART_COLUMNS, ORDER_ITEMS, SITE_EVENTS
from churnlens.streaming.state import VersionedState

BUYERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_purchase_time", T.TimestampNTZType()),
    T.StructField("last_purchase_time", T.TimestampNTZType()),
    T.StructField("cart_add_velocity_mean", T.DoubleType()),
    T.StructField("context_switch_density_mean", T.DoubleType()),
    T.StructField("session_interval_volatility_30d", T.DoubleType()),
    T.StructField("midnight_purchase_ratio", T.DoubleType()),
    T.StructField("cancel_return_rate_30d", T.DoubleType()),
    T.StructField("first_day_burnout_ratio", T.DoubleType()),
])

#: What features are computed from; other columns of the feeds are not stored.
ITEMS = T.StructType([f for f in ORDER_ITEMS.fields if f.name in ("id", "user_id", "status", "created_at", "sale_price")])
EVENTS = T.StructType([f for f in SITE_EVENTS.fields
                       if f.name in ("event_id", "user_id", "session_id", "sequence_number", "event_type", "created_at")])

#: Folders that the stored rows of a new state are dealt over.  More suit a larger shop, and smaller batches.
BUCKETS = 64
_TIMES = ("first_purchase_time", "last_purchase_time")


def _still_counting(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Rows of known users up to the end of the buyer's window, and all rows of users yet to buy."""
    first = times.select("user_id", "first_purchase_time")
    until = plus_days("first_purchase_time", lifecycle.OBSERVATION_DAYS)
    return (rows.where(F.col("user_id").isNotNull()).join(first, "user_id", "left")
            .where(F.col("first_purchase_time").isNull() | (F.col("created_at") <= until)).select(*rows.columns))


def _bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(count)).cast("int")


class _History:
    """Stored source rows, in one folder for each version and bucket of users."""

    def __init__(self, state: VersionedState, name: str, schema: T.StructType):
        self.state, self.name, self.schema = state, name, schema

    def read(self, holds: dict[int, int]) -> DataFrame:
        """Rows of the buckets in ``holds``, each from the version given there."""
        if not holds:
            return self.state.spark.createDataFrame([], self.schema)
        versions = sorted(set(holds.values()))
        wanted = F.lit(False)
        for version in versions:
            wanted |= (F.col("v") == version) & F.col("bucket").isin([b for b, v in holds.items() if v == version])
        schema = T.StructType([*self.schema.fields, T.StructField("v", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
        return (self.state.spark.read.schema(schema).option("basePath", f"{self.state.root}/{self.name}")
                .parquet(*[self.state.path(self.name, v) for v in versions]).where(wanted).select(*self.schema.names))

    def write(self, version: int, rows: DataFrame, count: int) -> None:
        # Rebalanced, not repartitioned, so that a bucket with a very busy user is written by several tasks.
        (rows.withColumn("bucket", _bucket(count)).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(self.state.path(self.name, version)))


def buyer_features(items: DataFrame, events: DataFrame) -> DataFrame:
    """Every label-independent feature per buyer."""
    fr = mart.feature_frames(items, events, as_of=F.lit(None).cast("timestamp_ntz"), eligible_only=False, materialize=True)
    return (fr.lifecycle.join(fr.user_features, "user_id", "left").join(fr.purchase_features, "user_id", "left")
            .select(*[c for c in BUYERS.names if c not in _TIMES]))


def mart_from_state(shoppers: DataFrame, buyers: DataFrame, as_of) -> DataFrame:
    """Labels, eligibility and defaults on top of the per-buyer state."""
    as_of_col = ntz_literal(as_of) if as_of is not None else F.lit(None).cast("timestamp_ntz")
    eligible = lifecycle.eligible_cohort(buyers, as_of_col)
    labels = lifecycle.survival_labels(eligible, as_of_col)
    uf = buyers.select("user_id", "cart_add_velocity_mean", "context_switch_density_mean",
                       "session_interval_volatility_30d")
    pf = buyers.select("user_id", "midnight_purchase_ratio", "cancel_return_rate_30d", "first_day_burnout_ratio")
    return mart.assemble_mart(shoppers, labels, uf, pf).select(*MART_COLUMNS)


def apply_new_rows(spark: SparkSession, state_dir: str, shoppers: DataFrame, new_items: DataFrame,
                   new_events: DataFrame, version: int, meta: dict, buckets: int = BUCKETS) -> DataFrame:
    """Merge one batch of new source rows as state version ``version``.

    ``buckets`` counts for a new state only; an existing one keeps its own.
    """
    st = VersionedState(spark, state_dir)
    prev = max((c for c in st.commits() if c.version < version), key=lambda c: c.version, default=None)
    before = prev.meta if prev else {"as_of": None, "buckets": buckets, "holds": {}}
    buckets = before["buckets"]
    holds = {int(b): v for b, v in before["holds"].items()}
    known = st.read("buyers", prev.version, BUYERS) if prev else spark.createDataFrame([], BUYERS)

    ensure_checkpoint_dir(spark)
    new_items = new_items.select(*ITEMS.names).distinct().checkpoint()
    old_as_of = datetime.fromisoformat(before["as_of"]) if before["as_of"] else None
    new_max = new_items.agg(F.max("created_at")).first()[0]
    as_of = max([t for t in (old_as_of, new_max) if t is not None], default=None)
    times = (known.select("user_id", *_TIMES).unionByName(lifecycle.purchase_lifecycle(new_items))
             .where("user_id IS NOT NULL").groupBy("user_id")
             .agg(F.min(_TIMES[0]).alias(_TIMES[0]), F.max(_TIMES[1]).alias(_TIMES[1])).checkpoint())

    # Repeats go when the rows are stored, together with those of earlier runs.
    arrived = {"items": _still_counting(new_items, times), "events": _still_counting(new_events.select(*EVENTS.names), times).checkpoint()}
    touched = arrived["items"].select("user_id").union(arrived["events"].select("user_id")).distinct().checkpoint()
    # At most one number for each bucket.
    open_ = {r[0] for r in touched.select(_bucket(buckets)).distinct().collect()}
    current = {}
    for name, schema in (("items", ITEMS), ("events", EVENTS)):
        history = _History(st, name, schema)
        stored = _still_counting(history.read({b: v for b, v in holds.items() if b in open_}), times)
        history.write(version, stored.unionByName(arrived[name]).distinct(), buckets)
        current[name] = history.read(dict.fromkeys(open_, version)).join(touched, "user_id", "left_semi")
    kept = known.drop(*_TIMES).join(touched, "user_id", "left_anti")
    features = kept.unionByName(buyer_features(current["items"], current["events"]))
    st.write("buyers", version, times.join(features, "user_id", "left").select(*BUYERS.names))
    st.write("mart", version, mart_from_state(shoppers, st.read("buyers", version, BUYERS), as_of))
    holds |= dict.fromkeys(open_, version)
    st.commit(version, dict(meta, as_of=None if as_of is None else as_of.isoformat(), buckets=buckets, holds=holds))
    return st.read("mart", version, MART)


def refresh_mart(spark: SparkSession, state_dir: str, shoppers: DataFrame, items: DataFrame,
                 events: DataFrame, cutoff: datetime) -> DataFrame:
    """One refresh run: rows with ``loaded_at`` in (last committed cutoff, ``cutoff``].

    A run whose cutoff is not past the committed one changes nothing and
    returns the committed mart, so repeating a run is harmless.
    """
    st = VersionedState(spark, state_dir)
    prev = st.latest()
    last = datetime.fromisoformat(prev.meta["cutoff"]) if prev else None
    if prev is not None and last is not None and cutoff <= last:
        return st.read("mart", prev.version, MART)
    window = F.col("loaded_at") <= ntz_literal(cutoff)
    if last is not None:
        window = window & (F.col("loaded_at") > ntz_literal(last))
    version = (prev.version + 1) if prev else 1
    return apply_new_rows(spark, state_dir, shoppers, items.filter(window), events.filter(window), version,
                          {"cutoff": cutoff.isoformat()})


def current_mart(spark: SparkSession, state_dir: str) -> DataFrame:
    """The mart of the latest committed run."""
    st = VersionedState(spark, state_dir)
    prev = st.latest()
    if prev is None:
        return spark.createDataFrame([], MART)
    return st.read("mart", prev.version, MART)


def mart_at(spark: SparkSession, state_dir: str, cutoff: datetime) -> DataFrame:
    """The mart as the last refresh up to ``cutoff`` left it.

    Every committed version stays readable: a refresh writes new folders and removes none.
    Whoever runs the refresh may delete ``mart`` and ``buyers`` folders of versions that no
    report compares with, and ``items`` and ``events`` folders that the last commit no longer names.
    """
    st = VersionedState(spark, state_dir)
    known = [c.version for c in st.commits() if datetime.fromisoformat(c.meta["cutoff"]) <= cutoff]
    return st.read("mart", known[-1], MART) if known else spark.createDataFrame([], MART)
