"""Streaming and incremental jobs on small feeds built here, against batch results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from churnlens.operators import mart
from churnlens.plans.incremental import current_mart, refresh_mart
from churnlens.sources.ingest import event_ingest
from churnlens.sources.schemas import ORDER_ITEMS, SITE_EVENTS
from churnlens.streaming.dedup import start_event_dedup
from churnlens.streaming.help_prompts import current_prompts, start_help_prompts
from churnlens.streaming.mart_stream import start_mart_stream, streamed_mart
from churnlens.streaming.sessions import current_sessions, session_table, signed_in_clicks, start_session_metrics
from churnlens.streaming.state import VersionedState

T0 = datetime(2024, 1, 1)


def item(i, user, day, status, price, loaded_day):
    created = T0 + timedelta(days=day, hours=i % 5)
    return (i, 100 + i, user, 7, status, created, None, None, None, price, T0 + timedelta(days=loaded_day))


def click(i, user, session, seq, kind, day, loaded_day, seconds=0):
    created = T0 + timedelta(days=day, seconds=seconds)
    return (i, user, session, seq, kind, created, "/", "Chrome", "Search", "10.0.0.1", T0 + timedelta(days=loaded_day))


# The feeds below are made up for the test.
ITEMS = [
    item(1, 1, 0, "Complete", 40.0, 0), item(2, 1, 1, "Returned", 10.0, 1), item(3, 1, 60, "Complete", 20.0, 60),
    item(4, 2, 5, "Complete", 25.0, 5), item(5, 2, 150, "Shipped", 30.0, 150),
    item(6, 3, 10, "Cancelled", 99.0, 10), item(7, 3, 12, "Complete", 15.0, 190),   # arrives very late
    item(8, 4, 200, "Complete", 5.0, 200), item(9, 5, 300, None, 1.0, 300),
]
ITEMS.append(ITEMS[3])                  # an exact repeat (a re-run load)
CLICKS = [
    click(1, 1, "s1", 1, "product", 0, 0, 0), click(2, 1, "s1", 2, "cart", 0, 0, 30),
    click(3, 1, "s2", 1, "product", 3, 3), click(4, 1, "s2", 2, "cart", 3, 3, 12),
    click(5, 2, "s3", 1, "product", 5, 5), click(6, 2, "s3", 3, "cart", 5, 170, 50),   # late middle click
    click(7, 2, "s3", 2, "product", 5, 5, 20), click(8, None, "s4", 1, "home", 5, 5),
    click(9, 3, "s5", 1, "product", 11, 11),
]
CLICKS.append(CLICKS[5])                # an exact repeat of the late click (redelivery)


@pytest.fixture(scope="module")
def feeds(spark):
    items = spark.createDataFrame(ITEMS, ORDER_ITEMS)
    events = spark.createDataFrame(CLICKS, SITE_EVENTS)
    shoppers = spark.createDataFrame([(u, 20 + u, "F", "Search") for u in range(1, 6)],
                                     "id bigint, age int, gender string, traffic_source string")
    return shoppers, items, events


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def write_arrivals(df, folder, cut_days, prefix="arrival"):
    bounds = [None] + [T0 + timedelta(days=d) for d in cut_days] + [None]
    for k in range(len(bounds) - 1):
        cond = F.lit(True)
        if bounds[k] is not None:
            cond &= F.col("loaded_at") > F.lit(bounds[k].isoformat(sep=" ")).cast("timestamp_ntz")
        if bounds[k + 1] is not None:
            cond &= F.col("loaded_at") <= F.lit(bounds[k + 1].isoformat(sep=" ")).cast("timestamp_ntz")
        df.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{prefix}-{k:03d}")


def test_incremental_refresh_equals_full_recompute(spark, feeds, tmp_path):
    shoppers, items, events = feeds
    state = str(tmp_path / "state")
    for day in (20, 160, 230):
        refresh_mart(spark, state, shoppers, items, events, T0 + timedelta(days=day))
        cut = F.col("loaded_at") <= F.lit((T0 + timedelta(days=day)).isoformat(sep=" ")).cast("timestamp_ntz")
        expected = mart.feature_mart(shoppers, items.filter(cut), events.filter(cut))
        assert rows(current_mart(spark, state)) == rows(expected)
    # an interrupted run leaves uncommitted slices behind; the rerun ignores and replaces them
    st = VersionedState(spark, state)
    st.write("items", st.latest().version + 1, items)
    refresh_mart(spark, state, shoppers, items, events, T0 + timedelta(days=400))
    assert rows(current_mart(spark, state)) == rows(mart.feature_mart(shoppers, items, events))
    # repeating a run changes nothing
    refresh_mart(spark, state, shoppers, items, events, T0 + timedelta(days=400))
    assert len(st.commits()) == 4


def test_a_refresh_stores_only_what_features_need(spark, feeds, tmp_path):
    shoppers, items, events = feeds
    refresh_mart(spark, str(tmp_path), shoppers, items, events, T0 + timedelta(days=400))
    stored = spark.read.parquet(f"{tmp_path}/events/v=00000001")
    assert set(stored.columns) == {"event_id", "user_id", "session_id", "sequence_number", "event_type", "created_at", "bucket"}
    assert stored.count() == stored.select("event_id").distinct().count() > 0


def test_click_ingest_caches_nothing(spark, feeds, tmp_path, monkeypatch):
    def cached(self, *_):
        raise AssertionError("the feed is cached")

    events = feeds[2].withColumn("created_at", F.when(F.col("event_id") != 6, F.col("created_at")))
    monkeypatch.setattr(type(events), "persist", cached)
    clean = event_ingest(events, f"{tmp_path}/clean", f"{tmp_path}/quarantine")
    assert rows(clean) == rows(events.where("event_id <> 6"))
    assert [r["event_id"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [6]


def test_a_small_batch_rewrites_only_what_it_touches(spark, feeds, tmp_path):
    shoppers, items, events = feeds
    state = VersionedState(spark, str(tmp_path / "state"))

    def refresh(day):
        refresh_mart(spark, state.root, shoppers, items, events, T0 + timedelta(days=day))
        return state.latest()

    items = items.unionByName(spark.createDataFrame([item(50, 1, 240, "Complete", 9.0, 240), item(51, 2, 4, "Complete", 8.0, 250)], ORDER_ITEMS))
    events = events.unionByName(spark.createDataFrame([click(50, 1, "s9", 1, "home", 240, 240)], SITE_EVENTS))
    first = refresh(230)
    # What comes after a buyer's window moves the last purchase, and is not stored.
    second = refresh(245)
    assert second.meta["holds"] == first.meta["holds"]
    assert spark.read.parquet(state.path("buyers", 2)).where("user_id = 1").first()["last_purchase_time"] == T0 + timedelta(days=240)
    assert rows(current_mart(spark, state.root)) == rows(mart.feature_mart(
        shoppers, items.where("id <> 51 AND id <> 9"), events))
    # A late first purchase opens its buyer's folder alone.
    third = refresh(260)
    assert [v for v in third.meta["holds"].values() if v == 3] == [3]
    assert {r["user_id"] for r in spark.read.parquet(state.path("items", 3)).collect()} <= {1, 2, 3, 4, 5}
    refresh(400)
    assert rows(current_mart(spark, state.root)) == rows(mart.feature_mart(shoppers, items, events))


def test_event_dedup_stream_with_restart(spark, feeds, tmp_path):
    _, _, events = feeds
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "clean"), str(tmp_path / "ck")
    write_arrivals(events.filter(F.col("loaded_at") <= F.lit("2024-03-01").cast("timestamp_ntz")), land, [2])
    start_event_dedup(spark, land + "/*/*.parquet", out, ck, max_files_per_trigger=1).awaitTermination()
    write_arrivals(events.filter(F.col("loaded_at") > F.lit("2024-03-01").cast("timestamp_ntz")), land, [200], "later")
    start_event_dedup(spark, land + "/*/*.parquet", out, ck, max_files_per_trigger=1).awaitTermination()
    got = spark.read.schema(SITE_EVENTS).parquet(out)
    assert rows(got) == rows(events.distinct())


def test_session_metrics_stream_equals_batch(spark, feeds, tmp_path):
    _, _, events = feeds
    land = str(tmp_path / "land")
    write_arrivals(events, land, [4, 100, 200])
    start_session_metrics(spark, land + "/*/*.parquet", str(tmp_path / "state"), str(tmp_path / "ck"),
                          max_files_per_trigger=1).awaitTermination()
    got = current_sessions(spark, str(tmp_path / "state"))
    assert rows(got) == rows(session_table(signed_in_clicks(events)))
    s3 = [r for r in got.collect() if r["session_id"] == "s3"][0]
    assert s3["clicks"] == 3 and s3["cart_add_velocity"] == pytest.approx(30.0)


def test_mart_stream_equals_batch(spark, feeds, tmp_path):
    shoppers, items, events = feeds
    write_arrivals(items, str(tmp_path / "items"), [20, 160])
    write_arrivals(events, str(tmp_path / "events"), [20, 160])
    q = start_mart_stream(spark, shoppers, str(tmp_path / "items/*/*.parquet"), str(tmp_path / "events/*/*.parquet"),
                          str(tmp_path / "state"), str(tmp_path / "ck"), max_files_per_trigger=1)
    q.awaitTermination()
    assert rows(streamed_mart(spark, str(tmp_path / "state"))) == rows(mart.feature_mart(shoppers, items, events))


def test_late_clicks_move_prompts_and_restarts_keep_them(spark, tmp_path):
    # Made-up sessions.  In "a" a late click makes the prompt earlier, in "b" it takes it back.
    early = [click(1, 1, "a", 1, "product", 0, 0, 0), click(2, 1, "a", 4, "cart", 0, 0, 40), click(3, 1, "a", 5, "home", 0, 0, 41),
             click(4, 1, "a", 6, "product", 0, 0, 42), click(5, 1, "a", 7, "cart", 0, 0, 44),
             click(6, 2, "b", 1, "product", 0, 0, 0), click(7, 2, "b", 3, "cart", 0, 0, 5), click(8, 2, "b", 4, "home", 0, 0, 6),
             click(9, 3, "c", 1, "home", 0, 0, 0), click(10, 3, "c", 2, "home", 0, 0, 1), click(11, 3, "c", 3, "home", 0, 0, 2)]
    late = [click(20, 1, "a", 2, "cart", 0, 9, 3), click(21, 1, "a", 3, "product", 0, 9, 4), click(22, 2, "b", 2, "home", 0, 9, 2), early[1]]

    def run(part, clicks):
        spark.createDataFrame(clicks, SITE_EVENTS).write.parquet(f"{tmp_path}/in/{part}")
        start_help_prompts(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/looks", f"{tmp_path}/checkpoint").awaitTermination()
        return {r["session_id"]: (r["event_id"], r["context_switch_density"], r["cart_add_velocity"])
                for r in current_prompts(spark, f"{tmp_path}/looks").collect()}

    assert run(1, early) == {"a": (4, 4 / (42 / 60 + 1), 40.0), "b": (8, 3 / (6 / 60 + 1), 5.0)}
    assert run(2, late) == {"a": (21, 3 / (4 / 60 + 1), 3.0)}
