"""A hand-made log covering duplicates, day boundaries, join multiplicity and leakage."""

from __future__ import annotations

import datetime as dt

import pytest

from basketcast.operators import events as ev
from basketcast.operators import examples as ex

# Made-up events, one purpose each.
ROWS = [
    (1, 10, 1, "2014-12-14 09"),  # first day of the window
    (1, 10, 1, "2014-12-14 09"),  # exact duplicate
    (1, 10, 1, "2014-12-14 10"),  # same day, another hour
    (1, 10, 3, "2014-12-16 23"),  # last hour of the window
    (1, 10, 4, "2014-12-17 00"),  # first hour of the label day
    (1, 10, 4, "2014-12-17 08"),  # second purchase
    (2, 10, 2, "2014-12-15 12"),  # negative pair
    (2, 10, 1, "2014-12-17 12"),  # active on the label day without buying
    (2, 20, 4, "2014-12-16 07"),  # purchase inside the window
    (3, 20, 4, "2014-12-17 15"),  # buyer with no history
    (3, 99, 1, "2014-12-15 11"),  # item outside the catalog
    (4, 20, 1, "2014-12-13 23"),  # just before the window
]
CATALOG = [(10,), (10,), (20,), (30,)]


@pytest.fixture(scope="module")
def tables(spark):
    behavior = spark.createDataFrame(
        [(u, i, b, None, 1, t, dt.datetime(2014, 12, 20)) for u, i, b, t in ROWS],
        "user_id bigint, item_id bigint, behavior_type int, user_geohash string, item_category bigint, "
        "time string, logged_at timestamp_ntz",
    )
    items = spark.createDataFrame([(i, None, 1) for (i,) in CATALOG], "item_id bigint, item_geohash string, item_category bigint")
    return behavior, items


def test_training_rows(tables):
    behavior, items = tables
    daily = ev.daily_counts(ev.catalog_events(behavior, items))
    got = {(r.user_id, r.item_id): r for r in ex.training_features(daily, ["2014-12-17"], 3).collect()}
    assert set(got) == {(1, 10), (2, 10), (2, 20)}
    a = got[(1, 10)]
    assert (a.type_1, a.type_2, a.type_3, a.type_4, a.next_day_purchases, a.label) == (3, 0, 1, 0, 2, 1.0)
    assert (a.t1, a.t2, a.t3, a.t4, a.t5) == (3.0, 0.0, 2.0, 0.0, 6.0)
    assert [round(x, 6) for x in (a.t6, a.t7, a.t8, a.t9)] == [0.8, 0.2, 0.4, 0.2]
    b = got[(2, 10)]
    assert (b.type_2, b.next_day_purchases, b.label, b.t5) == (1, 0, 0.0, 2.0)
    assert [b.t6, b.t7, b.t8, b.t9] == [0.5, 1.0, 0.5, 0.5]
    c = got[(2, 20)]
    assert (c.type_4, c.label, c.t5) == (1, 0.0, -1.0)


def test_label_day_events_never_change_features(tables, spark):
    behavior, items = tables
    extra = spark.createDataFrame(
        [(2, 10, 4, None, 1, "2014-12-17 20", dt.datetime(2014, 12, 20))], behavior.schema
    )
    base = ex.training_features(ev.daily_counts(ev.catalog_events(behavior, items)), ["2014-12-17"], 3)
    more = ex.training_features(ev.daily_counts(ev.catalog_events(behavior.unionByName(extra), items)), ["2014-12-17"], 3)
    feats = ["user_id", "item_id", "t1", "t2", "t3", "t4", "t5", "t6", "t7", "t8", "t9"]
    assert sorted(base.select(feats).collect()) == sorted(more.select(feats).collect())
    assert {r.user_id: r.label for r in more.where("item_id = 10").collect()}[2] == 1.0


def test_dedupe_and_catalog_join(tables):
    behavior, items = tables
    assert ev.dedupe_events(behavior).count() == 11
    assert ev.raw_catalog_rows(behavior, items).count() == 11
    assert ev.daily_counts(ev.catalog_events(behavior, items)).count() == 8


def test_day_grain_rows_join_labels_per_label_day(tables):
    behavior, items = tables
    daily = ev.daily_counts(ev.catalog_events(ev.dedupe_events(behavior), items))
    rows = ex.daily_training_rows(daily, ["2014-12-16", "2014-12-17"], 3).collect()
    assert len(rows) == 7
    assert sum(r.label for r in rows) == 2


def test_event_flags_multiply_by_purchases(tables):
    behavior, items = tables
    flags = ex.event_flags(ev.raw_catalog_rows(behavior, items), "2014-12-14", "2014-12-16", "2014-12-17").collect()
    assert sum(1 for r in flags if r.flag == 1) == 8
    assert sum(1 for r in flags if r.flag == 0) == 2
