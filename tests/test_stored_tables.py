"""Replacing a stored table, and compacting a store of many batches.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from basketcast.operators import events as ev


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _events(spark, batches):
    start = dt.datetime(2014, 12, 1)
    rows = [
        (start.date() + dt.timedelta(days=b // 10), u, u % 3, 1 + (u + b) % 4, start + dt.timedelta(hours=b, minutes=u))
        for b in batches for u in range(5)
    ]
    return spark.createDataFrame(rows, "time_day date, user_id bigint, item_id bigint, behavior_type int, logged_at timestamp_ntz")


def _merge(store, spark, b):
    hour = dt.datetime(2014, 12, 1) + dt.timedelta(hours=b)
    store.merge(_events(spark, [b]), f"b{b:03d}", hour, hour + dt.timedelta(hours=1))


def test_changed_counts(spark):
    names = "time_day date, user_id bigint, item_id bigint, type_1 bigint, type_2 bigint, type_3 bigint, type_4 bigint"
    day = dt.date(2014, 12, 1)
    old = spark.createDataFrame([(day, 1, 1, 1, 0, 0, 0), (day, 1, 2, 1, 0, 0, 0), (day, 1, 4, 0, 0, 0, 2)], names)
    new = spark.createDataFrame([(day, 1, 1, 1, 0, 0, 0), (day, 1, 2, 2, 0, 0, 0), (day, 1, 3, 0, 1, 0, 0)], names)
    assert _rows(ev.changed_counts(old, new)) == [
        (day, 1, 2, "changed", 1, 0, 0, 0, 2, 0, 0, 0),
        (day, 1, 3, "added", 0, 0, 0, 0, 0, 1, 0, 0),
        (day, 1, 4, "changed", 0, 0, 0, 2, 0, 0, 0, 0),
    ]
