"""The list of open carts is the same for any order of the log, any cut into batches and any replay.

All events here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from basketcast.session import new_output_dir
from basketcast.sources.tables import USER_BEHAVIOR_SCHEMA
from basketcast.streaming.open_carts import OpenCarts

START = dt.datetime(2014, 12, 1)


def _events():
    rng = random.Random(7)
    return [(rng.randrange(6), rng.randrange(5), rng.randrange(1, 5), START + dt.timedelta(hours=rng.randrange(30))) for _ in range(150)]


def _plain(events):
    latest = {}
    for user, item, kind, hour in events:
        if kind in (3, 4):
            hours = latest.setdefault((user, item), [None, None])
            hours[kind - 3] = max(hours[kind - 3] or hour, hour)
    return sorted((*pair, cart, bought) for pair, (cart, bought) in latest.items() if cart and (bought is None or bought < cart))


def _rows(carts):
    return sorted(tuple(r) for r in carts.read().collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_gives_the_same_carts(spark, seed):
    events = _events()
    random.Random(seed).shuffle(events)
    carts = OpenCarts(spark, new_output_dir(spark, "carts"))
    for n, at in enumerate(range(0, len(events), 40)):
        batch = spark.createDataFrame(events[at : at + 40], "user_id bigint, item_id bigint, behavior_type int, event_hour timestamp_ntz")
        carts.merge(batch)
        carts.merge(batch)
        # The list is current after each batch.
        assert _rows(carts) == _plain(events[: at + 40])
        if n == 1:
            carts.compact()
            assert _rows(carts) == _plain(events[: at + 40])


def test_a_stopped_stream_goes_on_where_it_was(spark):
    events, landing, out = _events(), new_output_dir(spark, "cart_log"), new_output_dir(spark, "cart_stream")
    items = spark.range(4).select(F.col("id").alias("item_id"))
    known = [e for e in events if e[1] < 4]
    carts = OpenCarts(spark, f"{out}/table", compact_every=2)
    for at in range(0, len(events), 50):
        rows = [(user, item, kind, None, 1, f" {hour:%Y-%m-%d %H}", hour) for user, item, kind, hour in events[at : at + 50]]
        spark.createDataFrame(rows, USER_BEHAVIOR_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(USER_BEHAVIOR_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        query = carts.start(stream, items, f"{out}/_checkpoint", {"availableNow": True})
        query.awaitTermination()
    assert _rows(carts) == _plain(known)
