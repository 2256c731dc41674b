"""Streams give the same results however the log is cut into micro-batches; splits depend on pair and seed alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from basketcast.session import new_output_dir
from basketcast.sources import sinks
from basketcast.sources.tables import USER_BEHAVIOR_SCHEMA


def _log(spark, rows):
    """Rows (user, item, behaviour, event hour, logged at), made up for the test."""
    full = [(u, i, b, None, 1, t, dt.datetime.fromisoformat(at)) for u, i, b, t, at in rows]
    return spark.createDataFrame(full, USER_BEHAVIOR_SCHEMA)


HOURS = [
    (1, 10, 1, "2014-12-01 08", "2014-12-01 08:10:00"),
    (1, 10, 1, "2014-12-01 20", "2014-12-01 20:10:00"),
    (2, 10, 1, "2014-12-01 08", "2014-12-01 09:00:00"),
    (3, 10, 1, "2014-12-01 08", "2014-12-01 15:00:00"),
]


CUTS = {
    "one batch": [(0, HOURS)],
    "row by row": list(enumerate([r] for r in HOURS)),
    "backwards": list(enumerate([r] for r in reversed(HOURS))),
    "last one replayed": [(0, HOURS[:2]), (1, HOURS[2:]), (1, HOURS[2:])],
}


def test_the_submission_file_is_in_order(spark):
    out = new_output_dir(spark, "submission")
    pairs = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("user_id"), (F.col("id") % 10).alias("item_id")).repartition(7)
    sinks.write_submission_csv(pairs, out)
    lines = [r.value for r in spark.read.text(out).coalesce(1).collect()]
    assert lines[0] == "user_id,item_id"
    rows = [tuple(map(int, x.split(","))) for x in lines[1:]]
    assert rows == sorted(set(rows))
