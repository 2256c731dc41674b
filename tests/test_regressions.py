"""Regression tests for modelling and sampling pitfalls the library avoids."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketcast.jobs import common, logs
from basketcast.jobs.common import VALID_EVENTS_CTE
from basketcast.operators import examples as ex
from helpers import data_folder, duck


def test_daily_totals_equal_catalog_events(spark):
    folder = data_folder("sf0.01")
    daily = logs.daily_counts(spark, folder)
    total = daily.agg(F.sum(F.col("type_1") + F.col("type_2") + F.col("type_3") + F.col("type_4"))).first()[0]
    events = duck(folder).sql(f"WITH {VALID_EVENTS_CTE} SELECT count(*) FROM cat").fetchall()[0][0]
    assert total == events


def test_scoring_window_length_is_its_own_parameter(spark):
    daily = common.daily(spark, data_folder("sf0.01"))
    three = ex.scoring_features(daily, "2014-12-19", 3).count()
    four = ex.scoring_features(daily, "2014-12-19", 4).count()
    assert four >= three
