"""The model jobs run end to end on small tables, with fewer and smaller trees than in production."""

from __future__ import annotations

import dataclasses
import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from basketcast.jobs import common, forecasts
from basketcast.operators import examples as ex
from basketcast.operators.cutoff import best_cutoff
from basketcast.session import checkpoint_root
from helpers import data_folder

PAIR = ["user_id", "item_id"]


def _newest(spark, name):
    """The output folder that the job's last run wrote."""
    root = checkpoint_root(spark).replace("file:", "")
    return max(glob.glob(f"{root}/basketcast/{name}-*"), key=os.path.getmtime)


def _counted(monkeypatch, module, name):
    """A list that grows with every call of a library function."""
    calls, function = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args, **named: calls.append(name) or function(*args, **named))
    return calls


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job, window", [(forecasts.forecast_short_window, 3), (forecasts.forecast_long_window, 4)])
def test_window_forecasts_score_every_recent_pair(spark, job, window):
    folder = data_folder("sf0.01")
    scores = job(spark, folder)
    assert scores.columns == [*PAIR, "probability", "prediction"]
    recent = ex.scoring_features(common.daily(spark, folder), "2014-12-19", window)
    assert _rows(scores.select(PAIR)) == _rows(recent.select(PAIR))
    assert scores.where("prediction != CAST(probability > 0.5 AS DOUBLE) OR probability NOT BETWEEN 0 AND 1").count() == 0
    out = _newest(spark, job.__name__)
    written = spark.read.schema("user_id bigint, item_id bigint").csv(f"{out}/predicted_pairs")
    assert _rows(written) == _rows(scores.where("prediction = 1").select(PAIR))
    report = spark.read.parquet(f"{out}/holdout_metrics").first()
    assert report.weighted_recall == pytest.approx((report.tp + report.tn) / report.holdout_rows)


def test_cross_validation_covers_every_example_once(spark):
    folder = data_folder("sf0.01")
    rows = forecasts.cross_validate_window_model(spark, folder).collect()
    examples = ex.training_features(common.daily(spark, folder), ["2014-12-17"], 3)
    assert [r.fold for r in rows] == [0, 1, 2, 3, 4]
    assert sum(r.rows for r in rows) == examples.count() and sum(r.positives for r in rows) == examples.where("label > 0").count()


def test_daily_cross_validation(spark):
    folds = forecasts.forecast_daily_cv(spark, data_folder("sf0.01"))
    assert [(r.table_name, r.fold) for r in folds.collect()] == [(t, k) for t in ("test", "train") for k in range(5)]
    means = {r.table_name: r.mean_f1 for r in spark.read.parquet(f"{_newest(spark, 'forecast_daily_cv')}/mean_fold_scores").collect()}
    for r in folds.groupBy("table_name").agg(F.avg("f1").alias("f1")).collect():
        assert means[r.table_name] == pytest.approx(r.f1)


def test_compared_runs_share_their_holdout(spark, monkeypatch):
    built = _counted(monkeypatch, ex, "training_features")
    rows = {(r.preset, r.ratio): r for r in forecasts.compare_runs(spark, data_folder("sf0.01")).collect()}
    assert len(built) == 2  # once for each window
    assert set(rows) == {("short_window", 20), ("short_window", 30), ("long_window", 10), ("long_window", 20)}
    for preset, a, b in (("short_window", 20, 30), ("long_window", 10, 20)):
        assert rows[preset, a].holdout_rows == rows[preset, b].holdout_rows > rows[preset, a].holdout_positives


def test_backtest_counts_each_day(spark):
    folder = data_folder("sf0.01")
    rows = forecasts.walk_forward_backtest(spark, folder).orderBy("target_day").collect()
    assert [r.target_day.day for r in rows] == list(range(10, 19))
    assert len(glob.glob(f"{_newest(spark, 'walk_forward_backtest')}/examples/label_day=*")) == 28
    daily = common.daily(spark, folder).where("type_4 > 0").groupBy("time_day").count()
    actual = {r.time_day: r["count"] for r in daily.collect()}
    for r in rows:
        assert r.actual == actual.get(r.target_day, 0) and r.hits <= min(r.predicted, r.actual) and r.predicted <= r.scored
        assert r.f1 == pytest.approx(2 * r.hits / (r.predicted + r.actual) if r.hits else 0.0)


def _f1_by_hand(rows, actual):
    f1 = lambda cut: 2 * sum(y > 0 for p, y in rows if p >= cut) / (sum(p >= cut for p, _ in rows) + actual)
    return max((f1(p), p) for p, _ in rows)


@pytest.mark.parametrize("seed", range(3))
def test_best_cutoff_equals_a_full_search(spark, seed):
    # Made-up scores with ties, some a hair apart.
    rng = random.Random(seed)
    rows = [(rng.choice([round(rng.random(), 2), 0.5 + rng.random() * 1e-9]), float(rng.random() < 0.3)) for _ in range(200)]
    best = best_cutoff(spark.createDataFrame(rows, "probability double, label double"), 80)
    assert (best.f1, best.cutoff) == (pytest.approx(_f1_by_hand(rows, 80)[0]), _f1_by_hand(rows, 80)[1])
    assert best_cutoff(spark.createDataFrame([], "probability double, label double"), 80) is None


def test_tuned_cutoff(spark, monkeypatch):
    folder = data_folder("sf0.01")
    rows = forecasts.tune_buyer_cutoff(spark, folder)
    first, last = dt.date(2014, 12, 18), dt.date(2014, 12, 19)
    daily = common.daily(spark, folder)
    for day in (first, last):
        want = ex.scoring_features(daily, day, 3)
        assert _rows(rows.where(F.col("target_day") == F.lit(day)).select(PAIR)) == _rows(want.select(PAIR))
    bought = {(r.user_id, r.item_id) for r in daily.where("type_4 > 0 AND time_day = DATE'2014-12-18'").collect()}
    tuned = [(r.probability, (r.user_id, r.item_id) in bought) for r in rows.where(F.col("target_day") == F.lit(first)).collect()]
    assert {r.cutoff for r in rows.select("cutoff").distinct().collect()} == {_f1_by_hand(tuned, len(bought))[1]}
    out = _newest(spark, "tune_buyer_cutoff")
    submitted = spark.read.csv(f"{out}/submission", header=True, schema="user_id bigint, item_id bigint")
    assert _rows(submitted) == _rows(rows.where((F.col("target_day") == F.lit(last)) & (F.col("prediction") > 0)).select(PAIR))
    # The last day's events are no part of the model.
    monkeypatch.setattr(common, "daily", lambda *_: daily.where("time_day < DATE'2014-12-18'"))
    earlier = forecasts.tune_buyer_cutoff(spark, folder)
    scores = lambda df: _rows(df.where(F.col("target_day") == F.lit(first)).select(*PAIR, "probability"))
    assert scores(earlier) == scores(rows)


def test_the_best_feature_group_forecasts_the_next_day(spark, monkeypatch):
    folder = data_folder("sf0.01")
    searched = _counted(monkeypatch, common, "catalog_events")
    rows = forecasts.choose_feature_groups(spark, folder).collect()
    assert len(searched) == 1
    assert [r.feature_group for r in rows] == ["counts", "recency", "context", "all"]
    last = ex.training_features(common.daily(spark, folder), ["2014-12-18"], 3)
    assert {(r.rows, r.positives) for r in rows} == {(last.count(), last.where("label = 1").count())}
    assert [r.auc for r in rows if r.chosen] == [max(r.auc for r in rows)]
    submitted = spark.read.csv(f"{_newest(spark, 'choose_feature_groups')}/submission", header=True, schema="user_id bigint, item_id bigint")
    recent = ex.scoring_features(common.daily(spark, folder), "2014-12-19", 3)
    assert submitted.join(recent, PAIR, "left_anti").count() == 0
