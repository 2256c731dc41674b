"""Model, metric and sampling laws on small made-up data and on the test tables."""

from __future__ import annotations

import itertools

import pytest

from basketcast.functions.features import FEATURE_COLUMNS
from basketcast.jobs import common, evaluation
from basketcast.operators import examples as ex
from basketcast.operators import metrics as mt
from helpers import data_folder


def test_always_no_metrics(spark):
    df = spark.createDataFrame([(0.0, 0.0)] * 97 + [(1.0, 0.0)] * 3, "label double, prediction double")
    w = mt.weighted_metrics(df).first()
    assert round(w.weighted_f1, 6) == 0.955228
    assert round(w.weighted_precision, 4) == 0.9409
    assert w.weighted_recall == pytest.approx(0.97) and w.accuracy == pytest.approx(0.97)
    assert mt.binary_metrics(df).first().f1 == 0.0


def _examples(spark, days):
    return ex.training_features(common.daily(spark, data_folder("sf0.01")), days, 3)


def test_fold_sizes_differ_by_at_most_one(spark):
    folds = evaluation.stratified_folds(spark, data_folder("sf0.01"))
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in {r.label for r in sizes}:
        counts = [r["count"] for r in sizes if r.label == label]
        assert max(counts) - min(counts) <= 1


def test_weighted_metrics_match_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    # Made-up labels and predictions with every confusion cell present.
    rows = [(1.0, 1.0)] * 7 + [(1.0, 0.0)] * 5 + [(0.0, 1.0)] * 11 + [(0.0, 0.0)] * 77
    df = spark.createDataFrame(rows, "label double, prediction double")
    mine = mt.weighted_metrics(df).first()
    for metric, value in [("weightedPrecision", mine.weighted_precision), ("weightedRecall", mine.weighted_recall),
                          ("f1", mine.weighted_f1), ("accuracy", mine.accuracy)]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert ev.evaluate(df) == pytest.approx(value)
    buyer = mt.binary_metrics(df).first()
    for metric, value in [("precisionByLabel", buyer.precision), ("recallByLabel", buyer.recall), ("fMeasureByLabel", buyer.f1)]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric, metricLabel=1.0)
        assert ev.evaluate(df) == pytest.approx(value)


def test_feature_importances_cover_every_feature(spark):
    from basketcast.jobs import forecasts

    rows = forecasts.model_feature_importance(spark, data_folder("sf0.01")).collect()
    assert [r.feature for r in rows] == FEATURE_COLUMNS
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
