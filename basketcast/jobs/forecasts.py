"""Model jobs: forecasts, cross-validation, run comparison and backtest.

The tree settings are the published ones (30 trees of depth 3 for the short
window, 100 of depth 6 for the long window, 100 of depth 3 at rate 0.1 for the
day-grain count model).  Independent fits (folds, runs, backtest days) are
submitted from a few driver threads so that Spark runs them side by side.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURE_COLUMNS, feature_columns
from ..operators import events as ev
from ..operators import examples as ex
from ..operators import metrics as mt
from ..operators import sampling as sm
from ..operators.cutoff import best_cutoff
from ..plans import forecast as fc
from ..plans.model import OneClassError, TreeSettings, fit, roc_auc, score
from ..session import new_output_dir
from ..sources import sinks
from . import common, context, reports

CV_SCHEMA = "fold INT, rows BIGINT, positives BIGINT, precision DOUBLE, recall DOUBLE, f1 DOUBLE, auc DOUBLE"
DAILY_CV_SCHEMA = "table_name STRING, fold INT, rows BIGINT, positives BIGINT, precision DOUBLE, recall DOUBLE, f1 DOUBLE"
COMPARE_SCHEMA = (
    "preset STRING, ratio INT, holdout_rows BIGINT, holdout_positives BIGINT, weighted_precision DOUBLE, "
    "weighted_recall DOUBLE, weighted_f1 DOUBLE, buyer_f1 DOUBLE, predicted_pairs BIGINT"
)
BACKTEST_SCHEMA = (
    "target_day DATE, scored BIGINT, actual BIGINT, predicted BIGINT, hits BIGINT, precision DOUBLE, recall DOUBLE, f1 DOUBLE"
)

DAILY_CV_TREES = TreeSettings(trees=100, depth=3, step_size=0.1, seed=10, index_features=False)
COUNT_FEATURES = list(ev.COUNT_COLUMNS)


def forecast_short_window(spark: SparkSession, folder: str) -> DataFrame:
    """Three-day window model trained on label days 2014-12-17 and 18; every recent pair scored for 2014-12-19."""
    out = new_output_dir(spark, "forecast_short_window")
    return fc.window_forecast(spark, common.daily(spark, folder), fc.SHORT_WINDOW, out).scores


def forecast_long_window(spark: SparkSession, folder: str) -> DataFrame:
    """Five-day window model for label day 2014-12-18; pairs of the last four days scored for 2014-12-19."""
    out = new_output_dir(spark, "forecast_long_window")
    return fc.window_forecast(spark, common.daily(spark, folder), fc.LONG_WINDOW, out).scores


def cross_validate_window_model(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validation of the short-window model on label day 2014-12-17."""
    examples = ex.training_features(common.daily(spark, folder), ["2014-12-17"], 3)
    rows = fc.cross_validate(examples, list(FEATURE_COLUMNS), fc.SHORT_WINDOW.trees, 5, with_auc=True)
    return spark.createDataFrame(sorted(rows, key=lambda r: r["fold"]), CV_SCHEMA)


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The published configurations side by side: holdout metrics and predicted-pair counts."""
    # The longest window before the first label day starts on 2014-12-13.
    daily = fc.cut_lineage(common.daily(spark, folder).where("time_day >= DATE '2014-12-13'"))
    runs = [
        dataclasses.replace(fc.SHORT_WINDOW, ratio=20),
        dataclasses.replace(fc.SHORT_WINDOW, ratio=30),
        dataclasses.replace(fc.LONG_WINDOW, ratio=10),
        dataclasses.replace(fc.LONG_WINDOW, ratio=20),
    ]

    # Runs of one preset differ in their sample of negatives only.
    inputs = {preset.name: fc.window_inputs(daily, preset) for preset in (fc.SHORT_WINDOW, fc.LONG_WINDOW)}

    def run(preset):
        def go():
            res = fc.window_forecast(spark, daily, preset, inputs=inputs[preset.name])
            m = res.holdout_metrics
            return {
                "preset": preset.name,
                "ratio": preset.ratio,
                "holdout_rows": m["holdout_rows"],
                "holdout_positives": m["holdout_positives"],
                "weighted_precision": m["weighted_precision"],
                "weighted_recall": m["weighted_recall"],
                "weighted_f1": m["weighted_f1"],
                "buyer_f1": m["buyer_f1"],
                "predicted_pairs": res.scores.where(F.col("prediction") > 0).count(),
            }

        return go

    rows = fc.parallel([run(p) for p in runs], workers=4)
    return spark.createDataFrame(rows, COMPARE_SCHEMA)


BACKTEST_FIRST_DAY = "2014-12-10"
BACKTEST_LAST_DAY = "2014-12-18"
FIRST_LABEL_DAY = "2014-11-21"


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For each day 2014-12-10..18, train on earlier label days only, predict that day and score it."""
    daily = fc.cut_lineage(common.daily(spark, folder))
    # Stored by label day, as each of the days below scores its own examples only.
    examples = sinks.write_and_read_parquet(
        spark,
        ex.training_features(daily, ex.day_range(FIRST_LABEL_DAY, BACKTEST_LAST_DAY), 3, ex.TRAINING_PURCHASE_CAP),
        f"{new_output_dir(spark, 'walk_forward_backtest')}/examples",
        "label_day",
    )
    # Sampling is per label day, so every day's history is a part of one stored sample.
    sampled = fc.cut_lineage(sm.downsample_negatives_per_day(examples, 10, 42))
    actual = fc.cut_lineage(daily.where(F.col("type_4") > 0).select(F.col("time_day").alias("label_day"), *ev.PAIR))
    settings = fc.SHORT_WINDOW.trees

    def day(d: dt.date):
        def go():
            train = sampled.where(F.col("label_day") < F.lit(d))
            cands = examples.where((F.col("label_day") == F.lit(d)) & (F.col("type_4") < F.lit(ex.SCORING_PURCHASE_CAP)))
            try:
                scored = score(fit(train, list(FEATURE_COLUMNS), settings), cands)
            except OneClassError:
                # Without both classes in the history no model is trained and no pair is predicted.
                scored = cands.withColumn("prediction", F.lit(0.0))
            act = actual.where(F.col("label_day") == F.lit(d)).withColumn("__actual", F.lit(1))
            flagged = scored.select(*ev.PAIR, "prediction").join(act.drop("label_day"), ev.PAIR, "left")
            r = flagged.agg(
                F.count(F.lit(1)).alias("scored"),
                F.sum(F.when(F.col("prediction") > 0, 1).otherwise(0)).alias("predicted"),
                F.sum(F.when((F.col("prediction") > 0) & F.col("__actual").isNotNull(), 1).otherwise(0)).alias("hits"),
            ).first()
            n_actual = act.count()
            predicted, hits = int(r["predicted"] or 0), int(r["hits"] or 0)
            p = hits / predicted if predicted else 0.0
            rec = hits / n_actual if n_actual else 0.0
            return {
                "target_day": d,
                "scored": int(r["scored"] or 0),
                "actual": n_actual,
                "predicted": predicted,
                "hits": hits,
                "precision": p,
                "recall": rec,
                "f1": 2 * p * rec / (p + rec) if p + rec else 0.0,
            }

        return go

    rows = fc.parallel([day(d) for d in ex.day_range(BACKTEST_FIRST_DAY, BACKTEST_LAST_DAY)], workers=8)
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)


TUNING_DAY, NEXT_DAY = dt.date(2014, 12, 18), dt.date(2014, 12, 19)


def tune_buyer_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the last logged day and the next one, predicted to buy from the cutoff with the best F1 on the former.

    The model learns from label days before the last one only.  The cutoff's precision, recall and F1 are stored beside
    the scores, and the next day's predicted pairs as a submission file.
    """
    daily = fc.cut_lineage(common.daily(spark, folder))
    history = ex.training_features(daily, ex.day_range(FIRST_LABEL_DAY, TUNING_DAY - dt.timedelta(days=1)), 3)
    pairs = ex.training_features(daily, [TUNING_DAY, NEXT_DAY], 3, ex.SCORING_PURCHASE_CAP)
    try:
        scored = score(fit(fc.cut_lineage(sm.downsample_negatives_per_day(history, 10, 42)), list(FEATURE_COLUMNS), fc.SHORT_WINDOW.trees), pairs)
    except OneClassError:
        # Nobody or everybody bought: there is nothing to rank pairs by.
        scored = pairs.withColumn("probability", F.lit(0.0))
    out = new_output_dir(spark, "tune_buyer_cutoff")
    columns = [F.col("label_day").alias("target_day"), *ev.PAIR, "label", "probability"]
    scored = sinks.write_and_read_parquet(spark, scored.select(*columns), f"{out}/scores")
    bought = daily.where((F.col("time_day") == F.lit(TUNING_DAY)) & (F.col("type_4") > 0)).count()
    best = best_cutoff(scored.where(F.col("target_day") == F.lit(TUNING_DAY)), bought)
    if best:
        sinks.write_parquet(spark.createDataFrame([best]), f"{out}/cutoff_metrics")
    cutoff = F.lit(best.cutoff if best else 0.5)
    predicted = scored.select(
        "target_day", *ev.PAIR, "probability", cutoff.alias("cutoff"), (F.col("probability") >= cutoff).cast("double").alias("prediction")
    )
    sinks.write_submission_csv(predicted.where((F.col("target_day") == F.lit(NEXT_DAY)) & (F.col("prediction") > 0)), f"{out}/submission")
    return predicted


RECENCY_FEATURES = ("hours_since_view", "hours_since_cart", "hours_since_purchase")
CONTEXT_FEATURES = ("user_events", "user_purchases", "item_users", "item_buyers")
FEATURE_GROUPS = {
    "counts": FEATURE_COLUMNS,
    "recency": [*FEATURE_COLUMNS, *RECENCY_FEATURES],
    "context": [*FEATURE_COLUMNS, *CONTEXT_FEATURES],
    "all": [*FEATURE_COLUMNS, *RECENCY_FEATURES, *CONTEXT_FEATURES],
}
# Stands for "never" in hours; longer than any log that a window model learns from.
NEVER_HOURS = 100_000


def choose_feature_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How well each group of features ranks the last logged day's buyers; the best group forecasts the next day.

    Models learn from label days before the last one.  The next day's predicted pairs are written as a submission file.
    """
    # All groups of features describe catalog events, a small part of the log that is looked for once.
    events = common.catalog_events(spark, folder).select("time_day", "event_hour", *ev.PAIR, "item_category", "behavior_type")
    events = fc.cut_lineage(events)
    examples = fc.cut_lineage(ex.labelled_examples(ev.daily_counts(events), ex.day_range(FIRST_LABEL_DAY, NEXT_DAY), 3))
    past = sm.downsample_negatives_per_day(examples.where(F.col("label_day") < F.lit(TUNING_DAY)), 10, 42)
    rows = past.unionByName(examples.where(F.col("label_day") >= F.lit(TUNING_DAY)))
    key = ["label_day", *ev.PAIR]
    recency = reports.user_recency_features(spark, folder, events).fillna(NEVER_HOURS)
    surroundings = context.pair_context_features(spark, folder, events).select(*key, *CONTEXT_FEATURES)
    rows = fc.cut_lineage(rows.join(recency, key, "left").join(surroundings, key, "left").select("*", *feature_columns()))
    train, last = rows.where(F.col("label_day") < F.lit(TUNING_DAY)), rows.where(F.col("label_day") == F.lit(TUNING_DAY))
    size = last.agg(F.count("*").alias("rows"), F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("positives")).first()

    def group(name: str):
        def go():
            try:
                model = fit(train, list(FEATURE_GROUPS[name]), fc.SHORT_WINDOW.trees)
            except OneClassError:
                return name, None, None
            return name, model, roc_auc(score(model, last)) if 0 < size.positives < size.rows else None

        return go

    fitted = fc.parallel([group(name) for name in FEATURE_GROUPS], workers=4)
    # The first of equals is chosen, which is the group of counts if nothing could be compared.
    best, model, _ = max(fitted, key=lambda found: found[2] or 0.0)
    recent = rows.where((F.col("label_day") == F.lit(NEXT_DAY)) & (F.col("type_4") < F.lit(ex.SCORING_PURCHASE_CAP)))
    buyers = score(model, recent).where("prediction > 0") if model else recent.limit(0)
    sinks.write_submission_csv(buyers.select(*ev.PAIR), f"{new_output_dir(spark, 'choose_feature_groups')}/submission")
    found = [(name, size.rows, size.positives, auc, name == best) for name, _, auc in fitted]
    return spark.createDataFrame(found, "feature_group STRING, rows BIGINT, positives BIGINT, auc DOUBLE, chosen BOOLEAN")


DAY_ROW_ORDER = ["label_day", "time_day", "user_id", "item_id"]


def forecast_daily_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Day-grain count model: five-fold CV on 'train' (label days 12-16, 17) and 'test' (12-18), then a 12-19 forecast."""
    behavior = ev.dedupe_events(common.behavior(spark, folder))
    daily = fc.cut_lineage(ev.daily_counts(ev.catalog_events(behavior, common.items(spark, folder))).where("time_day >= DATE '2014-12-13'"))
    tables = {
        "train": ex.daily_training_rows(daily, ["2014-12-16", "2014-12-17"], 3),
        "test": ex.daily_training_rows(daily, ["2014-12-18"], 3),
    }
    out = new_output_dir(spark, "forecast_daily_cv")

    def folds_of(name):
        def go():
            return [{"table_name": name, **r} for r in fc.cross_validate(tables[name], COUNT_FEATURES, DAILY_CV_TREES, 5, order=DAY_ROW_ORDER)]

        return go

    def final_model():
        train = fc.cut_lineage(tables["train"])
        model = fit(train, COUNT_FEATURES, DAILY_CV_TREES)
        sinks.write_parquet(mt.weighted_metrics(score(model, train)).select("accuracy"), f"{out}/training_accuracy")
        sinks.write_parquet(mt.binary_metrics(score(model, tables["test"])), f"{out}/train_model_on_test")
        recent = daily.where(F.col("time_day").between(F.lit(dt.date(2014, 12, 16)), F.lit(dt.date(2014, 12, 18))))
        per_pair = score(model, recent).groupBy(*ev.PAIR).agg(F.max("prediction").alias("prediction"))
        sinks.write_pairs_csv(per_pair.where(F.col("prediction") > 0).orderBy(*ev.PAIR), f"{out}/predicted_pairs")
        return []

    # The two tables' folds and the final model are independent fits, run side by side.
    parts = fc.parallel([folds_of("train"), folds_of("test"), final_model], workers=3)
    rows = [r for part in parts for r in part]
    result = spark.createDataFrame(sorted(rows, key=lambda r: (r["table_name"], r["fold"])), DAILY_CV_SCHEMA)
    means = result.groupBy("table_name").agg(*[F.avg(c).alias(f"mean_{c}") for c in ("precision", "recall", "f1")])
    sinks.write_parquet(means, f"{out}/mean_fold_scores")
    return result


def model_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each window feature in the short-window model (label days 2014-12-17 and 18)."""
    from ..plans.model import feature_importances

    daily = common.daily(spark, folder)
    examples = fc.cut_lineage(ex.training_features(daily, list(fc.SHORT_WINDOW.label_days), 3))
    model, _ = fc.train_window_model(examples, fc.SHORT_WINDOW)
    rows = [(name, value) for name, value in feature_importances(model, list(FEATURE_COLUMNS))]
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE")
