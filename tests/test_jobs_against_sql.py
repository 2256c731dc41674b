"""Every job with a SQL statement of its result matches DuckDB on the same tables.

Runs on the small scale factor and on the ``odd`` tables (NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from basketcast.jobs import context, evaluation, files, ingest, logs, reports, submissions, training
from compare import assert_same_rows
from helpers import data_folder, duck

CASES = {
    "clean_behavior_log": (logs.clean_behavior_log, logs.CLEAN_BEHAVIOR_LOG_SQL),
    "validate_behavior_log": (logs.validate_behavior_log, logs.VALIDATE_BEHAVIOR_LOG_SQL),
    "profile_behavior_table": (logs.profile_behavior_table, logs.PROFILE_BEHAVIOR_TABLE_SQL),
    "distinct_catalog_items": (logs.distinct_catalog_items, logs.DISTINCT_CATALOG_ITEMS_SQL),
    "restrict_to_catalog": (logs.restrict_to_catalog, logs.RESTRICT_TO_CATALOG_SQL),
    "dedupe_events": (logs.dedupe_events, logs.DEDUPE_EVENTS_SQL),
    "behavior_indicators": (logs.behavior_indicators, logs.BEHAVIOR_INDICATORS_SQL),
    "hourly_counts": (logs.hourly_counts, logs.HOURLY_COUNTS_SQL),
    "daily_counts": (logs.daily_counts, logs.DAILY_COUNTS_SQL),
    "duplicate_rows_report": (logs.duplicate_rows_report, logs.DUPLICATE_ROWS_REPORT_SQL),
    "late_rows_report": (logs.late_rows_report, logs.LATE_ROWS_REPORT_SQL),
    "catalog_items_without_events": (logs.catalog_items_without_events, logs.CATALOG_ITEMS_WITHOUT_EVENTS_SQL),
    "window_counts": (training.window_counts, training.WINDOW_COUNTS_SQL),
    "label_day_purchases": (training.label_day_purchases, training.LABEL_DAY_PURCHASES_SQL),
    "training_table": (training.training_table, training.TRAINING_TABLE_SQL),
    "next_day_test_table": (training.next_day_test_table, training.NEXT_DAY_TEST_TABLE_SQL),
    "scoring_table": (training.scoring_table, training.SCORING_TABLE_SQL),
    "daily_training_table": (training.daily_training_table, training.DAILY_TRAINING_TABLE_SQL),
    "event_flag_table": (training.event_flag_table, training.EVENT_FLAG_TABLE_SQL),
    "heavy_buyer_pairs": (training.heavy_buyer_pairs, training.HEAVY_BUYER_PAIRS_SQL),
    "label_balance": (training.label_balance, training.LABEL_BALANCE_SQL),
    "purchase_rate_by_window_action": (training.purchase_rate_by_window_action, training.PURCHASE_RATE_BY_WINDOW_ACTION_SQL),
    "feature_drift_by_label_day": (training.feature_drift_by_label_day, training.FEATURE_DRIFT_BY_LABEL_DAY_SQL),
    "unreachable_buyers": (training.unreachable_buyers, training.UNREACHABLE_BUYERS_SQL),
    "stacked_training_examples": (training.stacked_training_examples, training.STACKED_TRAINING_EXAMPLES_SQL),
    "incremental_training_examples": (training.incremental_training_examples, training.INCREMENTAL_EXAMPLES_SQL),
    "daily_behavior_totals": (reports.daily_behavior_totals, reports.DAILY_BEHAVIOR_TOTALS_SQL),
    "category_funnel": (reports.category_funnel, reports.CATEGORY_FUNNEL_SQL),
    "top_items_by_buyers": (reports.top_items_by_buyers, reports.TOP_ITEMS_BY_BUYERS_SQL),
    "user_activity_summary": (reports.user_activity_summary, reports.USER_ACTIVITY_SUMMARY_SQL),
    "top_active_users": (reports.top_active_users, reports.TOP_ACTIVE_USERS_SQL),
    "repeat_purchase_pairs": (reports.repeat_purchase_pairs, reports.REPEAT_PURCHASE_PAIRS_SQL),
    "cart_to_purchase_lag": (reports.cart_to_purchase_lag, reports.CART_TO_PURCHASE_LAG_SQL),
    "hourly_activity_profile": (reports.hourly_activity_profile, reports.HOURLY_ACTIVITY_PROFILE_SQL),
    "catalog_coverage_by_day": (reports.catalog_coverage_by_day, reports.CATALOG_COVERAGE_BY_DAY_SQL),
    "sale_day_uplift": (reports.sale_day_uplift, reports.SALE_DAY_UPLIFT_SQL),
    "pair_history": (reports.pair_history, reports.PAIR_HISTORY_SQL),
    "events_by_area": (reports.events_by_area, reports.EVENTS_BY_AREA_SQL),
    "item_conversion_by_day": (reports.item_conversion_by_day, reports.ITEM_CONVERSION_BY_DAY_SQL),
    "category_next_day_rate": (reports.category_next_day_rate, reports.CATEGORY_NEXT_DAY_RATE_SQL),
    "user_recency_features": (reports.user_recency_features, reports.USER_RECENCY_FEATURES_SQL),
    "split_holdout": (evaluation.split_holdout, evaluation.SPLIT_HOLDOUT_SQL),
    "downsample_negatives": (evaluation.downsample_negatives, evaluation.DOWNSAMPLE_NEGATIVES_SQL),
    "stratified_folds": (evaluation.stratified_folds, evaluation.STRATIFIED_FOLDS_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    "binary_metrics": (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL),
    "weighted_metrics": (evaluation.weighted_metrics, evaluation.WEIGHTED_METRICS_SQL),
    "mean_fold_scores": (evaluation.mean_fold_scores, evaluation.MEAN_FOLD_SCORES_SQL),
    "evaluate_submission": (submissions.evaluate_submission, submissions.EVALUATE_SUBMISSION_SQL),
    "submission_leaderboard": (submissions.submission_leaderboard, submissions.SUBMISSION_LEADERBOARD_SQL),
    "export_submission": (submissions.export_submission, submissions.EXPORT_SUBMISSION_SQL),
    "rule_baseline_predictions": (submissions.rule_baseline_predictions, submissions.RULE_BASELINE_PREDICTIONS_SQL),
    "blend_submissions": (submissions.blend_submissions, submissions.BLEND_SUBMISSIONS_SQL),
    "compare_submissions": (submissions.compare_submissions, submissions.COMPARE_SUBMISSIONS_SQL),
    "suggest_new_items": (context.suggest_new_items, context.SUGGEST_NEW_ITEMS_SQL),
    "pair_context_features": (context.pair_context_features, context.PAIR_CONTEXT_FEATURES_SQL),
    "purchase_chance_by_score": (context.purchase_chance_by_score, context.PURCHASE_CHANCE_BY_SCORE_SQL),
    "backfill_daily_counts": (ingest.backfill_daily_counts, ingest.BACKFILL_DAILY_COUNTS_SQL),
    "late_feature_gap": (context.late_feature_gap, context.LATE_FEATURE_GAP_SQL),
    "index_features": (context.index_features, context.INDEX_FEATURES_SQL),
    "sink_stage_csv": (files.sink_stage_csv, files.SINK_STAGE_CSV_SQL),
    "sql_over_views": (files.sql_over_views, files.SQL_OVER_VIEWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_folder(folder)
    got = job(spark, path)
    want = duck(path).sql(sql).df()
    assert_same_rows(got, want)
