"""Jobs that split, sample, fold and score labelled examples.

The rule used by the scoring jobs is the model-free baseline: predict a buyer
when c1 + 2*c2 + 3*c3 - c4 >= 3 over the window.  It lets the metric jobs be
checked end to end without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import rule_prediction
from ..operators import examples as ex
from ..operators import metrics as mt
from ..operators import sampling as sm
from . import common
from .common import DAILY_COUNTS_CTE, VALID_EVENTS_CTE, examples_sql

TRAIN_LABEL_DAY = "2014-12-17"
SEED = 42
RATIO = 10


def _examples(spark: SparkSession, folder: str, label_days=(TRAIN_LABEL_DAY,)) -> DataFrame:
    return ex.labelled_examples(common.daily(spark, folder), list(label_days), 3)


def _rule_scored(spark: SparkSession, folder: str) -> DataFrame:
    return _examples(spark, folder).withColumn("prediction", rule_prediction())


def _hash_sql(salt: str, cols: str) -> str:
    return f"('0x' || substr(md5(concat_ws(':', '{salt}', {cols})), 1, 8))::BIGINT"


EXAMPLES_17 = f"WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql(TRAIN_LABEL_DAY, TRAIN_LABEL_DAY)}"


def split_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled examples of label days 2014-12-17 and 18 split about 70/30 by pair."""
    exs = _examples(spark, folder, ("2014-12-17", "2014-12-18")).select("label_day", "user_id", "item_id", "label")
    return sm.split_by_pair(exs, 0.7, SEED).select("label_day", "user_id", "item_id", "label", "side")


SPLIT_HOLDOUT_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql("2014-12-17", "2014-12-18")}
SELECT label_day, user_id, item_id, label,
  CASE WHEN {_hash_sql(str(SEED), "user_id, item_id")} < floor(0.7 * 4294967296) THEN 'train' ELSE 'holdout' END AS side
FROM ex
"""


def downsample_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """All positives of label day 2014-12-17 and ten negatives per positive."""
    exs = _examples(spark, folder).select("user_id", "item_id", "label")
    return sm.downsample_negatives(exs, RATIO, SEED)


DOWNSAMPLE_NEGATIVES_SQL = f"""
{EXAMPLES_17},
neg AS (
  SELECT user_id, item_id, label,
    row_number() OVER (ORDER BY {_hash_sql(f"sample:{SEED}", "user_id, item_id")}, user_id, item_id) AS r
  FROM ex WHERE label = 0
)
SELECT user_id, item_id, label FROM ex WHERE label > 0
UNION ALL
SELECT user_id, item_id, label FROM neg WHERE r <= {RATIO} * (SELECT count(*) FROM ex WHERE label > 0)
"""


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Label day 2014-12-17 examples assigned to five class-balanced folds."""
    exs = _examples(spark, folder).select("user_id", "item_id", "label")
    return sm.stratified_folds(exs, 5)


STRATIFIED_FOLDS_SQL = f"""
{EXAMPLES_17}
SELECT user_id, item_id, label,
  CAST((row_number() OVER (PARTITION BY label ORDER BY user_id, item_id) - 1) % 5 AS INT) AS fold
FROM ex
"""

RULE_SQL = "CASE WHEN type_1 + 2 * type_2 + 3 * type_3 - type_4 >= 3 THEN 1.0 ELSE 0.0 END::DOUBLE"


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """True labels against the baseline rule's predictions on the training examples."""
    return mt.confusion_counts(_rule_scored(spark, folder))


CONFUSION_COUNTS_SQL = f"""
{EXAMPLES_17}
SELECT label, {RULE_SQL} AS prediction, CAST(count(*) AS BIGINT) AS rows FROM ex GROUP BY 1, 2
"""

_COUNTS_SQL = f"""
{EXAMPLES_17},
s AS (SELECT label, {RULE_SQL} AS prediction FROM ex),
c AS (
  SELECT CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count_if(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count_if(label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count_if(label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM s
)"""


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer-class precision, recall and F1 of the baseline rule."""
    return mt.binary_metrics(_rule_scored(spark, folder))


BINARY_METRICS_SQL = f"""
{_COUNTS_SQL},
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END::DOUBLE AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END::DOUBLE AS recall FROM c
)
SELECT tp, fp, fn, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END::DOUBLE AS f1
FROM m
"""


def weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted precision, recall, F1 and accuracy of the baseline rule."""
    return mt.weighted_metrics(_rule_scored(spark, folder))


WEIGHTED_METRICS_SQL = f"""
{_COUNTS_SQL},
k AS (
  SELECT *, tp + fp + fn + tn AS n,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0
  FROM c
),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0,
            CASE WHEN n > 0 THEN (tp + fn) / n ELSE 0.0 END AS w1, CASE WHEN n > 0 THEN (tn + fp) / n ELSE 0.0 END AS w0
  FROM k
)
SELECT (w0 * p0 + w1 * p1)::DOUBLE AS weighted_precision, (w0 * r0 + w1 * r1)::DOUBLE AS weighted_recall,
  (w0 * f1_0 + w1 * f1_1)::DOUBLE AS weighted_f1, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END::DOUBLE AS accuracy
FROM f
"""


def mean_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline rule scored on each of five stratified folds, then averaged."""
    folded = sm.stratified_folds(_rule_scored(spark, folder), 5)
    per_fold = mt.binary_metrics(folded, by=["fold"])
    # Folds with no rows still count as a zero score in the mean of five.
    folds = spark.range(5).select(F.col("id").cast("int").alias("fold"))
    filled = folds.join(per_fold, "fold", "left").na.fill(0.0, ["precision", "recall", "f1"])
    return mt.mean_of_folds(filled)


MEAN_FOLD_SCORES_SQL = f"""
{EXAMPLES_17},
s AS (
  SELECT label, {RULE_SQL} AS prediction,
    (row_number() OVER (PARTITION BY label ORDER BY user_id, item_id) - 1) % 5 AS fold
  FROM ex
),
c AS (
  SELECT fold, count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
         count_if(label = 1 AND prediction = 0) AS fn
  FROM s GROUP BY fold
),
m AS (
  SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r
  FROM c
)
SELECT (sum(p) / 5)::DOUBLE AS mean_precision, (sum(r) / 5)::DOUBLE AS mean_recall,
  (sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) / 5)::DOUBLE AS mean_f1
FROM m
"""
