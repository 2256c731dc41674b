"""Jobs that build windows, labelled examples and label-day reports.

Fixed dates follow the log: events cover 2014-11-18 to 2014-12-18, so the
first label day with a full three-day window is 2014-11-21 and the last label
day with known purchases is 2014-12-18.  2014-12-19 is the day to forecast.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURE_COLUMNS
from ..operators import events as ev
from ..operators import examples as ex
from ..session import new_output_dir
from ..sources import sinks
from ..sources.sinks import write_and_read_parquet
from . import common
from .common import DAILY_COUNTS_CTE, VALID_EVENTS_CTE, examples_sql, features_sql

FIRST_LABEL_DAY = "2014-11-21"
LAST_LABEL_DAY = "2014-12-18"
TRAIN_LABEL_DAY = "2014-12-17"
TEST_LABEL_DAY = "2014-12-18"
FORECAST_DAY = "2014-12-19"
WINDOW = 3

EXAMPLE_FEATURE_COLUMNS = [*ex.EXAMPLE_COLUMNS, *FEATURE_COLUMNS]


def _features_for(spark: SparkSession, folder: str, label_day: str) -> DataFrame:
    return ex.training_features(common.daily(spark, folder), [label_day], WINDOW).select(*EXAMPLE_FEATURE_COLUMNS)


def _training_sql(label_day: str) -> str:
    return f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql(label_day, label_day)}
SELECT label_day, user_id, item_id, type_1, type_2, type_3, type_4, next_day_purchases, label,
{features_sql()}
FROM ex
"""


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per pair over 2014-12-14..16, the window before label day 2014-12-17."""
    return ex.window_counts(common.daily(spark, folder), TRAIN_LABEL_DAY, WINDOW)


WINDOW_COUNTS_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}
SELECT DATE '2014-12-17' AS label_day, user_id, item_id,
  CAST(sum(type_1) AS BIGINT) AS type_1, CAST(sum(type_2) AS BIGINT) AS type_2,
  CAST(sum(type_3) AS BIGINT) AS type_3, CAST(sum(type_4) AS BIGINT) AS type_4
FROM daily WHERE time_day BETWEEN DATE '2014-12-14' AND DATE '2014-12-16'
GROUP BY user_id, item_id
"""


def label_day_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of each pair active on label day 2014-12-17, zeros included."""
    return ex.label_day_purchases(common.daily(spark, folder), TRAIN_LABEL_DAY)


LABEL_DAY_PURCHASES_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT user_id, item_id, CAST(count_if(behavior_type = 4) AS BIGINT) AS purchases
FROM cat WHERE time_day = DATE '2014-12-17' GROUP BY user_id, item_id
"""


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled features for label day 2014-12-17 (window 14..16), stored."""
    out = new_output_dir(spark, "training_table")
    return sinks.write_and_read_parquet(spark, _features_for(spark, folder, TRAIN_LABEL_DAY), out)


TRAINING_TABLE_SQL = _training_sql(TRAIN_LABEL_DAY)


def next_day_test_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled features from its own window 2014-12-15..17 for label day 2014-12-18."""
    return _features_for(spark, folder, TEST_LABEL_DAY)


NEXT_DAY_TEST_TABLE_SQL = _training_sql(TEST_LABEL_DAY)


def scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled features of pairs active 2014-12-16..18 with under 5 purchases, stored."""
    feats = ex.scoring_features(common.daily(spark, folder), FORECAST_DAY, WINDOW, ex.SCORING_PURCHASE_CAP)
    out = new_output_dir(spark, "scoring_table")
    return sinks.write_and_read_parquet(spark, feats.select("user_id", "item_id", *ev.COUNT_COLUMNS, *FEATURE_COLUMNS), out)


SCORING_TABLE_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE},
w AS (
  SELECT user_id, item_id,
    CAST(sum(type_1) AS BIGINT) AS type_1, CAST(sum(type_2) AS BIGINT) AS type_2,
    CAST(sum(type_3) AS BIGINT) AS type_3, CAST(sum(type_4) AS BIGINT) AS type_4
  FROM daily WHERE time_day BETWEEN DATE '2014-12-16' AND DATE '2014-12-18'
  GROUP BY user_id, item_id
)
SELECT user_id, item_id, type_1, type_2, type_3, type_4,
{features_sql()}
FROM w WHERE type_4 < 5
"""


def daily_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Day-grain rows from de-duplicated events for label days 2014-12-16 and 17."""
    behavior = ev.dedupe_events(common.behavior(spark, folder))
    daily = ev.daily_counts(ev.catalog_events(behavior, common.items(spark, folder)))
    return ex.daily_training_rows(daily, ["2014-12-16", "2014-12-17"], WINDOW)


DAILY_TRAINING_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, item_id, behavior_type, time FROM user_behavior),
p AS (SELECT *, {common.EVENT_HOUR_SQL} AS event_hour FROM d),
cat AS (
  SELECT *, CAST(event_hour AS DATE) AS time_day FROM p
  WHERE item_id IN (SELECT item_id FROM item_subset) AND behavior_type BETWEEN 1 AND 4
    AND event_hour IS NOT NULL AND user_id IS NOT NULL
), {DAILY_COUNTS_CTE},
labels AS (SELECT * FROM (VALUES (DATE '2014-12-16'), (DATE '2014-12-17')) t(label_day)),
rows_ AS (
  SELECT l.label_day, d.* FROM labels l JOIN daily d
    ON d.time_day >= l.label_day - INTERVAL 3 DAY AND d.time_day < l.label_day
)
SELECT r.label_day, r.time_day, r.user_id, r.item_id, r.type_1, r.type_2, r.type_3, r.type_4,
  CAST(coalesce(y.type_4, 0) AS BIGINT) AS next_day_purchases,
  CASE WHEN coalesce(y.type_4, 0) > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM rows_ r LEFT JOIN daily y ON y.time_day = r.label_day AND y.user_id = r.user_id AND y.item_id = r.item_id
"""


def event_flag_table(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of 2014-11-22..27 flagged by a purchase of their pair on 11-28, stored as a catalog table."""
    rows = ev.raw_catalog_rows(common.behavior(spark, folder), common.items(spark, folder))
    flags = ex.event_flags(rows, "2014-11-22", "2014-11-27", "2014-11-28")
    out = new_output_dir(spark, "event_flags")
    sinks.save_catalog_table(flags, "event_flags", out)
    return spark.table("event_flags")


EVENT_FLAG_TABLE_SQL = """
WITH c AS (
  SELECT user_id, item_id, behavior_type, substr(time, 1, 10) AS day FROM user_behavior
  WHERE item_id IN (SELECT item_id FROM item_subset)
),
w AS (SELECT user_id, item_id FROM c WHERE day BETWEEN '2014-11-22' AND '2014-11-27'),
b AS (SELECT user_id, item_id FROM c WHERE day = '2014-11-28' AND behavior_type = 4)
SELECT w.user_id, w.item_id, 1 AS flag FROM w JOIN b ON w.user_id = b.user_id AND w.item_id = b.item_id
UNION ALL
SELECT w.user_id, w.item_id, 0 AS flag FROM w
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = w.user_id AND b.item_id = w.item_id)
"""


def heavy_buyer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs removed by the purchase caps: 20+ purchases in training, 5+ when scoring."""
    daily = common.daily(spark, folder)
    windows = [("training", "2014-12-14", "2014-12-16", ex.TRAINING_PURCHASE_CAP), ("scoring", "2014-12-16", "2014-12-18", ex.SCORING_PURCHASE_CAP)]
    parts = []
    for name, first, last, cap in windows:
        agg = (
            daily.where(F.col("time_day").between(F.lit(ex.as_date(first)), F.lit(ex.as_date(last))))
            .groupBy(*ev.PAIR)
            .agg(
                F.sum("type_4").cast("bigint").alias("purchases"),
                F.sum(F.col("type_1") + F.col("type_2") + F.col("type_3") + F.col("type_4")).cast("bigint").alias("events"),
            )
            .where(F.col("purchases") >= F.lit(cap))
        )
        parts.append(agg.select(F.lit(name).alias("window_name"), *ev.PAIR, "purchases", "events"))
    return parts[0].unionByName(parts[1])


HEAVY_BUYER_PAIRS_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT 'training' AS window_name, user_id, item_id, CAST(count_if(behavior_type = 4) AS BIGINT) AS purchases,
  CAST(count(*) AS BIGINT) AS events
FROM cat WHERE time_day BETWEEN DATE '2014-12-14' AND DATE '2014-12-16'
GROUP BY user_id, item_id HAVING count_if(behavior_type = 4) >= 20
UNION ALL
SELECT 'scoring', user_id, item_id, CAST(count_if(behavior_type = 4) AS BIGINT), CAST(count(*) AS BIGINT)
FROM cat WHERE time_day BETWEEN DATE '2014-12-16' AND DATE '2014-12-18'
GROUP BY user_id, item_id HAVING count_if(behavior_type = 4) >= 5
"""


def _all_label_days(spark: SparkSession) -> DataFrame:
    return ex.label_day_frame(spark, FIRST_LABEL_DAY, LAST_LABEL_DAY)


def _label_days():
    return ex.day_range(FIRST_LABEL_DAY, LAST_LABEL_DAY)


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Examples, positives and positive share for every label day 2014-11-21..12-18."""
    exs = ex.labelled_examples(common.daily(spark, folder), _label_days(), WINDOW)
    per_day = exs.groupBy("label_day").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("label")).cast("bigint").alias("positives")
    )
    out = _all_label_days(spark).join(per_day, "label_day", "left")
    pairs = F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint")
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    return out.select(
        "label_day",
        pairs.alias("pairs"),
        pos.alias("positives"),
        (pairs - pos).alias("negatives"),
        F.when(pairs > 0, pos / pairs).otherwise(F.lit(0.0)).cast("double").alias("positive_share"),
    )


LABEL_BALANCE_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql(FIRST_LABEL_DAY, LAST_LABEL_DAY)},
agg AS (SELECT label_day, count(*) AS pairs, sum(label) AS positives FROM ex GROUP BY label_day)
SELECT l.label_day, CAST(coalesce(pairs, 0) AS BIGINT) AS pairs, CAST(coalesce(positives, 0) AS BIGINT) AS positives,
  CAST(coalesce(pairs, 0) - coalesce(positives, 0) AS BIGINT) AS negatives,
  CASE WHEN coalesce(pairs, 0) > 0 THEN positives / pairs ELSE 0.0 END::DOUBLE AS positive_share
FROM labels l LEFT JOIN agg a ON a.label_day = l.label_day
"""


def purchase_rate_by_window_action(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day purchase rate of pairs by whether they favourited, carted or bought in the window."""
    exs = ex.labelled_examples(common.daily(spark, folder), _label_days(), WINDOW, purchase_cap=None)
    with_flags = exs.select(
        (F.col("type_2") > 0).alias("favorited"),
        (F.col("type_3") > 0).alias("carted"),
        (F.col("type_4") > 0).alias("bought"),
        "label",
    )
    return (
        with_flags.groupBy("favorited", "carted", "bought")
        .agg(F.count(F.lit(1)).alias("examples"), F.sum("label").cast("bigint").alias("positives"))
        .withColumn("rate", (F.col("positives") / F.col("examples")).cast("double"))
    )


PURCHASE_RATE_BY_WINDOW_ACTION_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql(FIRST_LABEL_DAY, LAST_LABEL_DAY, cap=None)}
SELECT type_2 > 0 AS favorited, type_3 > 0 AS carted, type_4 > 0 AS bought,
  CAST(count(*) AS BIGINT) AS examples, CAST(sum(label) AS BIGINT) AS positives,
  CAST(sum(label) / count(*) AS DOUBLE) AS rate
FROM ex GROUP BY 1, 2, 3
"""


def feature_drift_by_label_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each of the nine features per label day 2014-11-21..12-18."""
    feats = ex.training_features(common.daily(spark, folder), _label_days(), WINDOW)
    per_day = feats.groupBy("label_day").agg(
        F.count(F.lit(1)).alias("pairs"), *[F.avg(c).alias(f"mean_{c}") for c in FEATURE_COLUMNS]
    )
    out = _all_label_days(spark).join(per_day, "label_day", "left")
    return out.select(
        "label_day", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"), *[f"mean_{c}" for c in FEATURE_COLUMNS]
    )


FEATURE_DRIFT_BY_LABEL_DAY_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql(FIRST_LABEL_DAY, LAST_LABEL_DAY)},
f AS (SELECT label_day, {features_sql()} FROM ex),
agg AS (
  SELECT label_day, count(*) AS pairs, avg(t1) AS mean_t1, avg(t2) AS mean_t2, avg(t3) AS mean_t3,
    avg(t4) AS mean_t4, avg(t5) AS mean_t5, avg(t6) AS mean_t6, avg(t7) AS mean_t7, avg(t8) AS mean_t8, avg(t9) AS mean_t9
  FROM f GROUP BY label_day
)
SELECT l.label_day, CAST(coalesce(pairs, 0) AS BIGINT) AS pairs, mean_t1, mean_t2, mean_t3, mean_t4, mean_t5,
  mean_t6, mean_t7, mean_t8, mean_t9
FROM labels l LEFT JOIN agg a ON a.label_day = l.label_day
"""


def unreachable_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per label day: buying pairs, those with window history, and the recall ceiling."""
    stats = ex.pair_label_day_stats(common.daily(spark, folder), _label_days(), WINDOW)
    buyers = stats.where(F.col("next_day_purchases") > 0)
    per_day = buyers.groupBy("label_day").agg(
        F.count(F.lit(1)).alias("buying_pairs"),
        F.sum(F.when(F.col("active"), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("reachable_pairs"),
    )
    out = _all_label_days(spark).join(per_day, "label_day", "left")
    b = F.coalesce(F.col("buying_pairs"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("reachable_pairs"), F.lit(0)).cast("bigint")
    return out.select(
        "label_day",
        b.alias("buying_pairs"),
        r.alias("reachable_pairs"),
        F.when(b > 0, r / b).otherwise(F.lit(0.0)).cast("double").alias("max_recall"),
    )


UNREACHABLE_BUYERS_SQL = f"""
WITH {VALID_EVENTS_CTE},
labels AS (
  SELECT d::DATE AS label_day FROM generate_series(DATE '{FIRST_LABEL_DAY}', DATE '{LAST_LABEL_DAY}', INTERVAL 1 DAY) t(d)
),
buy AS (SELECT DISTINCT time_day AS label_day, user_id, item_id FROM cat WHERE behavior_type = 4),
reach AS (
  SELECT b.label_day, b.user_id, b.item_id,
    EXISTS (SELECT 1 FROM cat c WHERE c.user_id = b.user_id AND c.item_id = b.item_id
            AND c.time_day >= b.label_day - INTERVAL 3 DAY AND c.time_day < b.label_day) AS reachable
  FROM buy b
),
agg AS (SELECT label_day, count(*) AS buying_pairs, count_if(reachable) AS reachable_pairs FROM reach GROUP BY label_day)
SELECT l.label_day, CAST(coalesce(buying_pairs, 0) AS BIGINT) AS buying_pairs,
  CAST(coalesce(reachable_pairs, 0) AS BIGINT) AS reachable_pairs,
  CASE WHEN coalesce(buying_pairs, 0) > 0 THEN reachable_pairs / buying_pairs ELSE 0.0 END::DOUBLE AS max_recall
FROM labels l LEFT JOIN agg a ON a.label_day = l.label_day
"""


def stacked_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled features for every label day 2014-11-21..12-18 in one pass."""
    return ex.training_features(common.daily(spark, folder), _label_days(), WINDOW).select(*EXAMPLE_FEATURE_COLUMNS)


STACKED_TRAINING_EXAMPLES_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql(FIRST_LABEL_DAY, LAST_LABEL_DAY)}
SELECT label_day, user_id, item_id, type_1, type_2, type_3, type_4, next_day_purchases, label,
{features_sql()}
FROM ex
"""


INCREMENTAL_EXAMPLES_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql(FIRST_LABEL_DAY, LAST_LABEL_DAY)}
SELECT label_day, user_id, item_id, type_1, type_2, type_3, type_4, next_day_purchases, label FROM ex
"""


def incremental_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-day example job for every label day into one stored table."""
    from ..plans.incremental import ExampleStore

    store = ExampleStore(spark, new_output_dir(spark, "examples"))
    # The counts are rolled up once; stored by day, each run reads only its window's partitions.
    daily = write_and_read_parquet(spark, common.daily(spark, folder), new_output_dir(spark, "daily_counts"), "time_day")
    for day in _label_days():
        store.run_day(daily, day, WINDOW)
    return store.read()
