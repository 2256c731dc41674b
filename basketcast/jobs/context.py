"""Jobs that describe pairs beyond their own counts: suggestions, surroundings, late rows and indexed features."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURE_COLUMNS, intent_score
from ..operators import context as ctx
from ..operators import events as ev
from ..operators import examples as ex
from ..operators.calibration import with_chance
from ..operators.suggestions import suggest_items
from . import common
from .common import DAILY_COUNTS_CTE, VALID_EVENTS_CTE, examples_sql, features_sql

FIRST_LABEL_DAY, LAST_LABEL_DAY, NEXT_DAY = "2014-11-21", "2014-12-18", "2014-12-19"


def suggest_new_items(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 catalog items per buyer that go with what they bought and that they never touched."""
    return suggest_items(common.catalog_events(spark, folder))


SUGGEST_NEW_ITEMS_SQL = f"""
WITH {VALID_EVENTS_CTE},
touched AS (SELECT DISTINCT user_id, item_id FROM cat),
bought AS (SELECT DISTINCT user_id, item_id FROM cat WHERE behavior_type = 4),
near AS (
  SELECT a.item_id, b.item_id AS other, count(*) AS together
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY a.item_id, b.item_id
  QUALIFY row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) <= 10
),
scores AS (
  SELECT user_id, other AS item_id, CAST(sum(together) AS BIGINT) AS score FROM bought JOIN near USING (item_id) GROUP BY user_id, other
)
SELECT user_id, item_id, score, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INT) AS rank
FROM scores ANTI JOIN touched USING (user_id, item_id) QUALIFY rank <= 20
"""


def pair_context_features(spark: SparkSession, folder: str, catalog_events: DataFrame | None = None) -> DataFrame:
    """User activity, item popularity and rival items of every active pair, for each label day.

    ``catalog_events`` are the folder's catalog events, if they are at hand already.
    """
    events = ev.valid_events(common.behavior(spark, folder))
    return ctx.pair_context(events, common.items(spark, folder), FIRST_LABEL_DAY, NEXT_DAY, catalog_events=catalog_events)


PAIR_CONTEXT_FEATURES_SQL = f"""
WITH {VALID_EVENTS_CTE},
days AS (SELECT d::DATE AS label_day FROM generate_series(DATE '2014-11-21', DATE '2014-12-19', INTERVAL 1 DAY) t(d)),
win AS (
  SELECT label_day, v.* FROM days JOIN valid v ON v.time_day >= label_day - INTERVAL 3 DAY AND v.time_day < label_day
),
categories AS (SELECT item_id, min(item_category) AS category FROM item_subset GROUP BY item_id),
pairs AS (SELECT DISTINCT label_day, user_id, item_id, category FROM win JOIN categories USING (item_id)),
users AS (SELECT label_day, user_id, count(*) AS user_events, count_if(behavior_type = 4) AS user_purchases FROM win GROUP BY ALL),
items AS (
  SELECT label_day, item_id, count(DISTINCT user_id) AS item_users, count(DISTINCT CASE WHEN behavior_type = 4 THEN user_id END) AS item_buyers
  FROM win GROUP BY ALL
),
rivals AS (
  SELECT p.label_day, p.user_id, p.item_id, count(w.item_id) AS category_events,
    count(DISTINCT CASE WHEN w.item_id != p.item_id THEN w.item_id END) AS rival_items
  FROM pairs p LEFT JOIN win w ON w.label_day = p.label_day AND w.user_id = p.user_id AND w.item_category = p.category GROUP BY ALL
)
SELECT label_day, user_id, item_id, user_events, CAST(user_purchases AS BIGINT) AS user_purchases, item_users, item_buyers,
  category_events, rival_items
FROM rivals JOIN users USING (label_day, user_id) JOIN items USING (label_day, item_id)
"""


def late_feature_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs that each night's run would miss or see in part, because their rows arrive late."""
    return ctx.late_gap(common.catalog_events(spark, folder), FIRST_LABEL_DAY, LAST_LABEL_DAY)


LATE_FEATURE_GAP_SQL = f"""
WITH {VALID_EVENTS_CTE},
days AS (SELECT d::DATE AS label_day FROM generate_series(DATE '2014-11-21', DATE '2014-12-18', INTERVAL 1 DAY) t(d)),
win AS (
  SELECT label_day, user_id, item_id, bool_or(logged_at < label_day) AS known, bool_or(logged_at >= label_day) AS unknown
  FROM days JOIN cat ON time_day >= label_day - INTERVAL 3 DAY AND time_day < label_day GROUP BY ALL
),
bought AS (SELECT DISTINCT time_day AS label_day, user_id, item_id, TRUE AS buys FROM cat WHERE behavior_type = 4)
SELECT label_day, count(w.user_id) AS pairs, CAST(count_if(NOT known) AS BIGINT) AS unseen_pairs,
  CAST(count_if(known AND unknown) AS BIGINT) AS partial_pairs, CAST(count_if(buys) AS BIGINT) AS buying_pairs,
  CAST(count_if(buys AND NOT known) AS BIGINT) AS unseen_buying_pairs
FROM days LEFT JOIN win w USING (label_day) LEFT JOIN bought USING (label_day, user_id, item_id) GROUP BY label_day
"""


def index_features(spark: SparkSession, folder: str, max_categories: int = 20) -> DataFrame:
    """Recent pairs with features of few values as category numbers; pairs with values unseen in training are dropped.

    Categories come from the training pairs of 2014-12-17 and 18: 0 is the value 0 if it occurs, the others ascend.
    """
    daily = common.daily(spark, folder)
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw")
    training = assembler.transform(ex.training_features(daily, ["2014-12-17", "2014-12-18"], 3))
    recent = assembler.transform(ex.scoring_features(daily, NEXT_DAY, 3))
    numbered = [vector_to_array("indexed")[i].alias(f"x{i + 1}") for i in range(len(FEATURE_COLUMNS))]
    if training.isEmpty():
        # No value has been seen.
        return recent.where("false").withColumn("indexed", F.col("raw")).select(*ev.PAIR, *numbered)
    indexer = VectorIndexer(inputCol="raw", outputCol="indexed", maxCategories=max_categories, handleInvalid="skip").fit(training.select("raw"))
    return indexer.transform(recent).select(*ev.PAIR, *numbered)


def _indexed_sql(k: int) -> str:
    """Feature ``t<k>`` as its category number, or as it is with more than 20 values; NULL if unseen."""
    few = f"(SELECT count(DISTINCT t{k}) FROM tr) <= 20"
    return f"CASE WHEN {few} THEN (SELECT place FROM v{k} WHERE v{k}.t{k} = s.t{k}) ELSE s.t{k} END AS x{k}"


INDEX_FEATURES_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql("2014-12-17", "2014-12-18")},
tr AS (SELECT {features_sql()} FROM ex),
{", ".join(f"v{k} AS (SELECT t{k}, CAST(row_number() OVER (ORDER BY t{k} != 0, t{k}) - 1 AS DOUBLE) AS place FROM (SELECT DISTINCT t{k} FROM tr))" for k in range(1, 10))},
recent AS (
  SELECT user_id, item_id, {", ".join(f"sum(type_{k}) AS type_{k}" for k in range(1, 5))}
  FROM daily WHERE time_day BETWEEN DATE '2014-12-16' AND DATE '2014-12-18' GROUP BY ALL
),
s AS (SELECT user_id, item_id, {features_sql()} FROM recent WHERE type_4 < 5),
x AS (SELECT user_id, item_id, {", ".join(_indexed_sql(k) for k in range(1, 10))} FROM s)
SELECT * FROM x WHERE {" AND ".join(f"x{k} IS NOT NULL" for k in range(1, 10))}
"""


def purchase_chance_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Recent pairs with their intent score and how often pairs of such a score bought the next day."""
    daily = common.daily(spark, folder)
    examples = ex.labelled_examples(daily, ex.day_range(FIRST_LABEL_DAY, LAST_LABEL_DAY), 3)
    score = intent_score().cast("bigint").alias("score")
    pairs = ex.scoring_features(daily, NEXT_DAY, 3).select(*ev.PAIR, score)
    return with_chance(pairs, examples.select(score, "label"))


# The chance of a score is the largest, over all starts at or below it, of the smallest mean of a run from there to or past it.
PURCHASE_CHANCE_BY_SCORE_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql(FIRST_LABEL_DAY, LAST_LABEL_DAY)},
points AS (SELECT type_1 + 2 * type_2 + 3 * type_3 - type_4 AS score, count(*) AS n, sum(label) AS bought FROM ex GROUP BY 1),
sums AS (SELECT score, n, bought, sum(n) OVER w AS all_n, sum(bought) OVER w AS all_bought FROM points WINDOW w AS (ORDER BY score)),
runs AS (
  SELECT a.score AS first, z.score AS last, (z.all_bought - a.all_bought + a.bought) / (z.all_n - a.all_n + a.n) AS mean
  FROM sums a JOIN sums z ON z.score >= a.score
),
least AS (SELECT score, first, min(mean) AS mean FROM points JOIN runs ON first <= score AND last >= score GROUP BY ALL),
fit AS (SELECT score AS known, max(mean) AS chance FROM least GROUP BY ALL),
recent AS (
  SELECT user_id, item_id, CAST(sum(type_1) + 2 * sum(type_2) + 3 * sum(type_3) - sum(type_4) AS BIGINT) AS score FROM daily
  WHERE time_day BETWEEN DATE '2014-12-16' AND DATE '2014-12-18' GROUP BY ALL HAVING sum(type_4) < 5
)
SELECT user_id, item_id, score, coalesce(arg_max(chance, known) FILTER (known <= score), min(chance)) AS chance
FROM recent LEFT JOIN fit ON true GROUP BY ALL
"""
