"""Jobs that score, rank and export submitted buyer lists, and the rule baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import intent_score
from ..operators import examples as ex
from ..operators import submissions as sub
from ..session import new_output_dir
from ..sources import sinks, tables
from . import common
from .common import DAILY_COUNTS_CTE, VALID_EVENTS_CTE

LAST_SCORABLE_DAY = dt.date(2014, 12, 18)
EXPORT_RUN = "gbt_w3_r10"
EXPORT_DAY = dt.date(2014, 12, 19)


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    purchases = common.catalog_events(spark, folder).where(F.col("behavior_type") == 4)
    return sub.evaluate_submissions(
        tables.submitted_pairs(spark, folder), sub.actual_buyers(purchases), LAST_SCORABLE_DAY
    )


def evaluate_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Competition precision, recall and F1 of every submitted list for a logged day."""
    return _scores(spark, folder)


_SCORES_CTE = f"""
WITH {VALID_EVENTS_CTE},
act AS (SELECT DISTINCT time_day AS target_day, user_id, item_id FROM cat WHERE behavior_type = 4),
rd AS (SELECT DISTINCT run_id, target_day FROM submitted_pairs WHERE target_day <= DATE '2014-12-18'),
pred AS (
  SELECT DISTINCT run_id, target_day, user_id, item_id FROM submitted_pairs
  WHERE target_day <= DATE '2014-12-18' AND user_id IS NOT NULL AND item_id IS NOT NULL
),
s AS (
  SELECT rd.run_id, rd.target_day,
    (SELECT count(*) FROM pred p WHERE p.run_id = rd.run_id AND p.target_day = rd.target_day) AS predicted,
    (SELECT count(*) FROM act a WHERE a.target_day = rd.target_day) AS actual,
    (SELECT count(*) FROM pred p JOIN act a ON a.target_day = p.target_day AND a.user_id = p.user_id AND a.item_id = p.item_id
      WHERE p.run_id = rd.run_id AND p.target_day = rd.target_day) AS hits
  FROM rd
)"""

EVALUATE_SUBMISSION_SQL = f"""{_SCORES_CTE},
m AS (
  SELECT *, CASE WHEN predicted > 0 THEN hits / predicted ELSE 0.0 END::DOUBLE AS precision,
    CASE WHEN actual > 0 THEN hits / actual ELSE 0.0 END::DOUBLE AS recall FROM s
)
SELECT run_id, target_day, CAST(predicted AS BIGINT) AS predicted, CAST(actual AS BIGINT) AS actual,
  CAST(hits AS BIGINT) AS hits, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END::DOUBLE AS f1
FROM m
"""


def submission_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Runs ranked by mean competition F1 over their scorable days."""
    return sub.leaderboard(_scores(spark, folder))


SUBMISSION_LEADERBOARD_SQL = f"""{_SCORES_CTE},
r AS (
  SELECT run_id, CAST(count(*) AS BIGINT) AS days_scored,
    avg(CASE WHEN predicted + actual > 0 THEN 2 * hits / (predicted + actual) ELSE 0.0 END)::DOUBLE AS mean_f1
  FROM s GROUP BY run_id
)
SELECT run_id, days_scored, mean_f1, CAST(rank() OVER (ORDER BY mean_f1 DESC) AS INT) AS rank FROM r
"""


def export_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Run gbt_w3_r10's pairs for 2014-12-19 as one headed CSV of unique, ordered pairs."""
    pairs = sub.submission_pairs(tables.submitted_pairs(spark, folder), EXPORT_RUN, EXPORT_DAY)
    out = new_output_dir(spark, "submission")
    sinks.write_submission_csv(pairs, out)
    # Reading files back does not promise file order, so the order is restated.
    return sinks.read_pairs_csv(spark, out, header=True).orderBy("user_id", "item_id")


EXPORT_SUBMISSION_SQL = """
SELECT DISTINCT user_id, item_id FROM submitted_pairs
WHERE run_id = 'gbt_w3_r10' AND target_day = DATE '2014-12-19' AND user_id IS NOT NULL AND item_id IS NOT NULL
ORDER BY user_id, item_id
"""


def rule_baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs active 2014-12-16..18 whose intent score reaches 3 (under 5 purchases), as a CSV folder."""
    counts = ex.scoring_features(common.daily(spark, folder), "2014-12-19", 3, ex.SCORING_PURCHASE_CAP)
    pairs = counts.where(intent_score() >= F.lit(3.0)).select("user_id", "item_id").orderBy("user_id", "item_id")
    out = new_output_dir(spark, "rule_baseline")
    sinks.write_pairs_csv(pairs, out)
    return sinks.read_pairs_csv(spark, out).orderBy("user_id", "item_id")


RULE_BASELINE_PREDICTIONS_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE},
w AS (
  SELECT user_id, item_id, sum(type_1) AS c1, sum(type_2) AS c2, sum(type_3) AS c3, sum(type_4) AS c4
  FROM daily WHERE time_day BETWEEN DATE '2014-12-16' AND DATE '2014-12-18' GROUP BY user_id, item_id
)
SELECT user_id, item_id FROM w WHERE c4 < 5 AND c1 + 2 * c2 + 3 * c3 - c4 >= 3 ORDER BY user_id, item_id
"""


def blend_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs listed for 2014-12-19 with their votes; those with enough votes are written as one submission file."""
    submitted = tables.submitted_pairs(spark, folder)
    actual = sub.actual_buyers(common.catalog_events(spark, folder).where(F.col("behavior_type") == 4))
    least = F.lit(sub.best_vote_minimum(submitted, actual, LAST_SCORABLE_DAY)).cast("bigint")
    listed = sub.votes(submitted.where(F.col("target_day") == F.lit(EXPORT_DAY)))
    blended = listed.select("user_id", "item_id", "votes", least.alias("min_votes"), (F.col("votes") >= least).alias("selected"))
    sinks.write_submission_csv(blended.where("selected"), new_output_dir(spark, "blended_submission"))
    return blended


BLEND_SUBMISSIONS_SQL = f"""
WITH {VALID_EVENTS_CTE},
act AS (SELECT DISTINCT time_day AS target_day, user_id, item_id FROM cat WHERE behavior_type = 4),
v AS (SELECT target_day, user_id, item_id, count(DISTINCT run_id) AS votes FROM submitted_pairs WHERE item_id IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT target_day FROM submitted_pairs WHERE target_day <= DATE '2014-12-18'),
m AS (SELECT unnest(range(1, (SELECT count(DISTINCT run_id) FROM submitted_pairs) + 1)) AS least),
f AS (
  SELECT least, target_day,
    (SELECT count(*) FROM v WHERE v.target_day = days.target_day AND votes >= least) AS predicted,
    (SELECT count(*) FROM v JOIN act USING (target_day, user_id, item_id) WHERE v.target_day = days.target_day AND votes >= least) AS hits,
    (SELECT count(*) FROM act WHERE act.target_day = days.target_day) AS actual
  FROM m, days
),
best AS (
  SELECT least FROM f GROUP BY least
  ORDER BY round(avg(CASE WHEN predicted + actual > 0 THEN 2 * hits / (predicted + actual) ELSE 0 END), 9) DESC, least LIMIT 1
)
SELECT user_id, item_id, votes, least AS min_votes, votes >= least AS selected FROM v, best WHERE target_day = DATE '2014-12-19'
"""


def compare_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """How far every two runs differ in F1 on each logged day, and how much of that could be luck."""
    actual = sub.actual_buyers(common.catalog_events(spark, folder).where(F.col("behavior_type") == 4))
    return sub.compare_pairs_of_runs(tables.submitted_pairs(spark, folder), actual, LAST_SCORABLE_DAY)


# Leaves each user out in turn by counting all remaining pairs anew.
COMPARE_SUBMISSIONS_SQL = f"""
WITH {VALID_EVENTS_CTE},
act AS (SELECT DISTINCT time_day AS target_day, user_id, item_id FROM cat WHERE behavior_type = 4),
rd AS (SELECT DISTINCT run_id, target_day FROM submitted_pairs WHERE target_day <= DATE '2014-12-18'),
pred AS (SELECT DISTINCT run_id, target_day, user_id, item_id FROM submitted_pairs WHERE item_id IS NOT NULL),
two AS (SELECT a.target_day, a.run_id AS run_a, b.run_id AS run_b FROM rd a JOIN rd b ON a.target_day = b.target_day AND a.run_id < b.run_id),
rows AS (
  SELECT two.*, user_id, item_id, 1 AS a, 0 AS b, 0 AS bought FROM two JOIN pred p ON p.target_day = two.target_day AND p.run_id = run_a
  UNION ALL SELECT two.*, user_id, item_id, 0, 1, 0 FROM two JOIN pred p ON p.target_day = two.target_day AND p.run_id = run_b
  UNION ALL SELECT two.*, user_id, item_id, 0, 0, 1 FROM two JOIN act USING (target_day)
),
sets AS (SELECT target_day, run_a, run_b, user_id, item_id, max(a) AS a, max(b) AS b, max(bought) AS bought FROM rows GROUP BY ALL),
s AS (
  SELECT target_day, run_a, run_b, user_id, sum(a) AS a, sum(b) AS b, sum(bought) AS bought, sum(a * bought) AS hits_a, sum(b * bought) AS hits_b
  FROM sets GROUP BY ALL
),
t AS (
  SELECT target_day, run_a, run_b, count(*) AS g, sum(a) AS a, sum(b) AS b, sum(bought) AS bought, sum(hits_a) AS hits_a, sum(hits_b) AS hits_b
  FROM s GROUP BY ALL
),
d AS (
  SELECT target_day, run_a, run_b,
    CASE WHEN t.a - s.a + t.bought - s.bought > 0 THEN 2 * (t.hits_a - s.hits_a) / (t.a - s.a + t.bought - s.bought) ELSE 0 END
    - CASE WHEN t.b - s.b + t.bought - s.bought > 0 THEN 2 * (t.hits_b - s.hits_b) / (t.b - s.b + t.bought - s.bought) ELSE 0 END AS d
  FROM s JOIN t USING (target_day, run_a, run_b)
),
e AS (SELECT target_day, run_a, run_b, sqrt((count(*) - 1) * var_pop(d)) AS std_error FROM d GROUP BY ALL)
SELECT target_day, run_a, run_b, coalesce(g, 0) AS users,
  round(coalesce(CASE WHEN a + bought > 0 THEN 2 * hits_a / (a + bought) ELSE 0 END
    - CASE WHEN b + bought > 0 THEN 2 * hits_b / (b + bought) ELSE 0 END, 0), 9)::DOUBLE AS difference,
  round(coalesce(std_error, 0), 9)::DOUBLE AS std_error
FROM two LEFT JOIN t USING (target_day, run_a, run_b) LEFT JOIN e USING (target_day, run_a, run_b)
"""
