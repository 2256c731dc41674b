"""Monitoring and exploration jobs over the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import approx
from ..operators import events as ev
from ..operators import examples as ex
from ..operators import reports as rp
from ..sources import tables
from . import common
from .common import DAILY_COUNTS_CTE, VALID_EVENTS_CTE, examples_sql

LOG_FIRST_DAY = "2014-11-18"
LOG_LAST_DAY = "2014-12-18"
SALE_DAY = "2014-12-12"


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return ev.valid_events(common.behavior(spark, folder))


def _catalog_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return common.catalog_events(spark, folder).where(F.col("behavior_type") == 4)


def daily_behavior_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per (day, behaviour kind): events, distinct users and items."""
    return rp.daily_behavior_totals(_valid(spark, folder), tables.behavior_kinds(spark, folder))


DAILY_BEHAVIOR_TOTALS_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT time_day, k.kind, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(DISTINCT item_id) AS BIGINT) AS items
FROM valid v JOIN behavior_kinds k ON k.behavior_type = v.behavior_type
GROUP BY time_day, k.kind
"""


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: the view-favourite-cart-purchase funnel and buyers."""
    return rp.category_funnel(_valid(spark, folder))


CATEGORY_FUNNEL_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT item_category,
  CAST(count_if(behavior_type = 1) AS BIGINT) AS views, CAST(count_if(behavior_type = 2) AS BIGINT) AS favorites,
  CAST(count_if(behavior_type = 3) AS BIGINT) AS carts, CAST(count_if(behavior_type = 4) AS BIGINT) AS purchases,
  CAST(count(DISTINCT CASE WHEN behavior_type = 4 THEN user_id END) AS BIGINT) AS buyers,
  CASE WHEN count_if(behavior_type = 1) > 0 THEN count_if(behavior_type = 4) / count_if(behavior_type = 1) ELSE 0.0 END::DOUBLE
    AS purchase_per_view
FROM valid GROUP BY item_category
"""


def top_items_by_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the twenty catalog items bought by the most distinct users."""
    return rp.top_items_by_buyers(_catalog_purchases(spark, folder), 20)


TOP_ITEMS_BY_BUYERS_SQL = f"""
WITH {VALID_EVENTS_CTE},
per AS (
  SELECT time_day, item_id, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers, CAST(count(*) AS BIGINT) AS purchases
  FROM cat WHERE behavior_type = 4 GROUP BY time_day, item_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY time_day ORDER BY buyers DESC, item_id) AS rank FROM per)
SELECT time_day, CAST(rank AS INT) AS rank, item_id, buyers, purchases FROM r WHERE rank <= 20
"""


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One activity profile per user."""
    return rp.user_activity_summary(_valid(spark, folder))


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT time_day) AS BIGINT) AS active_days,
  CAST(count(DISTINCT item_id) AS BIGINT) AS items, CAST(count_if(behavior_type = 4) AS BIGINT) AS purchases,
  min(event_hour) AS first_hour, max(event_hour) AS last_hour
FROM valid GROUP BY user_id
"""


def top_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active users and their share of all events."""
    return rp.top_active_users(_valid(spark, folder), 10)


TOP_ACTIVE_USERS_SQL = f"""
WITH {VALID_EVENTS_CTE},
per AS (SELECT user_id, count(*) AS events, count_if(behavior_type = 4) AS purchases FROM valid GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, user_id) AS rank FROM per)
SELECT CAST(rank AS INT) AS rank, user_id, CAST(events AS BIGINT) AS events, CAST(purchases AS BIGINT) AS purchases,
  events / (SELECT count(*) FROM valid)::DOUBLE AS share
FROM r WHERE rank <= 10
"""


def repeat_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog pairs bought on two or more different days."""
    return rp.repeat_purchase_pairs(_catalog_purchases(spark, folder))


REPEAT_PURCHASE_PAIRS_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT user_id, item_id, CAST(count(DISTINCT time_day) AS BIGINT) AS purchase_days, CAST(count(*) AS BIGINT) AS purchases,
  min(time_day) AS first_day, max(time_day) AS last_day
FROM cat WHERE behavior_type = 4 GROUP BY user_id, item_id HAVING count(DISTINCT time_day) >= 2
"""


def cart_to_purchase_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each pair's first cart to its first purchase at or after it."""
    return rp.cart_to_purchase_lag(_valid(spark, folder))


CART_TO_PURCHASE_LAG_SQL = f"""
WITH {VALID_EVENTS_CTE},
c AS (SELECT user_id, item_id, min(event_hour) AS first_cart_hour FROM valid WHERE behavior_type = 3 GROUP BY 1, 2),
p AS (
  SELECT c.user_id, c.item_id, c.first_cart_hour, min(v.event_hour) AS first_purchase_hour
  FROM c JOIN valid v ON v.user_id = c.user_id AND v.item_id = c.item_id
  WHERE v.behavior_type = 4 AND v.event_hour >= c.first_cart_hour
  GROUP BY 1, 2, 3
)
SELECT *, CAST(date_diff('hour', first_cart_hour, first_purchase_hour) AS BIGINT) AS lag_hours FROM p
"""


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events by hour of day and behaviour, with each hour's share."""
    return rp.hourly_activity_profile(_valid(spark, folder))


HOURLY_ACTIVITY_PROFILE_SQL = f"""
WITH {VALID_EVENTS_CTE},
per AS (SELECT CAST(hour(event_hour) AS INT) AS hour_of_day, behavior_type, CAST(count(*) AS BIGINT) AS events
        FROM valid GROUP BY 1, 2)
SELECT *, events / sum(events) OVER (PARTITION BY behavior_type)::DOUBLE AS share FROM per
"""


def catalog_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: how much traffic and how many users touch catalog items."""
    return rp.catalog_coverage_by_day(_valid(spark, folder), common.items(spark, folder))


CATALOG_COVERAGE_BY_DAY_SQL = f"""
WITH {VALID_EVENTS_CTE},
f AS (SELECT *, item_id IN (SELECT item_id FROM item_subset) AS in_cat FROM valid)
SELECT time_day, CAST(count(*) AS BIGINT) AS events, CAST(count_if(in_cat) AS BIGINT) AS catalog_events,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(DISTINCT CASE WHEN in_cat THEN user_id END) AS BIGINT) AS catalog_users,
  count_if(in_cat) / count(*)::DOUBLE AS catalog_share
FROM f GROUP BY time_day
"""


def sale_day_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: 2014-12-12 sale-day traffic against the average other day."""
    return rp.sale_day_uplift(_valid(spark, folder), SALE_DAY, LOG_FIRST_DAY, LOG_LAST_DAY)


SALE_DAY_UPLIFT_SQL = f"""
WITH {VALID_EVENTS_CTE},
s AS (
  SELECT item_category,
    count_if(time_day = DATE '2014-12-12') AS sale_events,
    count_if(time_day = DATE '2014-12-12' AND behavior_type = 4) AS sale_purchases,
    count_if(time_day <> DATE '2014-12-12') / 30.0 AS usual_events,
    count_if(time_day <> DATE '2014-12-12' AND behavior_type = 4) / 30.0 AS usual_purchases
  FROM valid WHERE time_day BETWEEN DATE '2014-11-18' AND DATE '2014-12-18'
  GROUP BY item_category
)
SELECT item_category, CAST(sale_events AS BIGINT) AS sale_events, CAST(sale_purchases AS BIGINT) AS sale_purchases,
  usual_events::DOUBLE AS usual_events, usual_purchases::DOUBLE AS usual_purchases,
  CASE WHEN usual_events > 0 THEN sale_events / usual_events END::DOUBLE AS event_uplift,
  CASE WHEN usual_purchases > 0 THEN sale_purchases / usual_purchases END::DOUBLE AS purchase_uplift
FROM s
"""


def pair_history(spark: SparkSession, folder: str) -> DataFrame:
    """One history row per catalog pair."""
    return rp.pair_history(common.catalog_events(spark, folder))


PAIR_HISTORY_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT user_id, item_id, min(event_hour) AS first_hour, max(event_hour) AS last_hour,
  CAST(count(DISTINCT time_day) AS BIGINT) AS active_days,
  CAST(count_if(behavior_type = 1) AS BIGINT) AS type_1, CAST(count_if(behavior_type = 2) AS BIGINT) AS type_2,
  CAST(count_if(behavior_type = 3) AS BIGINT) AS type_3, CAST(count_if(behavior_type = 4) AS BIGINT) AS type_4
FROM cat GROUP BY user_id, item_id
"""


def events_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Events, users and purchases per five-character geohash cell."""
    return rp.events_by_area(_valid(spark, folder))


EVENTS_BY_AREA_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT substr(user_geohash, 1, 5) AS area, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count_if(behavior_type = 4) AS BIGINT) AS purchases
FROM valid
WHERE length(user_geohash) = 7 AND regexp_full_match(user_geohash, '[0-9bcdefghjkmnpqrstuvwxyz]{{7}}')
GROUP BY 1
"""


def approx_distinct_users_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per (day, catalog item)."""
    return approx.approx_distinct_users_per_item(common.catalog_events(spark, folder))


def approx_distinct_pairs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active (user, item) pairs per day."""
    return approx.approx_distinct_pairs_per_day(_valid(spark, folder))


def approx_pair_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of events per active pair, per day."""
    return approx.approx_pair_activity_quantiles(_valid(spark, folder))


def heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    """Approximately the fifty most active items with their event counts."""
    return approx.heavy_hitter_items(_valid(spark, folder), 50)


def item_conversion_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog item and day: views, carts, purchases, buyers and purchases per view."""
    return rp.item_conversion_by_day(common.catalog_events(spark, folder))


ITEM_CONVERSION_BY_DAY_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT time_day, item_id,
  CAST(count_if(behavior_type = 1) AS BIGINT) AS views, CAST(count_if(behavior_type = 3) AS BIGINT) AS carts,
  CAST(count_if(behavior_type = 4) AS BIGINT) AS purchases,
  CAST(count(DISTINCT CASE WHEN behavior_type = 4 THEN user_id END) AS BIGINT) AS buyers,
  CASE WHEN count_if(behavior_type = 1) > 0 THEN count_if(behavior_type = 4) / count_if(behavior_type = 1) ELSE 0.0 END::DOUBLE
    AS purchase_per_view
FROM cat GROUP BY time_day, item_id
"""


def category_next_day_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per label day and item category: pairs active in the three days before, and those that buy on the day."""
    daily = common.daily(spark, folder)
    categories = common.items(spark, folder).where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("item_category").alias("item_category"))
    active = ex.labelled_examples(daily, ex.day_range("2014-11-21", "2014-12-18"), 3, None)
    per_item = active.groupBy("label_day", "item_id").agg(F.count("*").alias("pairs"), F.sum("label").cast("bigint").alias("buying_pairs"))
    totals = per_item.join(categories, "item_id").groupBy("label_day", "item_category")
    totals = totals.agg(F.sum("pairs").alias("pairs"), F.sum("buying_pairs").alias("buying_pairs"))
    return totals.withColumn("rate", F.col("buying_pairs") / F.col("pairs"))


CATEGORY_NEXT_DAY_RATE_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}, {examples_sql("2014-11-21", "2014-12-18", cap=None)},
c AS (SELECT item_id, min(item_category) AS item_category FROM item_subset GROUP BY item_id)
SELECT label_day, item_category, count(*) AS pairs, CAST(sum(label) AS BIGINT) AS buying_pairs, sum(label) / count(*) AS rate
FROM ex JOIN c USING (item_id) GROUP BY ALL
"""


def user_recency_features(spark: SparkSession, folder: str, catalog_events: DataFrame | None = None) -> DataFrame:
    """Per label day and pair active in the three days before: whole hours since its last view, cart and purchase.

    The latest event may be older than the three days, so each pair's days carry its last hours forward and
    no row is copied to more than three label days.  ``catalog_events`` are the folder's, if they are at hand already.
    """
    kinds = {"view": 1, "cart": 3, "purchase": 4}
    events = common.catalog_events(spark, folder) if catalog_events is None else catalog_events
    last = {k: F.max(F.when(F.col("behavior_type") == code, F.col("event_hour"))) for k, code in kinds.items()}
    days = events.groupBy("time_day", "user_id", "item_id").agg(*[c.alias(k) for k, c in last.items()])
    so_far = Window.partitionBy("user_id", "item_id").orderBy("time_day")
    days = days.select("time_day", "user_id", "item_id", *[F.max(k).over(so_far).alias(k) for k in kinds])
    label_day = F.explode(F.transform(F.sequence(F.lit(1), F.lit(3)), lambda n: F.date_add("time_day", n)))
    rows = days.withColumn("label_day", label_day).where("label_day BETWEEN DATE '2014-11-21' AND DATE '2014-12-19'")
    # The latest hours are those of the pair's last active day.
    latest = rows.groupBy("label_day", "user_id", "item_id").agg(*[F.max(k).alias(k) for k in kinds])
    hours = {k: F.timestamp_diff("HOUR", F.col(k), F.col("label_day").cast("timestamp_ntz")) for k in kinds}
    return latest.select("label_day", "user_id", "item_id", *[h.cast("bigint").alias(f"hours_since_{k}") for k, h in hours.items()])


USER_RECENCY_FEATURES_SQL = f"""
WITH {VALID_EVENTS_CTE},
labels AS (SELECT CAST(d AS DATE) AS label_day FROM generate_series(DATE '2014-11-21', DATE '2014-12-19', INTERVAL 1 DAY) t(d))
SELECT label_day, user_id, item_id,
  date_diff('hour', max(event_hour) FILTER (behavior_type = 1), CAST(label_day AS TIMESTAMP)) AS hours_since_view,
  date_diff('hour', max(event_hour) FILTER (behavior_type = 3), CAST(label_day AS TIMESTAMP)) AS hours_since_cart,
  date_diff('hour', max(event_hour) FILTER (behavior_type = 4), CAST(label_day AS TIMESTAMP)) AS hours_since_purchase
FROM labels JOIN cat ON time_day < label_day
GROUP BY label_day, user_id, item_id HAVING max(time_day) >= label_day - INTERVAL 3 DAY
"""
