"""Monitoring reports over valid events.

All reports are single aggregations (plus a small second step where a report
needs per-group totals or a top-k), so their cost is one scan and one shuffle
of partially aggregated rows.  Skewed keys (a crawler account holding a large
share of rows, hot items) are absorbed by map-side partial aggregation; the
distinct counts are planned by Spark as a two-level aggregation on
(group, value), which spreads one hot group over many keys first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .events import PAIR, catalog_item_ids
from .joins import bounded_broadcast


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def daily_behavior_totals(events: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per (day, behaviour kind): events, distinct users and distinct items."""
    per_code = events.groupBy("time_day", "behavior_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("item_id").alias("items"),
    )
    # The names table has one row per behaviour code.
    return per_code.join(bounded_broadcast(kinds), "behavior_type").select("time_day", "kind", "events", "users", "items")


def category_funnel(events: DataFrame) -> DataFrame:
    """Per category: views, favourites, carts, purchases, buyers, purchases per view."""
    bt = F.col("behavior_type")
    agg = events.groupBy("item_category").agg(
        _count_if(bt == 1).alias("views"),
        _count_if(bt == 2).alias("favorites"),
        _count_if(bt == 3).alias("carts"),
        _count_if(bt == 4).alias("purchases"),
        F.countDistinct(F.when(bt == 4, F.col("user_id"))).alias("buyers"),
    )
    return agg.withColumn(
        "purchase_per_view",
        F.when(F.col("views") > 0, F.col("purchases") / F.col("views")).otherwise(F.lit(0.0)).cast("double"),
    )


def top_items_by_buyers(purchases: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` items with the most distinct buyers (ties by item id).

    The rank filter over a window lets Spark insert a partial per-partition
    group limit before the shuffle, so each day sends at most ``k`` rows per
    partition to its ranking task.
    """
    per_item = purchases.groupBy("time_day", "item_id").agg(
        F.countDistinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("purchases")
    )
    w = Window.partitionBy("time_day").orderBy(F.col("buyers").desc(), F.col("item_id").asc())
    return (
        per_item.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("time_day", F.col("rank").cast("int"), "item_id", "buyers", "purchases")
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user: events, active days, distinct items, purchases, first and last hour."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("time_day").alias("active_days"),
        F.countDistinct("item_id").alias("items"),
        _count_if(F.col("behavior_type") == 4).alias("purchases"),
        F.min("event_hour").alias("first_hour"),
        F.max("event_hour").alias("last_hour"),
    )


def top_active_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most events, with purchases and share of all events.

    The total is a scalar subquery (its own small job), and the top-k is a
    take-ordered over per-user counts, so no step gathers all users in one task.
    """
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), _count_if(F.col("behavior_type") == 4).alias("purchases")
    )
    total = events.select(F.count(F.lit(1))).scalar()
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    # The window runs over at most k rows left after the limit.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "events",
        "purchases",
        (F.col("events") / total).cast("double").alias("share"),
    )


def repeat_purchase_pairs(purchases: DataFrame) -> DataFrame:
    """Pairs with purchases on two or more distinct days."""
    return (
        purchases.groupBy(*PAIR)
        .agg(
            F.countDistinct("time_day").alias("purchase_days"),
            F.count(F.lit(1)).alias("purchases"),
            F.min("time_day").alias("first_day"),
            F.max("time_day").alias("last_day"),
        )
        .where(F.col("purchase_days") >= 2)
    )


def cart_to_purchase_lag(events: DataFrame) -> DataFrame:
    """Hours from a pair's first cart to its first purchase at or after it."""
    carts = events.where(F.col("behavior_type") == 3).groupBy(*PAIR).agg(F.min("event_hour").alias("first_cart_hour"))
    # Distinct purchase hours per pair (at most one per hour of the log) keep a
    # pair with very many purchases from sending every row into the join.
    buys = events.where(F.col("behavior_type") == 4).select(*PAIR, "event_hour").distinct()
    joined = buys.join(carts, PAIR).where(F.col("event_hour") >= F.col("first_cart_hour"))
    first = joined.groupBy(*PAIR, "first_cart_hour").agg(F.min("event_hour").alias("first_purchase_hour"))
    return first.withColumn(
        "lag_hours", F.timestamp_diff("HOUR", F.col("first_cart_hour"), F.col("first_purchase_hour")).cast("bigint")
    )


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """Events per (hour of day, behaviour) and the hour's share of that behaviour."""
    per = events.groupBy(F.hour("event_hour").cast("int").alias("hour_of_day"), "behavior_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    # At most 24 rows per behaviour reach this window.
    w = Window.partitionBy("behavior_type")
    return per.withColumn("share", (F.col("events") / F.sum("events").over(w)).cast("double"))


def catalog_coverage_by_day(events: DataFrame, item_subset: DataFrame) -> DataFrame:
    """Per day: events, catalog events, users, catalog users and catalog share."""
    ids = catalog_item_ids(item_subset).withColumn("in_catalog", F.lit(True))
    flagged = events.join(bounded_broadcast(ids), "item_id", "left").withColumn(
        "in_catalog", F.coalesce(F.col("in_catalog"), F.lit(False))
    )
    agg = flagged.groupBy("time_day").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("in_catalog")).alias("catalog_events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(F.col("in_catalog"), F.col("user_id"))).alias("catalog_users"),
    )
    return agg.withColumn("catalog_share", (F.col("catalog_events") / F.col("events")).cast("double"))


def sale_day_uplift(events: DataFrame, sale_day: str, first_day: str, last_day: str) -> DataFrame:
    """Per category: sale-day events and purchases against the average other day.

    ``usual_*`` average the counts over the span's other days; the uplifts are
    NULL where that average is zero.
    """
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    other_days = float((last - first).days)
    span = events.where(F.col("time_day").between(F.lit(first), F.lit(last)))
    on_sale = F.col("time_day") == F.lit(dt.date.fromisoformat(sale_day))
    buy = F.col("behavior_type") == 4
    agg = span.groupBy("item_category").agg(
        _count_if(on_sale).alias("sale_events"),
        _count_if(on_sale & buy).alias("sale_purchases"),
        _count_if(~on_sale).alias("other_events"),
        _count_if(~on_sale & buy).alias("other_purchases"),
    )
    usual_e = F.col("other_events") / F.lit(other_days)
    usual_p = F.col("other_purchases") / F.lit(other_days)
    return agg.select(
        "item_category",
        "sale_events",
        "sale_purchases",
        usual_e.alias("usual_events"),
        usual_p.alias("usual_purchases"),
        F.when(usual_e > 0, F.col("sale_events") / usual_e).cast("double").alias("event_uplift"),
        F.when(usual_p > 0, F.col("sale_purchases") / usual_p).cast("double").alias("purchase_uplift"),
    )


def pair_history(events: DataFrame) -> DataFrame:
    """Per pair: first and last hour, active days and counts per behaviour."""
    bt = F.col("behavior_type")
    return events.groupBy(*PAIR).agg(
        F.min("event_hour").alias("first_hour"),
        F.max("event_hour").alias("last_hour"),
        F.countDistinct("time_day").alias("active_days"),
        *[_count_if(bt == k).alias(f"type_{k}") for k in (1, 2, 3, 4)],
    )


# Geohash cells use base-32 digits: 0-9 and the lower-case letters b-z except i, l and o.
GEOHASH_7_PATTERN = r"^[0-9bcdefghjkmnpqrstuvwxyz]{7}$"


def events_by_area(events: DataFrame, prefix: int = 5) -> DataFrame:
    """Events, users and purchases per geohash cell prefix of well-formed 7-character hashes."""
    g = F.col("user_geohash")
    ok = events.where(g.isNotNull() & (F.length(g) == 7) & g.rlike(GEOHASH_7_PATTERN))
    return ok.groupBy(F.substring(g, 1, prefix).alias("area")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        _count_if(F.col("behavior_type") == 4).alias("purchases"),
    )


def item_conversion_by_day(catalog_events: DataFrame) -> DataFrame:
    """Per (day, catalog item): views, carts, purchases, buyers and purchases per view."""
    bt = F.col("behavior_type")
    agg = catalog_events.groupBy("time_day", "item_id").agg(
        _count_if(bt == 1).alias("views"),
        _count_if(bt == 3).alias("carts"),
        _count_if(bt == 4).alias("purchases"),
        F.countDistinct(F.when(bt == 4, F.col("user_id"))).alias("buyers"),
    )
    return agg.withColumn(
        "purchase_per_view",
        F.when(F.col("views") > 0, F.col("purchases") / F.col("views")).otherwise(F.lit(0.0)).cast("double"),
    )
