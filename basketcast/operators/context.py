"""Features of a pair's surroundings, and how much of a window is known when the night's run starts.

Both look at many label days in one pass: a day's totals are copied to the label days that they inform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import PAIR
from .examples import as_date, label_day_frame
from .joins import bounded_broadcast


def _informed_days(days: DataFrame, first, last, window: int, least: int = 1) -> DataFrame:
    """Copy each ``time_day`` row to the label days from ``first`` to ``last`` that lie ``least`` to ``window`` days after it."""
    offsets = F.explode(F.sequence(F.lit(least), F.lit(window))).alias("offset")
    # The days are only compared once they are copied: a filter on them would parse each event's time once more.
    copies = days.select("*", offsets).withColumn("label_day", F.date_add("time_day", F.col("offset")))
    return copies.where(F.col("label_day").between(F.lit(as_date(first)), F.lit(as_date(last))))


def pair_context(events: DataFrame, item_subset: DataFrame, first, last, window: int = 3, catalog_events: DataFrame | None = None) -> DataFrame:
    """Per label day and active catalog pair: the user's activity, the item's popularity and its rivals.

    ``events`` are valid events on any item with their ``item_category``.  Only events from before a label day count
    for it.  A pair's category is the smallest one that its item is listed under; rivals are other items of that
    category that the user acted on.  ``catalog_events``, if they are at hand, spare looking for them in ``events``.
    """
    columns = ["time_day", *PAIR, "item_category", (F.col("behavior_type") == 4).cast("bigint").alias("bought")]
    on_catalog = events.select(*columns) if catalog_events is None else catalog_events.select(*columns)
    events = events.select(*columns)
    listed = item_subset.where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("item_category").alias("category"))
    by_user = events.groupBy("time_day", "user_id").agg(F.count("*").alias("n"), F.sum("bought").alias("bought"))
    users = _informed_days(by_user, first, last, window).groupBy("label_day", "user_id").agg(F.sum("n").alias("user_events"), F.sum("bought").alias("user_purchases"))

    # Only listed items and their categories are looked at pair by pair.
    on_list = on_catalog.join(bounded_broadcast(listed), "item_id").groupBy("time_day", *PAIR, "category").agg(
        F.sum("bought").alias("bought"), F.max(F.coalesce(F.col("item_category") == F.col("category"), F.lit(False))).cast("int").alias("own")
    )
    pairs = _informed_days(on_list, first, last, window).groupBy("label_day", *PAIR, "category").agg(F.sum("bought").alias("bought"), F.max("own").alias("own"))
    items = pairs.groupBy("label_day", "item_id").agg(F.count("*").alias("item_users"), F.sum((F.col("bought") > 0).cast("bigint")).alias("item_buyers"))

    # A user's events of one category meet in one task, so its label days are counted there without moving their copies.
    in_category = events.join(bounded_broadcast(listed.select(F.col("category").alias("item_category")).distinct()), "item_category", "left_semi")
    by_item = in_category.select("time_day", *PAIR, "item_category").repartition("user_id", "item_category").groupBy("time_day", *PAIR, "item_category").agg(F.count("*").alias("n"))
    per_item = _informed_days(by_item, first, last, window).groupBy("label_day", *PAIR, "item_category").agg(F.sum("n").alias("n"))
    categories = per_item.groupBy("label_day", "user_id", F.col("item_category").alias("category")).agg(F.sum("n").alias("events"), F.count("*").alias("items"))

    joined = pairs.join(categories, ["label_day", "user_id", "category"], "left").join(users, ["label_day", "user_id"]).join(items, ["label_day", "item_id"])
    return joined.select(
        "label_day", *PAIR, "user_events", "user_purchases", "item_users", "item_buyers",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("category_events"), (F.coalesce("items", F.lit(0)) - F.col("own")).cast("bigint").alias("rival_items"),
    )


def late_gap(events: DataFrame, first, last, window: int = 3) -> DataFrame:
    """Per label day: the window's pairs, and how many are unseen or seen in part when the night's run starts at 00:00.

    ``events`` are catalog events with ``logged_at``.  Every label day has a row, with zeros if there are no pairs.
    """
    logged = F.to_date("logged_at")
    by_day = events.groupBy("time_day", *PAIR).agg(
        F.min(logged).alias("first_known"), F.max(logged).alias("all_known"), F.max(F.col("behavior_type") == 4).alias("bought")
    )
    copies, before = _informed_days(by_day, first, last, window, least=0), F.col("offset") > 0
    pairs = copies.groupBy("label_day", *PAIR).agg(
        F.max(before).alias("active"),
        F.coalesce(F.max(before & (F.col("first_known") < F.col("label_day"))), F.lit(False)).alias("known"),
        F.coalesce(F.max(before & (F.col("all_known") >= F.col("label_day"))), F.lit(False)).alias("unknown"),
        F.max(~before & F.col("bought")).alias("buys"),
    )
    count = lambda condition: F.sum(condition.cast("bigint"))
    known, unknown, buys = F.col("known"), F.col("unknown"), F.col("buys")
    found = pairs.where("active").groupBy("label_day").agg(
        F.count("*").alias("pairs"), count(~known).alias("unseen_pairs"), count(known & unknown).alias("partial_pairs"),
        count(buys).alias("buying_pairs"), count(buys & ~known).alias("unseen_buying_pairs"),
    )
    return label_day_frame(events.sparkSession, first, last).join(found, "label_day", "left").fillna(0)
