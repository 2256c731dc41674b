"""Suggesting items that are bought together with what a user already bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .events import PAIR

# Items of one buyer that are paired in one place.
BASKET_ITEMS = 200


def bought_together(purchases: DataFrame, basket_items: int = BASKET_ITEMS) -> DataFrame:
    """Rows (item_id, other, together): how many users bought both items, for all items with a common buyer.

    ``purchases`` holds each (user, item) once.  A buyer's items are dealt into baskets of about ``basket_items``
    and every two baskets meet in a place of their own, so the pairs of a buyer of very many items are made by
    many tasks.  Counts are added up before they are shuffled.
    """
    sizes = purchases.groupBy("user_id").agg(F.ceil(F.count("*") / basket_items).cast("int").alias("baskets"))
    dealt = purchases.join(sizes, "user_id").withColumn("basket", F.pmod(F.xxhash64("item_id"), "baskets").cast("int"))
    baskets = dealt.groupBy("user_id", "baskets", "basket").agg(F.collect_list("item_id").alias("items"))
    one = baskets.select("user_id", F.col("basket").alias("first"), F.col("items").alias("ones"), F.explode(F.expr("sequence(basket, baskets - 1)")).alias("basket"))
    met = one.join(baskets.select("user_id", "basket", "items"), ["user_id", "basket"])
    pairs = met.select("first", "basket", F.explode("ones").alias("a"), "items").select("first", "basket", "a", F.explode("items").alias("b"))
    # Within one basket each pair is met twice.
    once = pairs.where("first != basket OR a < b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    counts = once.groupBy("a", "b").agg(F.count("*").alias("together"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other")), F.struct(F.col("b").alias("item_id"), F.col("a").alias("other"))))
    return counts.select(sides.alias("pair"), "together").select("pair.*", "together")


def top_neighbours(together: DataFrame, neighbours: int) -> DataFrame:
    """Each item's ``neighbours`` most often bought companions, ties to the smaller id."""
    order = Window.partitionBy("item_id").orderBy(F.desc("together"), "other")
    return together.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours).drop("place")


def suggest_items(events: DataFrame, neighbours: int = 10, suggestions: int = 20) -> DataFrame:
    """Rows (user_id, item_id, score, rank): untouched items that go with what a user bought, best first.

    An item's score adds up, over the user's purchases that have it as a neighbour, how many users bought both.
    Users get at most ``suggestions`` items, ties to the smaller id, and none that they have any event on.
    """
    touched = events.groupBy(*PAIR).agg(F.max(F.col("behavior_type") == 4).alias("bought"))
    purchases = touched.where("bought").select(*PAIR)
    near = top_neighbours(bought_together(purchases), neighbours)
    scores = purchases.join(near, "item_id").groupBy("user_id", F.col("other").alias("item_id")).agg(F.sum("together").alias("score"))
    new = scores.join(touched, PAIR, "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= suggestions).select(*PAIR, "score", "rank")
