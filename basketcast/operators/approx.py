"""Approximate statistics that stay cheap on the whole log.

* distinct counts use HyperLogLog sketches; per item they start sparse, since most items have few users;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters use the frequent-items summary (``DataFrame.stat.freqItems``),
  whose candidates include every item above the support threshold; only those
  few candidates are then counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import PAIR


def approx_distinct_users_per_item(events: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per (day, item): estimated distinct users."""
    return events.groupBy("time_day", "item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).cast("bigint").alias("users")
    )


def approx_distinct_pairs_per_day(events: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Per day: estimated distinct (user, item) pairs; the pair is hashed to one 64-bit value."""
    return events.groupBy("time_day").agg(
        F.approx_count_distinct(F.xxhash64(*PAIR), rsd).cast("bigint").alias("pairs")
    )


def approx_pair_activity_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: approximate p50, p90 and p99 of events per active pair."""
    per_pair = events.groupBy("time_day", *PAIR).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_pair.groupBy("time_day").agg(q.alias("q")).select(
        "time_day",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_items(events: DataFrame, k: int = 50, support: float = 0.001) -> DataFrame:
    """Approximately the ``k`` most frequent items with their event counts.

    ``freqItems`` returns a superset of the items whose frequency exceeds
    ``support`` (at most about ``1/support`` candidates, whatever the log's
    size).  Only those candidates are counted, through a broadcast semi join,
    and the ``k`` largest are kept.  Any item whose count exceeds the k-th
    largest by more than ``support`` of all events is among the candidates and
    therefore reported.
    """
    cand = events.select("item_id").stat.freqItems(["item_id"], support)
    ids = cand.select(F.explode("item_id_freqItems").alias("item_id"))
    counted = events.select("item_id").join(F.broadcast(ids.distinct()), "item_id", "left_semi")
    return (
        counted.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("item_id").asc())
        .limit(k)
    )
