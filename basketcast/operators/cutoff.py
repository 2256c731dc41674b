"""The probability cutoff whose predictions reach the best competition F1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from .metrics import safe_div

SCORE_BUCKETS = 4096


def scores_by_cutoff(scored: DataFrame, actual: int) -> DataFrame:
    """Rows (cutoff, predicted, hits, precision, recall, f1), one per distinct probability of ``scored``.

    A cutoff predicts all rows with at least its probability; ``actual`` is the number of pairs that were bought.
    Equal probabilities are counted first.  Running sums are then taken within buckets of near probabilities, and
    each bucket starts from the total of the higher ones, so no task sees all of them.
    """
    bucket = F.floor((1 - F.col("probability")) * SCORE_BUCKETS).alias("bucket")
    counts = scored.groupBy(bucket, "probability").agg(F.count("*").alias("n"), F.sum((F.col("label") > 0).cast("bigint")).alias("bought"))
    higher = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("bought").alias("bought"))
    # At most one row per bucket.
    before = totals.select("bucket", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_before") for c in ("n", "bought")])
    down = Window.partitionBy("bucket").orderBy(F.desc("probability"))
    running = [(F.sum(c).over(down) + F.col(f"{c}_before")).alias(name) for c, name in (("n", "predicted"), ("bought", "hits"))]
    sums = counts.join(F.broadcast(before), "bucket").select(F.col("probability").alias("cutoff"), *running)
    precision, recall = safe_div(F.col("hits"), F.col("predicted")), safe_div(F.col("hits"), F.lit(actual))
    # From the counts, as rounding the two rates first could part equal values.
    score = safe_div(2 * F.col("hits"), F.col("predicted") + F.lit(actual))
    return sums.select("*", precision.alias("precision"), recall.alias("recall"), score.alias("f1"))


def best_cutoff(scored: DataFrame, actual: int) -> Row | None:
    """The cutoff with the highest F1, the highest one on ties; None without rows."""
    return scores_by_cutoff(scored, actual).orderBy(F.desc("f1"), F.desc("cutoff")).first()
