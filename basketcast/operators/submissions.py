"""Scoring submitted buyer lists the way the competition does.

For a target day D the *actual* pairs are the distinct (user, item) catalog
pairs with a purchase on D.  A run's *predicted* pairs for D are its distinct
non-NULL pairs.  Competition precision is hits / predicted, recall is
hits / actual and F1 their harmonic mean, which equals
2 * hits / (predicted + actual).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .events import PAIR
from .joins import bounded_broadcast
from .metrics import f1, safe_div


def actual_buyers(catalog_purchases: DataFrame) -> DataFrame:
    """Distinct (target_day, user, item) with a catalog purchase that day."""
    return catalog_purchases.select(F.col("time_day").alias("target_day"), *PAIR).distinct()


def predicted_pairs(submitted: DataFrame, last_scorable_day) -> DataFrame:
    """Distinct non-NULL pairs per (run, target day) for days that can be scored."""
    return (
        submitted.where(F.col("target_day") <= F.lit(last_scorable_day))
        .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .select("run_id", "target_day", *PAIR)
        .distinct()
    )


def evaluate_submissions(submitted: DataFrame, actual: DataFrame, last_scorable_day) -> DataFrame:
    """Per (run, target day): predicted, actual, hits, precision, recall, F1."""
    runs_days = (
        submitted.where(F.col("target_day") <= F.lit(last_scorable_day)).select("run_id", "target_day").distinct()
    )
    pred = predicted_pairs(submitted, last_scorable_day)
    marked = pred.join(actual.withColumn("__hit", F.lit(1)), ["target_day", *PAIR], "left")
    per_run = marked.groupBy("run_id", "target_day").agg(
        F.count(F.lit(1)).alias("predicted"), F.sum(F.coalesce(F.col("__hit"), F.lit(0))).cast("bigint").alias("hits")
    )
    per_day = actual.groupBy("target_day").agg(F.count(F.lit(1)).alias("actual"))
    out = runs_days.join(per_run, ["run_id", "target_day"], "left").join(per_day, "target_day", "left")
    predicted = F.coalesce(F.col("predicted"), F.lit(0)).cast("bigint")
    act = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    p, r = safe_div(hits, predicted), safe_div(hits, act)
    return out.select(
        "run_id",
        "target_day",
        predicted.alias("predicted"),
        act.alias("actual"),
        hits.alias("hits"),
        p.alias("precision"),
        r.alias("recall"),
        f1(p, r).alias("f1"),
    )


def leaderboard(scores: DataFrame) -> DataFrame:
    """Per run: days scored, mean daily F1 and rank (1 + runs with a higher mean)."""
    per_run = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("days_scored"),
        F.avg(safe_div(F.lit(2) * F.col("hits"), F.col("predicted") + F.col("actual"))).alias("mean_f1"),
    )
    # One row per run reaches this window: the number of runs is small.
    w = Window.orderBy(F.col("mean_f1").desc())
    return per_run.withColumn("rank", F.rank().over(w).cast("int"))


def submission_pairs(submitted: DataFrame, run_id: str, target_day) -> DataFrame:
    """Distinct non-NULL pairs of one run and day, once each."""
    return (
        submitted.where((F.col("run_id") == F.lit(run_id)) & (F.col("target_day") == F.lit(target_day)))
        .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .select(*PAIR)
        .distinct()
    )


def votes(submitted: DataFrame) -> DataFrame:
    """Per target day and pair, the number of runs that list it."""
    named = submitted.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return named.groupBy("target_day", *PAIR).agg(F.countDistinct("run_id").alias("votes"))


def best_vote_minimum(submitted: DataFrame, actual: DataFrame, last_scorable_day) -> int:
    """The least number of votes whose pairs have the best mean F1 over the days that can be scored.

    All minimums are scored from one table of pairs and hits per day and vote count.  Means are compared at nine
    decimals and ties go to the smaller minimum.
    """
    past = submitted.where(F.col("target_day") <= F.lit(last_scorable_day))
    runs = submitted.agg(F.countDistinct("run_id")).first()[0]
    hit = F.sum(F.coalesce("hit", F.lit(0)))
    counts = votes(past).join(actual.withColumn("hit", F.lit(1)), ["target_day", *PAIR], "left").groupBy("target_day", "votes").agg(F.count("*").alias("n"), hit.alias("hits"))
    minimums = past.select("target_day").distinct().select("target_day", F.explode(F.sequence(F.lit(1), F.lit(max(runs, 1)))).alias("least"))
    # From here on there is a row per day and vote count.
    enough = minimums.join(counts.withColumnRenamed("target_day", "day"), (F.col("day") == F.col("target_day")) & (F.col("votes") >= F.col("least")), "left")
    sums = enough.groupBy("target_day", "least").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("predicted"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"))
    scored = sums.join(actual.groupBy("target_day").agg(F.count("*").alias("actual")), "target_day", "left")
    f1_of_day = safe_div(2 * F.col("hits"), F.col("predicted") + F.coalesce("actual", F.lit(0)))
    best = scored.groupBy("least").agg(F.round(F.avg(f1_of_day), 9).alias("f1")).orderBy(F.desc("f1"), "least").first()
    return best.least if best else 1


def compare_pairs_of_runs(submitted: DataFrame, actual: DataFrame, last_scorable_day) -> DataFrame:
    """Per target day and two runs: the difference of their F1 and its standard error over users.

    The error is the jackknife's: it tells how much the difference moves when any one user is left out of all
    three sets of pairs.  Pairs are counted per user first; each user's row then holds the counts of all runs, so
    runs are compared within a row and a user with very many pairs weighs no more than another.
    """
    dated = submitted.where((F.col("target_day") <= F.lit(last_scorable_day)) & F.col("run_id").isNotNull())
    hit = F.sum(F.coalesce("hit", F.lit(0)))
    marked = predicted_pairs(dated, last_scorable_day).join(actual.withColumn("hit", F.lit(1)), ["target_day", *PAIR], "left")
    of_run = marked.groupBy("target_day", "user_id", "run_id").agg(F.count("*").alias("predicted"), hit.alias("hits"))
    runs = F.map_from_entries(F.collect_list(F.struct("run_id", F.struct("predicted", "hits"))))
    of_user = of_run.groupBy("target_day", "user_id").agg(runs.alias("runs"))
    bought = actual.groupBy("target_day", "user_id").agg(F.count("*").alias("bought"))
    users = of_user.join(bought, ["target_day", "user_id"], "full").withColumn("bought", F.coalesce("bought", F.lit(0)))

    # A row per day and run, then per day and two runs.
    totals = dated.select("target_day", "run_id").distinct().join(
        of_run.groupBy("target_day", "run_id").agg(F.sum("predicted").alias("predicted"), F.sum("hits").alias("hits")), ["target_day", "run_id"], "left"
    ).join(bought.groupBy("target_day").agg(F.sum("bought").alias("all_bought")), "target_day", "left").fillna(0)
    one, other = (totals.select("target_day", "all_bought", *[F.col(c).alias(f"{c}_{side}") for c in ("run_id", "predicted", "hits")]) for side in "ab")
    both = one.join(other.drop("all_bought"), "target_day").where("run_id_a < run_id_b")

    def f1_of(side: str, without: bool) -> F.Column:
        hits, size = F.col(f"hits_{side}"), F.col(f"predicted_{side}") + F.col("all_bought")
        if without:
            own = F.col(f"own_{side}")
            hits = hits - F.coalesce(own["hits"], F.lit(0))
            size = size - F.coalesce(own["predicted"], F.lit(0)) - F.col("bought")
        return safe_div(2 * hits, size)

    own = [F.try_element_at("runs", F.col(f"run_id_{side}")).alias(f"own_{side}") for side in "ab"]
    left_out = users.join(bounded_broadcast(both), "target_day").select("*", *own).where("bought > 0 OR own_a IS NOT NULL OR own_b IS NOT NULL")
    spread = left_out.groupBy("target_day", "run_id_a", "run_id_b").agg(
        F.count("*").alias("users"), F.var_pop(f1_of("a", True) - f1_of("b", True)).alias("variance")
    )
    found = both.join(spread, ["target_day", "run_id_a", "run_id_b"], "left")
    users_seen = F.coalesce("users", F.lit(0))
    return found.select(
        "target_day",
        F.col("run_id_a").alias("run_a"),
        F.col("run_id_b").alias("run_b"),
        users_seen.cast("bigint").alias("users"),
        F.round(f1_of("a", False) - f1_of("b", False), 9).alias("difference"),
        F.when(users_seen > 0, F.round(F.sqrt((users_seen - 1) * F.col("variance")), 9)).otherwise(F.lit(0.0)).alias("std_error"),
    )
