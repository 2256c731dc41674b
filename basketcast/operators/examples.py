"""Labelled and unlabelled examples built from daily counts.

An *example* is a (user, item) pair active in the ``window`` days before a
label day D.  Its counts c1..c4 sum the pair's daily counts over D-window..D-1
and ``next_day_purchases`` is its purchase count on D.  Pairs first seen on D
have no example: they have no history to learn from.

All label days are built in one pass.  Each daily row at day d is copied to
the label days it informs (d+1..d+window as window data, d itself as label
data), then a single aggregation on (label_day, user, item) produces counts
and labels together.  This needs one shuffle whatever the number of label days
and never joins windows to labels, so a pair's label cannot leak into its
features: the label sum only reads copies with offset 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import feature_columns
from .events import COUNT_COLUMNS, PAIR

TRAINING_PURCHASE_CAP = 20
SCORING_PURCHASE_CAP = 5


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def day_range(first, last) -> list[dt.date]:
    """All days from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def _date_lits(days: Iterable) -> list:
    return [F.lit(as_date(d)) for d in days]


def pair_label_day_stats(daily: DataFrame, label_days: Iterable, window: int) -> DataFrame:
    """Per label day and pair: window counts, label-day purchases and activity flags.

    Output: label_day, user_id, item_id, type_1..type_4 (window sums),
    next_day_purchases, active (any window event), seen (any label-day event).
    One row per label day and pair active in its window or on the day itself.
    """
    days = sorted({as_date(d) for d in label_days})
    lo = days[0] - dt.timedelta(days=window)
    hi = days[-1]
    # Prune to the days any label day reads; on a table partitioned by
    # time_day this is partition pruning.
    src = daily.where(F.col("time_day").between(F.lit(lo), F.lit(hi)))
    copies = src.select(
        "user_id",
        "item_id",
        *COUNT_COLUMNS,
        F.explode(F.sequence(F.lit(0), F.lit(window))).alias("offset"),
        F.col("time_day"),
    ).withColumn("label_day", F.date_add(F.col("time_day"), F.col("offset")))
    copies = copies.where(F.col("label_day").isin(*_date_lits(days)))
    in_window = F.col("offset") > 0
    return copies.groupBy("label_day", *PAIR).agg(
        *[F.sum(F.when(in_window, F.col(c)).otherwise(F.lit(0))).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.sum(F.when(~in_window, F.col("type_4")).otherwise(F.lit(0))).cast("bigint").alias("next_day_purchases"),
        F.max(in_window).alias("active"),
        F.max(~in_window).alias("seen"),
    )


def window_examples(
    daily: DataFrame,
    label_days: Iterable,
    window: int,
    purchase_cap: int | None = TRAINING_PURCHASE_CAP,
) -> DataFrame:
    """Counts over each label day's window plus the label-day purchase count.

    Output: label_day, user_id, item_id, type_1..type_4, next_day_purchases.
    One row per label day and pair with a window event and fewer than
    ``purchase_cap`` window purchases (no cap when ``None``).
    """
    out = pair_label_day_stats(daily, label_days, window).where(F.col("active"))
    if purchase_cap is not None:
        out = out.where(F.col("type_4") < F.lit(purchase_cap))
    return out.drop("active", "seen")


def label_day_frame(spark, first, last) -> DataFrame:
    """One row per day from ``first`` to ``last`` (column ``label_day``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(first)), F.lit(as_date(last)), F.expr("INTERVAL 1 DAY"))).alias("label_day")
    )


def with_label(df: DataFrame) -> DataFrame:
    """label = 1.0 when next_day_purchases > 0, else 0.0 (also when missing)."""
    return df.withColumn(
        "label",
        F.when(F.coalesce(F.col("next_day_purchases"), F.lit(0)) > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


EXAMPLE_COLUMNS = ["label_day", "user_id", "item_id", *COUNT_COLUMNS, "next_day_purchases", "label"]


def labelled_examples(daily: DataFrame, label_days: Iterable, window: int = 3, purchase_cap: int | None = TRAINING_PURCHASE_CAP) -> DataFrame:
    """Examples with counts, label-day purchases and label (no features)."""
    return with_label(window_examples(daily, label_days, window, purchase_cap)).select(*EXAMPLE_COLUMNS)


def training_features(daily: DataFrame, label_days: Iterable, window: int = 3, purchase_cap: int | None = TRAINING_PURCHASE_CAP) -> DataFrame:
    """Labelled examples with the nine features t1..t9."""
    ex = labelled_examples(daily, label_days, window, purchase_cap)
    return ex.select("*", *feature_columns())


def scoring_features(daily: DataFrame, target_day, window: int = 3, purchase_cap: int | None = SCORING_PURCHASE_CAP) -> DataFrame:
    """Unlabelled features of pairs active in the ``window`` days before ``target_day``."""
    last = as_date(target_day) - dt.timedelta(days=1)
    first = as_date(target_day) - dt.timedelta(days=window)
    src = daily.where(F.col("time_day").between(F.lit(first), F.lit(last)))
    agg = src.groupBy(*PAIR).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    if purchase_cap is not None:
        agg = agg.where(F.col("type_4") < F.lit(purchase_cap))
    return agg.select("*", *feature_columns())


def window_counts(daily: DataFrame, label_day, window: int = 3) -> DataFrame:
    """Total counts per pair over the ``window`` days before ``label_day`` (no cap)."""
    d = as_date(label_day)
    src = daily.where(F.col("time_day").between(F.lit(d - dt.timedelta(days=window)), F.lit(d - dt.timedelta(days=1))))
    return src.groupBy(*PAIR).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]).select(
        F.lit(d).alias("label_day"), *PAIR, *COUNT_COLUMNS
    )


def label_day_purchases(daily: DataFrame, label_day) -> DataFrame:
    """Purchases per pair active on ``label_day``, zeros included."""
    d = as_date(label_day)
    return (
        daily.where(F.col("time_day") == F.lit(d))
        .groupBy(*PAIR)
        .agg(F.sum("type_4").cast("bigint").alias("purchases"))
    )


def daily_training_rows(daily: DataFrame, label_days: Iterable, window: int = 3) -> DataFrame:
    """Day-grain labelled rows: each active window day of a pair keeps its own counts.

    A day inside two label days' windows appears once per label day.  The
    label-day purchase total is attached with a window sum over
    (label_day, user, item) instead of a join.
    """
    days = sorted({as_date(d) for d in label_days})
    lo = days[0] - dt.timedelta(days=window)
    src = daily.where(F.col("time_day").between(F.lit(lo), F.lit(days[-1])))
    copies = src.select(
        "time_day",
        "user_id",
        "item_id",
        *COUNT_COLUMNS,
        F.explode(F.sequence(F.lit(0), F.lit(window))).alias("offset"),
    ).withColumn("label_day", F.date_add(F.col("time_day"), F.col("offset")))
    copies = copies.where(F.col("label_day").isin(*_date_lits(days)))
    w = Window.partitionBy("label_day", *PAIR)
    labelled = copies.withColumn(
        "next_day_purchases",
        F.sum(F.when(F.col("offset") == 0, F.col("type_4")).otherwise(F.lit(0))).over(w).cast("bigint"),
    ).where(F.col("offset") > 0)
    return with_label(labelled).select(
        "label_day", "time_day", *PAIR, *COUNT_COLUMNS, "next_day_purchases", "label"
    )


def event_flags(catalog_rows: DataFrame, first_day: str, last_day: str, label_day: str) -> DataFrame:
    """Flag each window row by whether its pair buys on ``label_day``.

    ``catalog_rows`` are raw catalog log rows (user_id, item_id, behavior_type,
    time).  Days are the first ten characters of ``time`` compared as text.
    A window row whose pair makes n purchases on the label day yields n rows
    with flag 1; a row whose pair makes none yields one row with flag 0.  The
    purchases are counted per pair first, so the join is many-to-one and the
    n copies come from a narrow ``explode``.
    """
    day = F.substring(F.col("time"), 1, 10)
    window_rows = catalog_rows.where(day.between(F.lit(first_day), F.lit(last_day))).select(*PAIR)
    purchases = (
        catalog_rows.where((day == F.lit(label_day)) & (F.col("behavior_type") == F.lit(4)))
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = window_rows.join(purchases, PAIR, "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.select(
        *PAIR,
        F.explode(
            F.when(n > 0, F.array_repeat(F.lit(1), n.cast("int"))).otherwise(F.array(F.lit(0)))
        ).alias("flag"),
    ).select(*PAIR, F.col("flag").cast("int").alias("flag"))
