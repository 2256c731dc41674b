"""Cleaning the behaviour log and rolling it up into counts.

Vocabulary used throughout the library:

* *valid event*   - a log row with user and item ids, a behaviour code 1-4 and
  a ``time`` whose trimmed text starts with a real hour ``yyyy-MM-dd HH``;
* *catalog event* - a valid event on an item of the target item subset;
* *daily counts*  - behaviour counts per (day, user, item), the stored table
  every window job reads.

Repeated log rows are real traffic and count every time, except where a job
removes them on purpose (``dedupe_events``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import event_hour, is_canonical
from .joins import semi_join_small

PAIR = ["user_id", "item_id"]
BEHAVIORS = (1, 2, 3, 4)
PURCHASE = 4
COUNT_COLUMNS = [f"type_{k}" for k in BEHAVIORS]

# Reasons a log row is set aside, in the order they are checked.
INVALID_REASONS = ["user_id_null", "item_id_null", "behavior_type_invalid", "time_invalid"]


def valid_behavior(col: str = "behavior_type") -> Column:
    return F.col(col).isNotNull() & F.col(col).between(1, 4)


def with_event_time(df: DataFrame) -> DataFrame:
    """Append ``event_hour`` (parsed hour or NULL) and ``time_day`` (its date)."""
    return df.withColumn("event_hour", event_hour("time")).withColumn(
        "time_day", F.to_date(F.col("event_hour"))
    )


def invalid_reason() -> Column:
    """First rule a log row breaks, or NULL for a valid row (needs ``event_hour``)."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("user_id_null"))
        .when(F.col("item_id").isNull(), F.lit("item_id_null"))
        .when(~valid_behavior(), F.lit("behavior_type_invalid"))
        .when(F.col("event_hour").isNull(), F.lit("time_invalid"))
    )


def valid_events(behavior: DataFrame) -> DataFrame:
    """Valid events with parsed ``event_hour`` and ``time_day``; repeats kept."""
    return with_event_time(behavior).where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & valid_behavior()
        & F.col("event_hour").isNotNull()
    )


def invalid_rows(behavior: DataFrame) -> DataFrame:
    """The rows ``valid_events`` drops, each with the first rule it breaks."""
    return (
        with_event_time(behavior)
        .withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .drop("event_hour", "time_day")
    )


CLEAN_COLUMNS = [
    "user_id",
    "item_id",
    "behavior_type",
    "user_geohash",
    "item_category",
    "event_hour",
    "time_day",
    "logged_at",
]


def clean_behavior_log(behavior: DataFrame) -> DataFrame:
    """Typed valid events in a fixed column order (the clean log table)."""
    return valid_events(behavior).select(*CLEAN_COLUMNS)


def catalog_item_ids(item_subset: DataFrame) -> DataFrame:
    """One row per catalog item id; listing repeats collapse."""
    return item_subset.select("item_id").where(F.col("item_id").isNotNull()).distinct()


def restrict_to_catalog(df: DataFrame, item_subset: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``item_id`` is a catalog item (semi join, no multiplication)."""
    return semi_join_small(df, catalog_item_ids(item_subset), "item_id").select(*df.columns)


def catalog_events(behavior: DataFrame, item_subset: DataFrame) -> DataFrame:
    """Valid events on catalog items, repeats kept."""
    return restrict_to_catalog(valid_events(behavior), item_subset)


def raw_catalog_rows(behavior: DataFrame, item_subset: DataFrame) -> DataFrame:
    """Log rows on catalog items with no other check, four columns as stored."""
    return restrict_to_catalog(behavior.select("user_id", "item_id", "behavior_type", "time"), item_subset)


def dedupe_events(behavior: DataFrame) -> DataFrame:
    """Distinct (user, item, behaviour, time text); NULLs compare equal."""
    return behavior.select("user_id", "item_id", "behavior_type", "time").distinct()


def indicator_columns(code_col: str = "behavior_type") -> list[Column]:
    """type_1..type_4: 1 where the behaviour code equals k, else 0."""
    return [
        F.when(F.col(code_col) == F.lit(k), F.lit(1)).otherwise(F.lit(0)).alias(f"type_{k}")
        for k in BEHAVIORS
    ]


def behavior_indicators(events: DataFrame) -> DataFrame:
    """One row per event with its four behaviour indicators."""
    return events.select("user_id", "item_id", "event_hour", "time_day", *indicator_columns())


def count_columns(code_col: str = "behavior_type") -> list[Column]:
    """Aggregates type_1..type_4: number of rows with each behaviour code."""
    return [
        F.sum(F.when(F.col(code_col) == F.lit(k), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(f"type_{k}")
        for k in BEHAVIORS
    ]


def hourly_counts(behavior: DataFrame, item_subset: DataFrame) -> DataFrame:
    """Counts per (user, item, hour) after removing repeated log rows."""
    deduped = dedupe_events(behavior)
    events = catalog_events(deduped, item_subset)
    return events.groupBy("user_id", "item_id", "event_hour").agg(*count_columns())


def daily_counts(events: DataFrame) -> DataFrame:
    """Counts per (day, user, item) from events carrying ``time_day``."""
    return events.groupBy("time_day", "user_id", "item_id").agg(*count_columns())


def distinct_catalog_items(item_subset: DataFrame) -> DataFrame:
    """One row per catalog item: smallest category, listing rows, distinct locations."""
    return (
        item_subset.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.min("item_category").alias("item_category"),
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("item_geohash").alias("locations"),
        )
    )


# Data-quality rules of the behaviour log, in report order.
VALIDATION_RULES = [
    "item_id_null",
    "behavior_type_null",
    "behavior_type_out_of_range",
    "time_null",
    "time_unparsable",
    "time_not_canonical",
    "time_outside_span",
    "logged_before_event",
    "exact_copies",
]

LOG_SPAN_START = "2014-11-18 00:00:00"
LOG_SPAN_END = "2014-12-18 23:00:00"


def validate_behavior_log(
    behavior: DataFrame, span_start: str = LOG_SPAN_START, span_end: str = LOG_SPAN_END
) -> DataFrame:
    """Rows breaking each data-quality rule, nine rows, zeros included.

    One aggregation: rows are first grouped on all columns (which also yields
    the number of distinct rows), then every rule is a weighted count over the
    groups, since each rule depends only on the row's values.
    """
    cols = behavior.columns
    groups = behavior.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    hour = event_hour("time")
    bt = F.col("behavior_type")
    start = F.lit(span_start).cast("timestamp_ntz")
    end = F.lit(span_end).cast("timestamp_ntz")
    rules = {
        "item_id_null": F.col("item_id").isNull(),
        "behavior_type_null": bt.isNull(),
        "behavior_type_out_of_range": bt.isNotNull() & ~bt.between(1, 4),
        "time_null": F.col("time").isNull(),
        "time_unparsable": F.col("time").isNotNull() & hour.isNull(),
        "time_not_canonical": hour.isNotNull() & ~is_canonical("time"),
        "time_outside_span": hour.isNotNull() & ((hour < start) | (hour > end)),
        "logged_before_event": hour.isNotNull() & (F.col("logged_at") < hour),
    }
    aggs = [
        F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))).cast("bigint").alias(name)
        for name, cond in rules.items()
    ]
    aggs.append((F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("exact_copies"))
    wide = groups.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows")) for r in VALIDATION_RULES])
        ).alias("r")
    )
    return stacked.select("r.rule", "r.rows")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-NULL values and the table's row count."""
    types = dict(df.dtypes)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(c).cast("bigint").alias("non_null"))
        for c in df.columns
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e"), F.col("__rows").alias("total_rows")).select(
        "e.column_name", "e.data_type", "e.non_null", "total_rows"
    )


def duplicate_rows_report(behavior: DataFrame) -> DataFrame:
    """Per event day (NULL for unusable times): rows, distinct rows and copies."""
    groups = behavior.groupBy(*behavior.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        groups.withColumn("time_day", F.to_date(event_hour("time")))
        .groupBy("time_day")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("copies", F.col("rows") - F.col("distinct_rows"))
    )


def late_rows_report(behavior: DataFrame, allowed_hours: int = 2) -> DataFrame:
    """Per event day: rows, rows logged over ``allowed_hours`` after the hour began, longest delay."""
    ev = with_event_time(behavior.select("time", "logged_at")).where(F.col("event_hour").isNotNull())
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_hour"), F.col("logged_at"))
    deadline = F.col("event_hour") + F.make_interval(hours=F.lit(allowed_hours))
    return ev.groupBy("time_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("logged_at") > deadline, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("late_rows"),
        (F.max(delay_us).cast("double") / F.lit(3.6e9)).alias("max_delay_hours"),
    )


def changed_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows (day, pair) whose daily counts differ between two versions, with both versions' counts.

    ``change`` is ``added`` where the old version lacks the row and ``changed`` otherwise; a missing row counts zero.
    """
    keys = ["time_day", *PAIR]
    before = old.select(*keys, *[F.col(c).alias(f"old_{c[-1]}") for c in COUNT_COLUMNS], F.lit(True).alias("known"))
    after = new.select(*keys, *[F.col(c).alias(f"new_{c[-1]}") for c in COUNT_COLUMNS])
    sides = [[f"{side}_{k}" for k in BEHAVIORS] for side in ("old", "new")]
    both = before.join(after, keys, "full").fillna(0, [c for side in sides for c in side])
    differs = F.struct(*sides[0]).cast("struct<a:bigint,b:bigint,c:bigint,d:bigint>") != F.struct(*sides[1]).cast("struct<a:bigint,b:bigint,c:bigint,d:bigint>")
    change = F.when(F.col("known"), "changed").otherwise("added")
    return both.where(differs).select(*keys, change.alias("change"), *sides[0], *sides[1])


def backfilled_daily_counts(logged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Daily counts of events that the log or the delivered files hold, and how many the log alone lacks.

    An event that both hold counts once: each (user, item, behaviour, hour) occurs as often as in the source that has
    it more often.
    """
    event = ["time_day", *PAIR, "behavior_type", "event_hour"]
    both = logged.select(*event, F.lit(1).alias("log"), F.lit(0).alias("file")).unionByName(
        delivered.select(*event, F.lit(0).alias("log"), F.lit(1).alias("file"))
    )
    times = both.groupBy(*event).agg(F.sum("log").alias("log"), F.sum("file").alias("file"))
    n = F.greatest("log", "file")
    counts = [F.sum(F.when(F.col("behavior_type") == k, n).otherwise(F.lit(0))).alias(f"type_{k}") for k in BEHAVIORS]
    return times.groupBy("time_day", *PAIR).agg(*counts, F.sum(n - F.col("log")).alias("backfilled"))
