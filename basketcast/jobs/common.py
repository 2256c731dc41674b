"""Shared pieces of the named jobs: loading inputs and reference SQL fragments.

The SQL fragments state, in plain SQL over the raw tables, what the jobs'
event definitions are.  Tests run them with DuckDB against the same Parquet
files and compare with the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import events as ev
from ..sources import tables

# Event hour in SQL: the trimmed text must start with yyyy-MM-dd HH and be a real hour.
EVENT_HOUR_SQL = (
    "CASE WHEN regexp_matches(trim(time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}') "
    "THEN try_strptime(substr(trim(time), 1, 13), '%Y-%m-%d %H') END"
)

# Valid events (ids present, code 1-4, usable hour) and catalog events, as CTEs.
VALID_EVENTS_CTE = f"""
parsed AS (
  SELECT user_id, item_id, behavior_type, user_geohash, item_category, time, logged_at,
         {EVENT_HOUR_SQL} AS event_hour
  FROM user_behavior
),
valid AS (
  SELECT *, CAST(event_hour AS DATE) AS time_day FROM parsed
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    AND behavior_type BETWEEN 1 AND 4 AND event_hour IS NOT NULL
),
cat AS (
  SELECT * FROM valid WHERE item_id IN (SELECT item_id FROM item_subset)
)"""

# Daily counts of catalog events, as one more CTE after VALID_EVENTS_CTE.
DAILY_COUNTS_CTE = """
daily AS (
  SELECT time_day, user_id, item_id,
         CAST(count_if(behavior_type = 1) AS BIGINT) AS type_1,
         CAST(count_if(behavior_type = 2) AS BIGINT) AS type_2,
         CAST(count_if(behavior_type = 3) AS BIGINT) AS type_3,
         CAST(count_if(behavior_type = 4) AS BIGINT) AS type_4
  FROM cat GROUP BY time_day, user_id, item_id
)"""


def features_sql(prefix: str = "") -> str:
    """SQL select-list of t1..t9 over columns type_1..type_4 of ``prefix``."""
    p = prefix
    n1 = f"CAST({p}type_1 + {p}type_2 + {p}type_3 + {p}type_4 + 1 AS DOUBLE)"
    return ",\n".join(
        [
            f"CAST({p}type_1 AS DOUBLE) AS t1",
            f"CAST(2 * {p}type_2 AS DOUBLE) AS t2",
            f"CAST(2 * {p}type_3 AS DOUBLE) AS t3",
            f"CAST({p}type_4 AS DOUBLE) AS t4",
            f"CAST({p}type_1 + 2 * {p}type_2 + 3 * {p}type_3 - {p}type_4 AS DOUBLE) AS t5",
            f"({p}type_1 + 1) / {n1} AS t6",
            f"({p}type_2 + 1) / {n1} AS t7",
            f"({p}type_3 + 1) / {n1} AS t8",
            f"({p}type_4 + 1) / {n1} AS t9",
        ]
    )


def examples_sql(first_label: str, last_label: str, window: int = 3, cap: int | None = 20) -> str:
    """CTE ``ex``: labelled examples for label days in [first_label, last_label]."""
    cap_sql = f"AND w.type_4 < {cap}" if cap is not None else ""
    return f"""
labels AS (
  SELECT d::DATE AS label_day FROM generate_series(DATE '{first_label}', DATE '{last_label}', INTERVAL 1 DAY) t(d)
),
win AS (
  SELECT l.label_day, d.user_id, d.item_id,
         CAST(sum(d.type_1) AS BIGINT) AS type_1, CAST(sum(d.type_2) AS BIGINT) AS type_2,
         CAST(sum(d.type_3) AS BIGINT) AS type_3, CAST(sum(d.type_4) AS BIGINT) AS type_4
  FROM labels l JOIN daily d
    ON d.time_day >= l.label_day - INTERVAL {window} DAY AND d.time_day < l.label_day
  GROUP BY l.label_day, d.user_id, d.item_id
),
ex AS (
  SELECT w.label_day, w.user_id, w.item_id, w.type_1, w.type_2, w.type_3, w.type_4,
         CAST(coalesce(d.type_4, 0) AS BIGINT) AS next_day_purchases,
         CASE WHEN coalesce(d.type_4, 0) > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
  FROM win w LEFT JOIN daily d
    ON d.time_day = w.label_day AND d.user_id = w.user_id AND d.item_id = w.item_id
  WHERE TRUE {cap_sql}
)"""


def behavior(spark: SparkSession, folder: str) -> DataFrame:
    return tables.user_behavior(spark, folder)


def items(spark: SparkSession, folder: str) -> DataFrame:
    return tables.item_subset(spark, folder)


def catalog_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.catalog_events(behavior(spark, folder), items(spark, folder))


def daily(spark: SparkSession, folder: str) -> DataFrame:
    return ev.daily_counts(catalog_events(spark, folder))
