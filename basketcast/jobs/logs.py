"""Jobs that clean, check and roll up the behaviour log.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs that store a table write it below the session's checkpoint
folder and return the stored table.  The ``*_SQL`` constants state each
result in DuckDB SQL over the same tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import events as ev
from ..session import new_output_dir
from ..sources import sinks
from ..sources.versions import stored_table
from . import common
from .common import DAILY_COUNTS_CTE, EVENT_HOUR_SQL, VALID_EVENTS_CTE


def clean_behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid events, stored partitioned by day; invalid rows quarantined.

    Invalid rows are written beside the clean table with the first rule they
    break, so they can be inspected and replayed.
    """
    behavior = common.behavior(spark, folder)
    out = new_output_dir(spark, "clean_behavior_log")
    sinks.write_parquet(ev.invalid_rows(behavior), f"{out}/quarantine")
    return sinks.write_and_read_parquet(spark, ev.clean_behavior_log(behavior), f"{out}/events", partition_by="time_day")


CLEAN_BEHAVIOR_LOG_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT user_id, item_id, behavior_type, user_geohash, item_category, event_hour, time_day, logged_at FROM valid
"""


def validate_behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each of nine data-quality rules, as a fixed report."""
    return ev.validate_behavior_log(common.behavior(spark, folder))


VALIDATE_BEHAVIOR_LOG_SQL = f"""
WITH p AS (SELECT *, {EVENT_HOUR_SQL} AS h FROM user_behavior),
c AS (
  SELECT
    count_if(item_id IS NULL) AS item_id_null,
    count_if(behavior_type IS NULL) AS behavior_type_null,
    count_if(behavior_type IS NOT NULL AND behavior_type NOT BETWEEN 1 AND 4) AS behavior_type_out_of_range,
    count_if(time IS NULL) AS time_null,
    count_if(time IS NOT NULL AND h IS NULL) AS time_unparsable,
    count_if(h IS NOT NULL AND length(time) <> 13) AS time_not_canonical,
    count_if(h IS NOT NULL AND (h < TIMESTAMP '2014-11-18 00:00:00' OR h > TIMESTAMP '2014-12-18 23:00:00')) AS time_outside_span,
    count_if(h IS NOT NULL AND logged_at < h) AS logged_before_event,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_behavior)) AS exact_copies
  FROM p
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR rule IN (item_id_null, behavior_type_null, behavior_type_out_of_range, time_null,
  time_unparsable, time_not_canonical, time_outside_span, logged_before_event, exact_copies))
"""


def profile_behavior_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the log: type, non-NULL values and the table's row count."""
    return ev.profile_table(common.behavior(spark, folder))


PROFILE_BEHAVIOR_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS data_type, CAST(count({name}) AS BIGINT) AS non_null, "
    "CAST(count(*) AS BIGINT) AS total_rows FROM user_behavior"
    for name, kind in [
        ("user_id", "bigint"),
        ("item_id", "bigint"),
        ("behavior_type", "int"),
        ("user_geohash", "string"),
        ("item_category", "bigint"),
        ("time", "string"),
        ("logged_at", "timestamp_ntz"),
    ]
)


def distinct_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalog item with its category and listing counts."""
    return ev.distinct_catalog_items(common.items(spark, folder))


DISTINCT_CATALOG_ITEMS_SQL = """
SELECT item_id, min(item_category) AS item_category, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(DISTINCT item_geohash) AS BIGINT) AS locations
FROM item_subset WHERE item_id IS NOT NULL GROUP BY item_id
"""


def restrict_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows on catalog items, as stored; they replace those in the table ``catalog_rows``."""
    rows = ev.raw_catalog_rows(common.behavior(spark, folder), common.items(spark, folder))
    return stored_table(spark, "catalog_rows").replace_rows(rows)


RESTRICT_TO_CATALOG_SQL = """
SELECT user_id, item_id, behavior_type, time FROM user_behavior
WHERE item_id IN (SELECT item_id FROM item_subset)
"""


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, item, behaviour, time text) of the log."""
    return ev.dedupe_events(common.behavior(spark, folder))


DEDUPE_EVENTS_SQL = "SELECT DISTINCT user_id, item_id, behavior_type, time FROM user_behavior"


def behavior_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog events with one 0/1 indicator column per behaviour code."""
    return ev.behavior_indicators(common.catalog_events(spark, folder))


BEHAVIOR_INDICATORS_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT user_id, item_id, event_hour, time_day,
  CAST(behavior_type = 1 AS INT) AS type_1, CAST(behavior_type = 2 AS INT) AS type_2,
  CAST(behavior_type = 3 AS INT) AS type_3, CAST(behavior_type = 4 AS INT) AS type_4
FROM cat
"""


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per (user, item, hour) of catalog events after removing repeated rows."""
    return ev.hourly_counts(common.behavior(spark, folder), common.items(spark, folder))


HOURLY_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, item_id, behavior_type, time FROM user_behavior),
p AS (SELECT *, {EVENT_HOUR_SQL} AS event_hour FROM d)
SELECT user_id, item_id, event_hour,
  CAST(count_if(behavior_type = 1) AS BIGINT) AS type_1, CAST(count_if(behavior_type = 2) AS BIGINT) AS type_2,
  CAST(count_if(behavior_type = 3) AS BIGINT) AS type_3, CAST(count_if(behavior_type = 4) AS BIGINT) AS type_4
FROM p
WHERE item_id IN (SELECT item_id FROM item_subset) AND behavior_type BETWEEN 1 AND 4
  AND event_hour IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id, item_id, event_hour
"""


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per (day, user, item); they replace those in the table ``daily_counts``, partitioned by day."""
    return stored_table(spark, "daily_counts").replace_rows(common.daily(spark, folder), partition_by="time_day")


DAILY_COUNTS_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}
SELECT * FROM daily
"""


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: logged rows, distinct rows and exact copies."""
    return ev.duplicate_rows_report(common.behavior(spark, folder))


DUPLICATE_ROWS_REPORT_SQL = f"""
WITH g AS (
  SELECT CAST({EVENT_HOUR_SQL} AS DATE) AS time_day, count(*) AS n
  FROM user_behavior
  GROUP BY user_id, item_id, behavior_type, user_geohash, item_category, time, logged_at
)
SELECT time_day, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS copies
FROM g GROUP BY time_day
"""


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: rows, rows logged more than two hours late, longest delay."""
    return ev.late_rows_report(common.behavior(spark, folder))


LATE_ROWS_REPORT_SQL = f"""
WITH p AS (SELECT logged_at, {EVENT_HOUR_SQL} AS h FROM user_behavior)
SELECT CAST(h AS DATE) AS time_day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(logged_at > h + INTERVAL 2 HOUR) AS BIGINT) AS late_rows,
  max(epoch_us(logged_at) - epoch_us(h)) / 3600000000.0 AS max_delay_hours
FROM p WHERE h IS NOT NULL GROUP BY 1
"""


def catalog_items_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog items that no valid event touches, with category and listings."""
    items = common.items(spark, folder)
    # Only catalog items matter, so the log is cut to them (broadcast semi
    # join) before the distinct; both sides of the anti join are then
    # bounded by the catalog's size.
    touched = ev.restrict_to_catalog(ev.valid_events(common.behavior(spark, folder)).select("item_id"), items).distinct()
    catalog = ev.distinct_catalog_items(items).select("item_id", "item_category", "listings")
    return catalog.join(touched, "item_id", "left_anti")


CATALOG_ITEMS_WITHOUT_EVENTS_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT item_id, min(item_category) AS item_category, CAST(count(*) AS BIGINT) AS listings
FROM item_subset
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM valid)
GROUP BY item_id
"""
