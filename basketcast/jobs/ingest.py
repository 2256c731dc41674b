"""Jobs that parse delivered raw log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import events as ev
from ..plans.ingest import LogFileStore
from ..session import new_output_dir
from ..sources import log_files as lf
from ..sources import tables
from ..sources.versions import stored_table
from . import common
from .common import VALID_EVENTS_CTE


def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events from the raw log lines, bound by each file's header, stored by day."""
    store = LogFileStore(spark, new_output_dir(spark, "log_ingest"))
    store.load(tables.log_lines(spark, folder))
    return store.events()


def quarantine_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw log line the ingest rejects, with the first rule it breaks."""
    return lf.rejected_lines(lf.parse_lines(tables.log_lines(spark, folder)))


def backfill_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts with the gaps of the log filled from the delivered files; they replace the table ``filled_daily_counts``.

    Rejected lines of the files are stored with their reason.
    """
    store = LogFileStore(spark, new_output_dir(spark, "backfill"))
    store.load(tables.log_lines(spark, folder))
    delivered = ev.restrict_to_catalog(store.events(), common.items(spark, folder))
    filled = ev.backfilled_daily_counts(common.catalog_events(spark, folder), delivered)
    return stored_table(spark, "filled_daily_counts").replace_rows(filled, partition_by="time_day")


BACKFILL_DAILY_COUNTS_SQL = rf"""
WITH {VALID_EVENTS_CTE},
heads AS (
  SELECT file_name, list_transform(string_split(ltrim(line, chr(65279)), ','), lambda x: trim(x, E' \t\r')) AS names FROM log_lines WHERE line_no = 1
),
fields AS (
  SELECT names, list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: regexp_replace(trim(x, E' \t\r'), '^"(.*)"$', '\1')) AS f
  FROM log_lines JOIN heads USING (file_name) WHERE line_no != 1
),
named AS (
  SELECT {", ".join(f"f[list_position(names, '{c}')] AS {c}" for c in ("user_id", "item_id", "behavior_type", "time"))}
  FROM fields WHERE len(f) = len(names)
),
delivered AS (
  SELECT {", ".join(f"CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN try_cast({c} AS BIGINT) END AS {c}" for c in ("user_id", "item_id", "behavior_type"))},
    CASE WHEN regexp_matches(time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}$') THEN try_strptime(time, '%Y-%m-%d %H') END AS event_hour
  FROM named
),
both_sources AS (
  SELECT user_id, item_id, behavior_type, event_hour, 1 AS log, 0 AS file FROM cat
  UNION ALL
  SELECT user_id, item_id, behavior_type, event_hour, 0, 1 FROM delivered
  WHERE user_id IS NOT NULL AND behavior_type BETWEEN 1 AND 4 AND event_hour IS NOT NULL AND item_id IN (SELECT item_id FROM item_subset)
),
times AS (SELECT user_id, item_id, behavior_type, event_hour, sum(log) AS log, sum(file) AS file FROM both_sources GROUP BY ALL)
SELECT CAST(event_hour AS DATE) AS time_day, user_id, item_id,
  {", ".join(f"CAST(coalesce(sum(greatest(log, file)) FILTER (behavior_type = {k}), 0) AS BIGINT) AS type_{k}" for k in range(1, 5))},
  CAST(sum(greatest(log, file) - log) AS BIGINT) AS backfilled
FROM times GROUP BY ALL
"""
