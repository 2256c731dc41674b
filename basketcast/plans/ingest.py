"""Rerunnable ingest of raw log files into a typed event table.

Accepted lines are appended to an event table partitioned by ``time_day``;
rejected lines go to a quarantine table with their reason.  Every row keeps
its (file_name, line_no) key, and a run first drops the lines whose key is
already stored, so loading a file twice - or rerunning after a stop part way
through a write - adds no rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators.joins import bounded_broadcast
from ..session import path_exists
from ..sources import log_files as lf
from ..sources.sinks import rebalanced

KEY = ["file_name", "line_no"]
EVENTS_SCHEMA = (
    "file_name STRING, line_no BIGINT, user_id BIGINT, item_id BIGINT, behavior_type INT, user_geohash STRING, "
    "item_category BIGINT, event_hour TIMESTAMP_NTZ, time_day DATE"
)
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING"


class LogFileStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.events_path = f"{path}/events"
        self.quarantine_path = f"{path}/quarantine"

    def _existing_keys(self, path: str, schema: str, files: DataFrame) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        stored = self.spark.read.schema(schema).parquet(path).select(*KEY)
        # Only the keys of the files in this batch are compared.
        return stored.join(bounded_broadcast(files), "file_name", "left_semi")

    def load(self, lines: DataFrame) -> None:
        """Parse ``lines`` and append the lines not stored yet."""
        # Parsed once, written twice (events and quarantine); released below.
        parsed = lf.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        files = lines.select("file_name").distinct()
        events = lf.accepted_events(parsed)
        rejected = lf.rejected_lines(parsed)
        seen = self._existing_keys(self.events_path, EVENTS_SCHEMA, files)
        if seen is not None:
            events = events.join(seen, KEY, "left_anti")
        seen_q = self._existing_keys(self.quarantine_path, QUARANTINE_SCHEMA, files)
        if seen_q is not None:
            rejected = rejected.join(seen_q, KEY, "left_anti")
        rebalanced(events, ["time_day"]).write.mode("append").partitionBy("time_day").parquet(self.events_path)
        rejected.write.mode("append").parquet(self.quarantine_path)
        parsed.unpersist()

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENTS_SCHEMA).parquet(self.events_path).select(*lf.INGEST_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path).select("file_name", "line_no", "line", "reason")
