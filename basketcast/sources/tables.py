"""Typed readers for the behaviour log tables stored as Parquet.

Every table has one fixed schema; readers select columns by name so that
Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

ITEM_SUBSET_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SUBMITTED_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("target_day", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
    ]
)

BEHAVIOR_KINDS_SCHEMA = T.StructType(
    [
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("kind", T.StringType()),
    ]
)

SCHEMAS = {
    "user_behavior": USER_BEHAVIOR_SCHEMA,
    "item_subset": ITEM_SUBSET_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "submitted_pairs": SUBMITTED_PAIRS_SCHEMA,
    "behavior_kinds": BEHAVIOR_KINDS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    sep = "" if folder.endswith("/") else "/"
    return f"{folder}{sep}{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_behavior")


def item_subset(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_subset")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def submitted_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submitted_pairs")


def behavior_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behavior_kinds")
