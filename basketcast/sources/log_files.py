"""Ingest of raw behaviour log files delivered as text lines.

Files arrive with a header line naming their columns, in an order that varies
between files.  Each file's header is parsed once and joined to its lines, and
values are bound by column *name* with ``array_position`` on the header, so a
reordered file yields the same values.  The rest is column expressions: no
Python runs per line.

Line handling:

* line 1 is the header: a leading U+FEFF is dropped, names are split on commas
  and trimmed;
* skipped: line 1, lines empty after trimming, and copies of the header;
* other lines: one trailing carriage return is dropped, fields are split on
  commas, trimmed and unquoted from one pair of double quotes; an empty field
  is NULL;
* a line is accepted when its field count equals the header's, user_id and
  item_id are integers, behavior_type is an integer 1-4 and time is a real
  hour written ``yyyy-MM-dd HH``; otherwise it is rejected with the first
  failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import event_hour
from ..operators.joins import bounded_broadcast

BOM = "﻿"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}$"
REJECT_ORDER = ["field_count", "user_id", "item_id", "behavior_type", "time"]
EVENT_COLUMNS = ["user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time"]

# Header lines are one per file; above this many files the join is shuffled.
MAX_BROADCAST_FILES = 1_000_000


def _strip(c: Column) -> Column:
    """Trim leading and trailing whitespace (spaces, tabs, carriage returns)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _no_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BOM, "")


def _as_long(c: Column) -> Column:
    """The text as BIGINT when it is an integer that fits, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text (BOM removed, trimmed) and column names."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", _strip(_no_bom(F.col("line"))).alias("header")
    )
    names = F.transform(F.split(F.col("header"), ",", -1), lambda x: _strip(x))
    return head.withColumn("names", names)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped data line with bound values and its first failing check.

    Output: file_name, line_no, line, the six event values, event_hour,
    time_day and reason (NULL for accepted lines).
    """
    heads = bounded_broadcast(headers(lines), MAX_BROADCAST_FILES)
    body = lines.where(F.col("line_no") != 1).join(heads, "file_name")
    stripped = _strip(F.col("line"))
    body = body.where((stripped != F.lit("")) & (_strip(_no_bom(F.col("line"))) != F.col("header")))
    text = F.regexp_replace(F.col("line"), "\r$", "")
    # One pass per field: trim, then drop one pair of surrounding quotes.
    fields = F.transform(F.split(text, ",", -1), lambda x: F.regexp_replace(_strip(x), '^"(.*)"$', "$1"))
    body = body.select("file_name", "line_no", "line", "names", fields.alias("__fields"))

    def value(name: str) -> Column:
        pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
        v = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))
        return F.when(v != F.lit(""), v)

    bound = body.select(
        "file_name",
        "line_no",
        "line",
        (F.size("__fields") == F.size("names")).alias("__count_ok"),
        *[value(c).alias(f"__{c}") for c in EVENT_COLUMNS],
    )
    t = F.col("__time")
    typed = bound.select(
        "file_name",
        "line_no",
        "line",
        "__count_ok",
        _as_long(F.col("__user_id")).alias("user_id"),
        _as_long(F.col("__item_id")).alias("item_id"),
        _as_long(F.col("__behavior_type")).alias("__bt"),
        F.col("__user_geohash").alias("user_geohash"),
        _as_long(F.col("__item_category")).alias("item_category"),
        F.when(t.rlike(HOUR_PATTERN), event_hour(t)).alias("event_hour"),
    )
    bt = F.col("__bt")
    reason = (
        F.when(~F.col("__count_ok"), F.lit("field_count"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("item_id").isNull(), F.lit("item_id"))
        .when(bt.isNull() | ~bt.between(1, 4), F.lit("behavior_type"))
        .when(F.col("event_hour").isNull(), F.lit("time"))
    )
    return typed.select(
        "file_name",
        "line_no",
        "line",
        "user_id",
        "item_id",
        F.when(bt.between(1, 4), bt.cast("int")).alias("behavior_type"),
        "user_geohash",
        "item_category",
        "event_hour",
        F.to_date("event_hour").alias("time_day"),
        reason.alias("reason"),
    )


INGEST_COLUMNS = [
    "file_name",
    "line_no",
    "user_id",
    "item_id",
    "behavior_type",
    "user_geohash",
    "item_category",
    "event_hour",
    "time_day",
]


def accepted_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
