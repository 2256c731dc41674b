"""Raw log ingest against a line-by-line Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from basketcast.jobs import ingest
from basketcast.plans.ingest import LogFileStore
from basketcast.session import new_output_dir
from basketcast.sources import log_files as lf
from helpers import data_folder

INT = re.compile(r"[+-]?[0-9]+")
HOUR = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}")


def _int(v):
    if v is None or not INT.fullmatch(v):
        return None
    n = int(v)
    return n if -(2**63) <= n < 2**63 else None


def _hour(v):
    if v is None or not HOUR.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H")
    except ValueError:
        return None


def _clean(field):
    t = field.strip()
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1]
    return t if t != "" else None


def read_line_by_line(lines):
    """Accepted rows, rejected (key, reason) and skipped keys, read line by line."""
    heads = {}
    for f, n, line in lines:
        if n == 1:
            h = line[1:] if line.startswith("﻿") else line
            heads[f] = (h.strip(), [x.strip() for x in h.strip().split(",")])
    accepted, rejected, skipped = {}, {}, set()
    for f, n, line in lines:
        text, names = heads[f]
        nobom = line[1:] if line.startswith("﻿") else line
        if n == 1 or line.strip() == "" or nobom.strip() == text:
            skipped.add((f, n))
            continue
        body = line[:-1] if line.endswith("\r") else line
        fields = [_clean(x) for x in body.split(",")]
        val = {c: (fields[names.index(c)] if c in names and names.index(c) < len(fields) else None) for c in lf.EVENT_COLUMNS}
        uid, iid, bt, hour = _int(val["user_id"]), _int(val["item_id"]), _int(val["behavior_type"]), _hour(val["time"])
        if len(fields) != len(names):
            rejected[(f, n)] = "field_count"
        elif uid is None:
            rejected[(f, n)] = "user_id"
        elif iid is None:
            rejected[(f, n)] = "item_id"
        elif bt is None or not 1 <= bt <= 4:
            rejected[(f, n)] = "behavior_type"
        elif hour is None:
            rejected[(f, n)] = "time"
        else:
            accepted[(f, n)] = (uid, iid, bt, val["user_geohash"], _int(val["item_category"]), hour, hour.date())
    return accepted, rejected, skipped


def _lines(folder):
    path = os.path.join(folder, "log_lines.parquet")
    return duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_line_by_line_reading(spark, folder):
    path = data_folder(folder)
    lines = _lines(path)
    accepted, rejected, skipped = read_line_by_line(lines)
    got = {
        (r.file_name, r.line_no): (r.user_id, r.item_id, r.behavior_type, r.user_geohash, r.item_category, r.event_hour, r.time_day)
        for r in ingest.ingest_log_files(spark, path).collect()
    }
    assert got == accepted
    got_rej = {(r.file_name, r.line_no): r.reason for r in ingest.quarantine_log_lines(spark, path).collect()}
    assert got_rej == rejected
    # Every line is accepted, rejected or skipped, exactly once.
    assert len(accepted) + len(rejected) + len(skipped) == len(lines)
    assert not (set(accepted) & set(rejected))


def test_rerun_adds_no_rows(spark):
    from basketcast.sources import tables

    path = data_folder("sf0.01")
    store = LogFileStore(spark, new_output_dir(spark, "ingest-test"))
    lines = tables.log_lines(spark, path)
    store.load(lines)
    first = store.events().count(), store.quarantine().count()
    store.load(lines)
    one_file = lines.where(lines.file_name == lines.select("file_name").first()[0])
    store.load(one_file)
    assert (store.events().count(), store.quarantine().count()) == first


def test_column_order_does_not_change_values(spark):
    # Two made-up files holding the same events with columns in different orders.
    rows = [
        ("a.csv", 1, "user_id,item_id,behavior_type,time"),
        ("a.csv", 2, "1,10,4,2014-12-01 08"),
        ("b.csv", 1, "﻿time , behavior_type,item_category,item_id,user_id"),
        ("b.csv", 2, '2014-12-01 08,4,,"10",1\r'),
        ("b.csv", 3, "time , behavior_type,item_category,item_id,user_id  "),
        ("b.csv", 4, "   "),
        ("b.csv", 5, "2014-12-01 08,cart,,10,1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = lf.parse_lines(lines)
    got = {(r.file_name, r.line_no): (r.user_id, r.item_id, r.behavior_type, r.event_hour, r.reason) for r in parsed.collect()}
    hour = dt.datetime(2014, 12, 1, 8)
    assert got == {
        ("a.csv", 2): (1, 10, 4, hour, None),
        ("b.csv", 2): (1, 10, 4, hour, None),
        ("b.csv", 5): (1, 10, None, hour, "behavior_type"),
    }
