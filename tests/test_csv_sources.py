"""CSV readers bind by header name, ignore extra columns and turn bad cells into NULL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from basketcast.jobs.files import text_examples
from basketcast.sources import csv_tables


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write(text)
    return folder


def test_behavior_csv_binds_by_name(spark):
    # Made-up log lines with an extra column and a different column order.
    path = _write("time,client,item_id,behavior_type,user_id\n2014-12-01 08,app,10,4,1\n2014-12-01 09,,x,2,2\n")
    rows = sorted(csv_tables.read_behavior_csv(spark, path).collect())
    assert [tuple(r) for r in rows] == [(1, 10, 4, "2014-12-01 08"), (2, None, 2, "2014-12-01 09")]


def test_stage_csv_ignores_leading_index_column(spark):
    path = _write(",time_day,user_id,item_id,type_1,type_2,type_3,type_4\n0,2014-12-01,1,10,3,0,1,0\n")
    row = csv_tables.read_stage_csv(spark, path, csv_tables.DAILY_STAGE_SCHEMA).first()
    assert tuple(row) == (dt.date(2014, 12, 1), 1, 10, 3, 0, 1, 0)


def test_text_csv_converts_numbers_leniently(spark):
    path = _write("user_id,t1,t5\n1, 3.0,-1\n2,abc,\n")
    rows = sorted(csv_tables.read_text_csv(spark, path, ["t1", "t5"]).collect())
    assert [tuple(r) for r in rows] == [("1", 3.0, -1.0), ("2", None, None)]


def test_text_examples_drop_incomplete_rows_and_index_labels(spark):
    head = "user_id,item_id,type_1,type_2,type_3,type_4,label\n"
    path = _write(head + "1,10, 3.0 ,1,0,0,1.0\n2,10,NaN,1,0,0,0.0\n3,10,,1,0,0,0.0\n4,10,1,0,0,20,0.0\n5,10,1,0,0,1,0.0\n")
    rows = {r["user_id"]: r for r in text_examples(spark, path).collect()}
    assert rows.keys() == {1, 5}
    assert (rows[1]["t1"], rows[1]["t2"], rows[1]["t5"], rows[1]["t6"]) == (3.0, 2.0, 5.0, 0.8)
    assert (rows[5]["label_index"], rows[1]["label_index"]) == (0.0, 1.0)


def test_missing_column_is_an_error(spark):
    path = _write("user_id,item_id\n1,2\n")
    with pytest.raises(ValueError):
        csv_tables.read_behavior_csv(spark, path)


def test_stage_csv_never_overwrites(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "stage")
    df = spark.createDataFrame([(1,)], "x int")
    csv_tables.write_stage_csv(df, path)
    with pytest.raises(Exception):
        csv_tables.write_stage_csv(df, path)
