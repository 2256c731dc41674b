"""Helpers shared by the tests: where the test tables are, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["user_behavior", "item_subset", "log_lines", "submitted_pairs", "behavior_kinds"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
