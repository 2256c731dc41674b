"""The command-line runner finds every job and writes its result to a new folder."""

from __future__ import annotations

import os
import tempfile

from basketcast import cli
from helpers import data_folder


def test_lists_the_jobs():
    jobs = cli.available_jobs()
    for name in ("training_table", "daily_counts", "forecast_short_window", "ingest_log_files", "evaluate_submission"):
        assert name in jobs


def test_runs_a_job_into_a_new_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "funnel")
    assert cli.main(["category_funnel", data_folder("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
