"""Run one named job from the command line and store its result.

    spark-submit --py-files basketcast.zip basketcast/cli.py <job> <tables folder> <output folder> [--format parquet|csv]
    python -m basketcast <job> <tables folder> <output folder>

``--list`` prints the job names.  The session is the one spark-submit (or the
local default) provides; results are written to a new output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from basketcast.jobs import context, evaluation, files, forecasts, ingest, logs, reports, submissions, training

JOB_MODULES = [logs, training, evaluation, reports, submissions, context, ingest, forecasts, files]


def available_jobs() -> dict:
    """Every public ``job(spark, folder)`` function of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a basketcast job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder or not args.output:
        parser.error(f"need a job name ({', '.join(sorted(jobs))}), a tables folder and an output folder")
    builder = SparkSession.builder.appName(f"basketcast-{args.job}")
    if not SparkConf().contains("spark.master"):
        # Not launched by spark-submit: run on this machine's cores.
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
