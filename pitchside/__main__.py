"""Run one job and write its result.

    python -m pitchside standings /data/landed /data/out/standings
    python -m pitchside league_report /data/landed /data/out/report --format csv

The landed folder holds the tables as `<table>.parquet`. The result is written
as Parquet (default) or CSV with a header; `--list` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pitchside.plans import jobs
from pitchside.session import recommended_conf


def available_jobs() -> dict[str, str]:
    return {
        name: (fn.__doc__ or "").strip().split("\n")[0]
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitchside", description="Run a pitchside job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list or not args.job:
        for name, doc in sorted(names.items()):
            print(f"{name}: {doc}")
        return 0
    if args.job not in names or not args.folder or not args.output:
        parser.error("give a known job, the landed folder and an output path")
    builder = (
        SparkSession.builder.appName(f"pitchside-{args.job}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
