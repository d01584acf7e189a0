"""Run one job from the command line.

    spark-submit --py-files flightlens.zip flightlens/__main__.py yearly_summary /data/landing
    python -m flightlens origin_state_flights /data/landing --output /data/reports/origin_states

The job is looked up by name among the jobs in ``flightlens.plans`` and
``flightlens.streaming``; every job takes the tables folder.  The session
comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings apply.  With ``--output`` the result is stored as Parquet there
(replacing an earlier result); otherwise a few rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from flightlens.plans import airports, breakdowns, estimates, ingest, models, network, payloads, quality, trends
from flightlens.sources.sinks import write_report
from flightlens.streaming import jobs as streaming

JOB_MODULES = (ingest, trends, airports, breakdowns, quality, payloads, network, estimates, models, streaming)


def find_job(name: str):
    """The job function called ``name``: public, taking (spark, tables_dir, ...)."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and inspect.isfunction(job):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return job
    return None


def job_names() -> list[str]:
    names = set()
    for module in JOB_MODULES:
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__ and find_job(name):
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightlens", description="Run one flightlens job.")
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("tables_dir", nargs="?", help="folder holding ontime_rows, airports and payload_files")
    parser.add_argument("--output", help="store the result as Parquet at this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not storing")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"flightlens-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.output:
        write_report(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
