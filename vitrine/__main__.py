"""Command line: run the daily cycle or any job over a landing folder.

    python -m vitrine cycle --source /data/landing [--as-of 2025-12-31] [--days 90]
    python -m vitrine run active_customers --source /data/landing --output /data/out/active

On a cluster, submit this file with ``spark-submit --py-files vitrine.zip``.
``run`` writes the job's result as Parquet to ``--output`` (or shows the first
rows when no output is given). Jobs are looked up by name in ``vitrine.jobs``.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import importlib
import inspect

from pyspark.sql import SparkSession

JOB_MODULES = ("products", "reports", "quality", "serving", "access", "history", "sales", "cycle")


def find_job(name: str):
    """The job function of that name in ``vitrine.jobs``."""
    for module in JOB_MODULES:
        mod = importlib.import_module(f"vitrine.jobs.{module}")
        job = getattr(mod, name, None)
        defined_here = inspect.isfunction(job) and job.__module__ == mod.__name__
        if defined_here and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the cycle or one job."""
    parser = argparse.ArgumentParser(prog="vitrine")
    sub = parser.add_subparsers(dest="command", required=True)
    cycle = sub.add_parser("cycle", help="ingest, publish and check one day")
    cycle.add_argument("--source", required=True)
    cycle.add_argument("--as-of", type=_dt.date.fromisoformat, default=None)
    cycle.add_argument("--days", type=int, default=90)
    run = sub.add_parser("run", help="run one job by name")
    run.add_argument("job")
    run.add_argument("--source", required=True)
    run.add_argument("--output", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"vitrine-{args.command}").getOrCreate()
    if args.command == "cycle":
        from vitrine.jobs.cycle import daily_cycle

        daily_cycle(spark, args.source, args.as_of, args.days).show(truncate=False)
        return
    result = find_job(args.job)(spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
