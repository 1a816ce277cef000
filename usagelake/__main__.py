"""Run one job from the command line.

    python -m usagelake statistics_by_app /data/usage --out /data/reports/stats
    python -m usagelake app_statistics /data/usage --param app=pick-path --param as_of=2026-04-07T00:00:00
    python -m usagelake --list

Without ``--out`` the first rows are printed. Jobs are the ``*_job``
functions of :mod:`usagelake.plans`; each reads the table folder given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from usagelake.plans import dashboard, enrichment, history, ingestion, migration, monitoring, storage
from usagelake.session import configure

MODULES = (dashboard, enrichment, history, ingestion, migration, monitoring, storage)


def jobs() -> dict:
    """Job name (without the ``_job`` suffix) to job function, from every plans module."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def convert(job, name: str, text: str):
    """A ``--param`` value in the type of the job parameter's default."""
    params = inspect.signature(job).parameters
    if name not in params:
        raise SystemExit(f"{job.__name__} has no parameter {name!r}")
    default = params[name].default
    if isinstance(default, dt.datetime):
        return dt.datetime.fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, tuple):
        return tuple(item for item in text.split(",") if item)
    return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one job and print or write its result."""
    parser = argparse.ArgumentParser(prog="usagelake", description="Run one usage-analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. statistics_by_app")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="a job parameter, e.g. as_of=2026-04-07T00:00:00")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:28} {doc[0] if doc else ''}")
        return
    if args.job not in known or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing table folder; see --list")
    spark = configure(SparkSession.builder.appName(f"usagelake-{args.job}").getOrCreate())
    job = known[args.job]
    params = dict(p.split("=", 1) for p in args.param)
    result = job(spark, args.tables, **{k: convert(job, k, v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
