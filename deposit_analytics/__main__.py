"""Run one job by name from the command line.

    python -m deposit_analytics <job> <tables_dir> [--output PATH] [--master URL]

``tables_dir`` holds the three exports as ``<table>.parquet``. The job's
result is written as Parquet to ``--output`` (replacing it), or its first rows
are printed when no output is given. ``python -m deposit_analytics --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from deposit_analytics import jobs
from deposit_analytics.session import build_session


def available_jobs() -> dict:
    """Public functions of :mod:`deposit_analytics.jobs` taking (spark, tables_dir)."""
    found = {}
    for name, func in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or func.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(func).parameters) == ["spark", "tables_dir"]:
            found[name] = func
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m deposit_analytics")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; jobs: {', '.join(sorted(registry))}")
    spark = build_session(master=args.master, app_name=f"deposit-analytics-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
