"""Run one job from the command line.

    python -m runlens <job> <table-folder> [--show N] [--out PATH] [--format parquet|json|csv]

``<job>`` is any job of ``runlens.plans`` (``python -m runlens --list`` lists
them).  The result is shown, or written to ``--out`` in the given format.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from runlens.plans import (
    account_reports,
    audit_reports,
    failure_reports,
    maintenance_jobs,
    request_jobs,
    run_reports,
    stream_jobs,
)

_MODULES = (run_reports, failure_reports, audit_reports, account_reports, maintenance_jobs, request_jobs, stream_jobs)


def jobs() -> dict:
    """Every job: a public function of a plans module taking (spark, source)."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "source"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"runlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
