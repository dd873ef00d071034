"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files landfall.zip -m landfall busiest_port_by_month \
        s3a://bucket/landed/2016 s3a://bucket/reports/busiest_port

or, locally, ``python -m landfall <job> <raw folder> <output folder>``. ``--list`` prints the
jobs. The session comes from the environment (``spark-submit`` settings or local defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from landfall import jobs

# Shared inputs of the jobs module, which are building blocks rather than jobs.
_NOT_JOBS = {"fact", "weather", "states", "airports", "new_warehouse"}


def available_jobs() -> dict:
    """Public functions of ``landfall.jobs`` taking (spark, root)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in _NOT_JOBS or not inspect.isfunction(fn):
            continue
        if fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. busiest_port_by_month")
    parser.add_argument("raw", nargs="?", help="folder of landed raw tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not args.raw or not args.output:
        parser.error("give a known job, the raw folder and an output folder")
    spark = SparkSession.builder.appName(f"landfall-{args.job}").getOrCreate()
    known[args.job](spark, args.raw).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
