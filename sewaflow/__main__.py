"""Run one job by name: ``python -m sewaflow JOB SOURCE_DIR [OUTPUT_DIR]``."""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sewaflow.plans import jobs, reports, streams, writes

_MODULES = (jobs, reports, writes, streams)


def available() -> dict:
    """Every job function of (spark, source_dir), by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sewaflow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.source_dir:
        parser.error(f"unknown job or missing source folder: {args.job}")
    spark = SparkSession.builder.appName(f"sewaflow-{args.job}").getOrCreate()
    result = table[args.job](spark, args.source_dir)
    if args.output_dir:
        result.write.mode("errorifexists").parquet(args.output_dir)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
