"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files supportlens.zip supportlens/__main__.py curate_messages /data/support /data/out/curated
    python -m supportlens --list

The job names are the public functions of the `supportlens.plans` modules
that take (spark, tables_dir). This is an application entry point, so it
builds the session; the library functions never do.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from supportlens.plans import curation, jobs, labeling, reports, service, streams, training, trends

MODULES = (curation, labeling, reports, training, jobs, streams, service, trends)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supportlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    catalog = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(catalog.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in catalog or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output location")
    spark = SparkSession.builder.appName(f"supportlens-{args.job}").getOrCreate()
    catalog[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
