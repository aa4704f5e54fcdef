"""Run one job from the command line.

    python -m docweave <job> <tables_dir> [--output PATH] [--show N]
    spark-submit --py-files docweave.zip -m docweave ...   (or a launcher script calling main())

Without --output the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from docweave.plans import analytics, build, graphs, ingest, monitoring, search, serving, upkeep, vectors
from docweave.streaming import jobs as streams

MODULES = [analytics, build, graphs, ingest, monitoring, search, serving, upkeep, vectors, streams]


def available_jobs() -> dict:
    """Every public job of the plan modules: functions whose first two parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="docweave", description="Run one docweave job over a dataset folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from docweave.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
