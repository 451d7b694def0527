"""Command line: run one report over a folder of tables and write the result.

    python -m barlytics list
    python -m barlytics run sector_returns --tables /data/prices --out /out/sector_returns
    spark-submit --py-files barlytics.zip -m barlytics run return_correlation --tables ... --out ...

Reports are the ``(spark, folder)`` functions of :mod:`barlytics.plans`.
Results are written as Parquet (or CSV with a header) with overwrite.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from barlytics.plans import ingest, pipeline, queries


def reports() -> dict:
    """Every ``(spark, folder)`` report function of the plans modules, by name."""
    found = {}
    for module in (queries, ingest, pipeline):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barlytics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see 'python -m barlytics list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"barlytics {args.report}").getOrCreate()
    result = available[args.report](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
