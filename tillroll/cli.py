"""Run one job from the command line.

    python -m tillroll JOB DATA_DIR [--format csv] [--out PATH] [--show N]
    spark-submit --py-files tillroll.zip tillroll/cli.py JOB DATA_DIR --out PATH

Without ``--out`` the first rows are shown; with it the result is written as
Parquet (replacing earlier content). ``python -m tillroll --list`` lists the
jobs with their one-line descriptions.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    """Every job of the plan modules: functions of (spark, data_dir)."""
    from tillroll.plans import churn, customers, deliveries, feed, lines, predictions, retention, sales

    found = {}
    for module in (lines, sales, customers, churn, retention, predictions, feed, deliveries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                rest_have_defaults = all(p.default is not p.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_have_defaults:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a tillroll job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], help="format of the input tables (default: the session's setting, else parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")

    from pyspark.sql import SparkSession

    from tillroll.sources.tables import FORMAT_SETTING

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    if args.format:
        spark.conf.set(FORMAT_SETTING, args.format)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
