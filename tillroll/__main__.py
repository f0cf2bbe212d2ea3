"""Command line: run one report or job over a folder of tables and store the result.

    python -m tillroll list
    python -m tillroll store_leaderboard /data/retail --out /reports/stores
    python -m tillroll integrity_violations /data/retail --out /dq/today --format csv
    python -m tillroll rfm_customers /data/retail --set as_of=2025-06-30 --set limit=20

The result is written as Parquet (default) or CSV with a header; without
--out the first rows are printed. Jobs that need a working folder use the
session's checkpoint folder, set with --checkpoint-dir when the cluster
does not name one. --set changes one of the job's own options; `list` shows them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tillroll import catalog


def runnable() -> dict:
    """Every public (spark, root) function of the catalog, by name."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def options(job) -> dict:
    """The options of a catalog job and their default values."""
    return {name: p.default for name, p in list(inspect.signature(job).parameters.items())[2:]}


def parse_option(job, setting: str) -> tuple[str, object]:
    """`name=value` as a name and a value of the type of the option's default."""
    name, given, text = setting.partition("=")
    defaults = options(job)
    if not given or name not in defaults:
        raise ValueError(f"{setting!r} is not one of the options {sorted(defaults)}")
    default = defaults[name]
    if isinstance(default, bool):
        if text.lower() not in ("true", "false"):
            raise ValueError(f"{name} is true or false, not {text!r}")
        return name, text.lower() == "true"
    if isinstance(default, dt.date):
        return name, dt.date.fromisoformat(text)
    return name, int(text) if isinstance(default, int) or name == "buckets" else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="report or job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the shop_* tables")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job")
    args = parser.parse_args(argv)

    jobs = runnable()
    if args.name == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            known = ", ".join(f"{k}={v}" for k, v in options(jobs[name]).items() if v is not None)
            print(f"{name:34} {doc[0] if doc else ''}{f' [{known}]' if known else ''}".rstrip())
        return 0
    if args.name not in jobs or not args.root:
        parser.error(f"unknown name {args.name!r} or missing root; try 'list'")
    try:
        chosen = dict(parse_option(jobs[args.name], setting) for setting in args.set)
    except ValueError as error:
        parser.error(str(error))

    from pyspark.sql import SparkSession

    from tillroll.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"tillroll-{args.name}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)

    result = jobs[args.name](spark, args.root, **chosen)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            from tillroll.sources.export import export_report

            print(export_report(result, args.out))
        else:
            writer.parquet(args.out)
            print(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
