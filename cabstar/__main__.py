"""Command line: run one job over a folder of tables.

    python -m cabstar list
    python -m cabstar run trips_by_hour --tables /data/taxi --output /data/out/hourly

or load one published month into a lasting warehouse:

    python -m cabstar load-month --year 2024 --month 3 --landing /data/landing --zones /data/zones.csv --warehouse /data/wh
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cabstar import runs
from cabstar.plans.published import CHUNKSIZE, load_published_month
from cabstar.sources.files import scan_zones


def job_names() -> list[str]:
    """Every job of :mod:`cabstar.runs` that takes a session and a table folder."""
    names = []
    for name, fn in vars(runs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != runs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "data_dir"] and not name.startswith("read_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabstar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder with the <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    load = sub.add_parser("load-month", help="load one month's file as published")
    load.add_argument("--year", type=int, required=True)
    load.add_argument("--month", type=int, required=True)
    load.add_argument("--landing", required=True, help="folder with the monthly files")
    load.add_argument("--zones", required=True, help="zone lookup, Parquet or CSV")
    load.add_argument("--warehouse", required=True, help="folder of the warehouse, kept between runs")
    load.add_argument("--chunksize", type=int, default=CHUNKSIZE, help="most rows of one written file")
    for command in (run, load):
        command.add_argument("--master", help="Spark master, when not set by spark-submit")
        command.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written tables")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    from cabstar.session import build_session

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "load-month":
        load_published_month(
            spark, args.warehouse, "public", args.landing, scan_zones(spark, args.zones), args.year, args.month, args.chunksize)
        return 0
    df = getattr(runs, args.job)(spark, args.tables)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
