"""Run one query or job over a data folder from the command line.

    python -m tripkit zone_summary /data/trips --show 20
    python -m tripkit zone_report_job /data/trips --out /data/out/zone_summary

The name is any public ``(spark, data_dir)`` function of the modules in
``tripkit.plans``. With ``--out`` the result is written as Parquet; otherwise rows
are shown.
"""

import argparse
import inspect
import sys

from tripkit.config import build_session
from tripkit.plans import files, history, jobs, maintenance, quality, reports, routes, streams, zone_csv

PLAN_MODULES = (reports, files, quality, zone_csv, history, maintenance, routes, jobs, streams)


def find_plan(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.getmodule(fn) is module:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    return None


def plan_names():
    names = []
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if find_plan(name) is fn:
                names.append(name)
    return sorted(names)


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m tripkit", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="query or job name; 'list' prints them all")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master when not set by the launcher")
    args = parser.parse_args(argv)
    if args.name == "list":
        print("\n".join(plan_names()))
        return 0
    fn = find_plan(args.name)
    if fn is None or not args.data_dir:
        parser.error(f"unknown query {args.name!r} or missing data_dir; try 'list'")
    spark = build_session(master=args.master) if args.master else build_session()
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
