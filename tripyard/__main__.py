"""Command line: run the pipeline steps and reports with spark-submit or python -m.

    python -m tripyard land     --tables DIR --raw ROOT --month 2024-06
    python -m tripyard clean    --raw ROOT --clean ROOT --month 2024-06 [--quarantine ROOT]
    python -m tripyard backfill --raw ROOT --clean ROOT [--quarantine ROOT]
    python -m tripyard refresh  --tables DIR --lake ROOT --warehouse ROOT --month 2024-06
    python -m tripyard build    --trips FILE --lookup CSV --lake ROOT --warehouse ROOT --month 2024-06 [--database NAME]
    python -m tripyard inspect  --raw ROOT --month 2024-06 [--rows 10]
    python -m tripyard report   NAME --tables DIR [--out PATH]

Cluster settings (master, memory, shuffle partitions, checkpoint folder) come
from spark-submit or spark-defaults as usual.
"""

from __future__ import annotations

import argparse
import sys

from tripyard.plans import demand, distribution, graph, learning, quality, revenue, warehouse_jobs, zones
from tripyard.plans.lake_jobs import backfill_clean_zone, clean_month
from tripyard.session import get_session
from tripyard.sources import lake, tables

REPORT_MODULES = (zones, revenue, demand, quality, distribution, graph, learning, warehouse_jobs)


def report_functions() -> dict[str, object]:
    """Every public report of the plan modules taking (spark, tables_root)."""
    out = {}
    for mod in REPORT_MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one step; returns the exit code."""
    p = argparse.ArgumentParser(prog="tripyard")
    sub = p.add_subparsers(dest="cmd", required=True)
    a = sub.add_parser("land")
    a.add_argument("--tables", required=True)
    a.add_argument("--raw", required=True)
    a.add_argument("--month", required=True)
    a = sub.add_parser("clean")
    a.add_argument("--raw", required=True)
    a.add_argument("--clean", required=True)
    a.add_argument("--month", required=True)
    a.add_argument("--quarantine")
    a = sub.add_parser("backfill")
    a.add_argument("--raw", required=True)
    a.add_argument("--clean", required=True)
    a.add_argument("--quarantine")
    a = sub.add_parser("refresh")
    a.add_argument("--tables", required=True)
    a.add_argument("--lake", required=True)
    a.add_argument("--warehouse", required=True)
    a.add_argument("--month", required=True)
    a = sub.add_parser("build")
    for name in ("trips", "lookup", "lake", "warehouse", "month"):
        a.add_argument(f"--{name}", required=True)
    a.add_argument("--database", default="tripyard")
    a = sub.add_parser("inspect")
    a.add_argument("--raw", required=True)
    a.add_argument("--month", required=True)
    a.add_argument("--rows", type=int, default=10)
    a = sub.add_parser("report")
    a.add_argument("name")
    a.add_argument("--tables", required=True)
    a.add_argument("--out")
    args = p.parse_args(argv)

    spark = get_session("tripyard")
    if args.cmd == "land":
        lake.land_raw_month(spark, tables.trip_records(spark, args.tables), args.raw, args.month)
    elif args.cmd == "clean":
        print(clean_month(spark, args.raw, args.clean, args.month, args.quarantine))
    elif args.cmd == "backfill":
        print("cleaned:", ", ".join(backfill_clean_zone(spark, args.raw, args.clean, args.quarantine)) or "nothing")
    elif args.cmd == "refresh":
        n = warehouse_jobs.monthly_warehouse_refresh(spark, args.tables, args.month, args.lake, args.warehouse).count()
        print(f"trips table holds {n} rows")
    elif args.cmd == "build":
        places = ({args.month: args.trips}, args.lookup, args.lake, args.warehouse, args.database)
        for name in warehouse_jobs.build_warehouse(spark, *places):
            print(name, spark.table(name).count())
    elif args.cmd == "inspect":
        month = lake.read_month(spark, args.raw, args.month)
        month.printSchema()
        lake.preview_rows(month, args.rows).show(args.rows, truncate=False)
    elif args.cmd == "report":
        reports = report_functions()
        if args.name not in reports:
            print(f"unknown report {args.name}; known: {', '.join(sorted(reports))}", file=sys.stderr)
            return 2
        df = reports[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
