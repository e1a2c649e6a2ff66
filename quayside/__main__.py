"""Command-line runner for the reports.

    python -m quayside list
    python -m quayside run <report> <folder> <output> [--format parquet|csv|json]
    python -m quayside show <report> <folder> [--rows 20]

A report is any ``<name>_job(spark, folder)`` entry point of the modules in
``quayside.plans``; ``run`` writes its result to ``output`` (which must not
exist yet), ``show`` prints the first rows.  Spark settings come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

import quayside.plans


def reports() -> dict:
    """Every report entry point, by name."""
    found = {}
    for info in pkgutil.iter_modules(quayside.plans.__path__):
        if info.name.endswith("_sql") or info.name == "sql_common":
            continue
        module = importlib.import_module(f"quayside.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quayside", description="Run retail analytics reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run a report and write its result")
    run.add_argument("report")
    run.add_argument("folder", help="folder holding one <table>.parquet per table")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    show = sub.add_parser("show", help="run a report and print its first rows")
    show.add_argument("report")
    show.add_argument("folder")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    known = reports()
    if args.command == "list":
        print("\n".join(known))
        return 0
    if args.report not in known:
        print(f"unknown report {args.report!r}; try 'list'", file=sys.stderr)
        return 2
    from quayside.session import build_session
    spark = build_session()
    df = known[args.report](spark, args.folder)
    if args.command == "show":
        df.show(args.rows, truncate=False)
    else:
        df.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
