"""Run one job from the command line.

    python -m larder <job> <tables_dir> [--out <folder>] [--rows N]
        [--start-date D] [--end-date D] [--min-amount X] [--min-orders N]

Shows the first rows of the job's result, or writes the whole result as
Parquet to ``--out``. The four filters are for jobs that show a dashboard view, such as ``filtered_orders`` and
``ingest_then_dashboard``; what is left out takes the job's default. ``python -m larder --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
from decimal import Decimal

from larder.plans import audits, dashboard, features, forecast, ingest, modeling

FILTERS = ("start_date", "end_date", "min_amount", "min_orders")
MODULES = (dashboard, features, ingest, modeling, forecast, audits)


def jobs() -> dict:
    """Every public job of the form job(spark, tables_dir) in the plans."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larder", description="Run one larder job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--start-date", help="first day of the view, YYYY-MM-DD")
    parser.add_argument("--end-date", help="last day of the view, YYYY-MM-DD")
    parser.add_argument("--min-amount", type=Decimal, help="smallest amount of an order")
    parser.add_argument("--min-orders", type=int, help="smallest number of such orders of a customer")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    filters = {name: value for name in FILTERS if (value := getattr(args, name)) is not None}
    if unknown := filters.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    from larder.session import build_session

    spark = build_session(f"larder-{args.job}")
    result = available[args.job](spark, args.tables_dir, **filters)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
