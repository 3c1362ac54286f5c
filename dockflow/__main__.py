"""Run one batch plan over a folder of landed tables.

    python -m dockflow bikes_by_window /data/landed --output /data/results/bikes
    python -m dockflow --list

Without ``--output`` the first rows are shown instead of written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dockflow.catalog import PLANS


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run or list the batch plans."""
    parser = argparse.ArgumentParser(prog="dockflow", description="Run a dockflow batch plan.")
    parser.add_argument("plan", nargs="?", choices=sorted(PLANS))
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet (overwritten)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--list", action="store_true", help="list the plans and exit")
    args = parser.parse_args(argv)
    if args.list or not args.plan:
        for name in sorted(PLANS):
            doc = (PLANS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = SparkSession.builder.appName(f"dockflow-{args.plan}").getOrCreate()
    result = PLANS[args.plan](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
