"""Command line: run the full refresh.

    python -m supplymart refresh --source-dir DIR --database NAME --publish-target DIR
        [--location DIR] [--csv] [--load-date YYYY-MM-DD] [--publish-format parquet]

Prints the rows each stored and published table holds afterwards.
"""

from __future__ import annotations

import argparse
import datetime as dt

from supplymart.plans.pipeline import RefreshSettings, full_refresh
from supplymart.session import build_session
from supplymart.sinks.warehouse import Warehouse
from supplymart.sources import csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m supplymart")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="read, clean, store, build facts, publish")
    refresh.add_argument("--source-dir", required=True, help="folder with the five sources")
    refresh.add_argument("--database", required=True, help="catalog database for the stored tables")
    refresh.add_argument("--location", help="folder of that database (default: the catalog's)")
    refresh.add_argument("--publish-target", required=True, help="folder receiving the published tables")
    refresh.add_argument("--publish-format", default="parquet")
    refresh.add_argument("--csv", action="store_true", help="sources are delimited text files")
    refresh.add_argument("--load-date", type=dt.date.fromisoformat, help="default: today")
    refresh.add_argument("--master", help="Spark master, e.g. local[8] (default: from spark-submit)")
    args = parser.parse_args(argv)

    spark = build_session("supplymart-refresh", master=args.master)
    settings = RefreshSettings(
        source_dir=args.source_dir,
        warehouse=Warehouse(spark, args.database, args.location),
        publish_target=args.publish_target,
        load_date=args.load_date,
        publish_format=args.publish_format,
        source_reader=(lambda s, d: csv.load_sources(s, d)) if args.csv else None,
    )
    full_refresh(spark, settings).show(truncate=False)


if __name__ == "__main__":
    main()
