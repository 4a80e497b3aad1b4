"""Command line: ``python -m ordermart <command> ...``.

Commands:

* ``ingest LANDING WAREHOUSE``: load every new landed CSV file into the raw
  tables under WAREHOUSE (each file once) and print the load ledger.
* ``build TABLES WAREHOUSE``: load the landed tables in TABLES into the raw
  tables under WAREHOUSE, run the history step and publish dimensions,
  fact and views.
* ``report TABLES OUT``: answer every saved filter request in TABLES and
  write each report as its own table under OUT, with the explorer CSVs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("landing")
    p.add_argument("warehouse")
    p = sub.add_parser("build")
    p.add_argument("tables")
    p.add_argument("warehouse")
    p = sub.add_parser("report")
    p.add_argument("tables")
    p.add_argument("out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ordermart-{args.command}").getOrCreate()

    if args.command == "ingest":
        from ordermart.sources.landing import list_landing
        from ordermart.sources.loader import RawStore, ingest_landing, load_history

        ledger = ingest_landing(spark, args.landing, RawStore(args.warehouse), list_landing(spark, args.landing))
        load_history(ledger).show(50, truncate=False)
    elif args.command == "build":
        from ordermart.plans.build import WarehouseStore, build, load_from_landed
        from ordermart.sources.tables import read_table

        store = WarehouseStore(spark, args.warehouse)
        load_from_landed(spark, args.tables, store, read_table(spark, args.tables, "landed_files"))
        print(f"fact rows: {build(store).count()}")
    else:
        from ordermart.plans.dashboard_jobs import dashboard_report

        dashboard_report(spark, args.tables, args.out).show(20, truncate=False)


if __name__ == "__main__":
    main()
