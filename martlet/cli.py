"""Command line: build the warehouse, print the summary checks, verify saved charts.

    python -m martlet build  --raw RAW_DIR --out WAREHOUSE_DIR [--sample N] [--derived-only]
    python -m martlet inspect --raw RAW_DIR
    python -m martlet verify --raw RAW_DIR --out WAREHOUSE_DIR
    python -m martlet stream --landing DIR --work DIR --job fact|daily_sales|... [--every "1 minute"]

``--master`` sets the Spark master when not launched through ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from martlet.plans import dashboard, warehouse
from martlet.plans.tables import DATASETS, TABLES, Warehouse
from martlet.session import get_session
from martlet.sources import raw


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martlet", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build the eight warehouse tables")
    build.add_argument("--raw", required=True, help="folder of the raw Parquet tables")
    build.add_argument("--out", required=True, help="warehouse folder to write")
    build.add_argument("--sample", type=int, default=0,
                       help="keep only the first N transactions in file order (0 = all)")
    build.add_argument("--derived-only", action="store_true",
                       help="rewrite only the marts from the stored fact (full build if missing)")
    build.add_argument("--as-of", default="2020-09-22", help="as-of date for recency")
    inspect = sub.add_parser("inspect", help="print the nine summary checks")
    inspect.add_argument("--raw", required=True)
    inspect.add_argument("--out", default=None, help="read a built warehouse instead of raw")
    verify = sub.add_parser("verify", help="run every saved chart spec and report outcomes")
    verify.add_argument("--raw", required=True, help="folder holding chart_specs")
    verify.add_argument("--out", required=True, help="built warehouse folder")
    verify.add_argument("--ids", type=int, nargs="*", default=None,
                        help="verify only these spec ids")
    stream = sub.add_parser("stream", help="keep a table current as transaction files land")
    stream.add_argument("--landing", required=True, help="folder where transaction files land")
    stream.add_argument("--work", required=True, help="folder for the table and its progress")
    stream.add_argument("--job", required=True, choices=["fact", "daily_sales", "monthly_metrics", "rfm_base", "lapse_alerts"])
    stream.add_argument("--every", default="1 minute", help="trigger interval")
    stream.add_argument("--once", action="store_true",
                        help="process the files that have landed, then stop")
    return parser


def _stream(spark, args) -> int:
    from martlet.streaming import fact, totals
    every = None if args.once else args.every
    if args.job == "fact":
        fact.start_fact_stream(spark, args.landing, f"{args.work}/fact_transaction", f"{args.work}/checkpoint",
                               every).awaitTermination()
    elif args.once:
        totals.brought_up_to_date(spark, totals.KEPT_TABLES[args.job], args.landing, args.work)
    else:
        totals.start_keeping(spark, totals.KEPT_TABLES[args.job], args.landing, args.work, every).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = get_session(args.master)
    if args.command == "build":
        counts = warehouse.build_warehouse(spark, args.raw, args.out, sample=args.sample,
                                           as_of=args.as_of, derived_only=args.derived_only)
        for row in counts.collect():
            print(f"{row['table_name']}: {row['row_count']:,} rows")
        return 0
    if args.command == "inspect":
        from martlet.operators.summaries import inspect_report, print_report
        wh = Warehouse(spark, stored_dir=args.out) if args.out else Warehouse(spark, raw_dir=args.raw)
        print_report(inspect_report(wh.fact, wh.daily_sales, wh.monthly_metrics, wh.rfm,
                                    wh.cohort_retention, wh.articles))
        return 0
    if args.command == "stream":
        return _stream(spark, args)
    stored = Warehouse(spark, stored_dir=args.out)
    datasets = {n: stored.table(n) for n in TABLES + DATASETS}
    outcomes = dashboard.verify_specs(spark, raw.read_raw(spark, args.raw, raw.CHART_SPECS),
                                      datasets, spec_ids=args.ids).orderBy("spec_id").collect()
    broken = [row for row in outcomes if row["error"]]
    empty = sum(row["row_count"] == 0 for row in outcomes)
    print(f"{len(outcomes)} charts run, {len(broken)} of them broken, {empty} without rows")
    for row in broken:
        print(f"{row['chart_name']} (chart {row['spec_id']}): {row['error'].splitlines()[0]}")
    return min(len(broken), 1)


if __name__ == "__main__":
    sys.exit(main())
