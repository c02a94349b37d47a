"""Command line: run a report, load a day, catch up over several days, or load a feed.

    python -m martlake report revenue_by_category --tables /data/marketplace
    python -m martlake daily --tables /data/marketplace --warehouse /data/warehouse --ds 2025-08-23
    python -m martlake catch-up --tables /data/marketplace --warehouse /data/warehouse \\
        --ds 2025-08-24 --until 2025-08-27
    python -m martlake catch-up --runs /data/order_runs --warehouse /data/warehouse
    python -m martlake feed sellers --url https://feeds.example.com/sellers.csv --warehouse /data/warehouse --ds 2025-08-23

``daily`` loads both operational databases for the run date into the
warehouse, rebuilds the marts and report views, and prints the data checks.
``catch-up`` does so after the rows changed before each date of a range, or after order extracts that
lie in a folder per run date (``dt=YYYY-MM-DD``) and have not been merged yet. Both return 1
if a table or run failed to load; the others are loaded all the same. ``feed`` fetches a
CSV feed, archives it and replaces its table; without ``--url`` it reads the archive of the date.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from pyspark.sql import SparkSession

from martlake.entities import FIRST_DATABASE, ORDERS, SECOND_DATABASE, UPDATED_AT
from martlake.plans import daily, jobs
from martlake.plans.models import Models
from martlake.session import apply_scale_settings, plan_bytes
from martlake.sources.tables import read_table
from martlake.sources.warehouse import Warehouse
from martlake.streaming.order_runs import start_run_upserts

REPORTS = (
    "top_customers_by_spend", "top_customers_with_order_count", "avg_orders_per_customer",
    "highest_ltv_customer", "ltv_by_customer_segment", "top_products_by_qty",
    "revenue_by_category", "avg_delivery_by_category", "approx_median_delivery_by_category",
    "monthly_orders_trend", "on_time_vs_delayed", "orders_by_region", "approx_orders_by_state",
    "payment_methods_distribution", "revenue_by_payment_method", "payment_type_counts",
    "monthly_revenue_trend", "top_sellers_by_item_volume", "avg_review_by_category",
    "avg_seller_rating", "check_not_null_keys", "check_unique_keys", "check_relationships",
    "late_order_updates", "products_bought_together", "delivery_by_distance", "customer_cohort_retention",
    "reconcile_order_payments", "lead_funnel_by_origin",
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martlake")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run one report over a folder of tables")
    report.add_argument("name", choices=(*REPORTS, *daily.REPORT_VIEWS, *daily.STAGING_VIEWS),
                        help="a report over --tables, or a view (v_..., stg_...) of --warehouse")
    where = report.add_mutually_exclusive_group(required=True)
    where.add_argument("--tables", help="folder holding <table>.parquet")
    where.add_argument("--warehouse", help="root folder of a warehouse that daily has built")
    report.add_argument("--namespace", default="market", help="as given to daily")
    report.add_argument("--out", help="write the result as Parquet here instead of printing it")
    report.add_argument("--rows", type=int, default=50, help="rows to print")
    daily_cmd = sub.add_parser("daily", help="load one run date and rebuild the marts")
    catch_up = sub.add_parser("catch-up", help="load the changes of several run dates and rebuild the marts")
    feed = sub.add_parser("feed", help="load a CSV feed")
    for command in (daily_cmd, catch_up, feed):
        command.add_argument("--warehouse", required=True, help="warehouse root folder")
        command.add_argument("--namespace", default="market",
                             help="prefix of the catalog databases (<namespace>_landing, ...)")
        command.add_argument("--ds", required=command is not catch_up, help="run date YYYY-MM-DD")
    for command in (daily_cmd, catch_up):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder holding <table>.parquet")
        source.add_argument("--jdbc", nargs=2, metavar=("FIRST_DB_URL", "SECOND_DB_URL"),
                            help="JDBC URLs of the order-side and the customer/leads databases")
        if command is catch_up:
            source.add_argument("--runs", help="folder of order extracts, dt=YYYY-MM-DD each")
        command.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE",
                             help="connection property, such as driver or user; repeatable")
        command.add_argument("--jdbc-split", action="append", default=[],
                             metavar="ENTITY=COLUMN:PARTITIONS",
                             help="read a large table in ranges of a numeric, date or timestamp "
                                  "column, e.g. order_items=shipping_limit_date:64; repeatable")
    daily_cmd.add_argument("--window-column", help="load only rows changed the day before --ds")
    catch_up.add_argument("--until", help="last run date; --ds is the first")
    catch_up.add_argument("--window-column", default=UPDATED_AT, help="column that tells when a row changed")
    feed.add_argument("name", choices=sorted(daily.FEED_SCHEMAS))
    feed.add_argument("--url", action="append", help="page of the feed; repeatable")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"martlake-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "report":
        if (args.name in REPORTS) != bool(args.tables):
            parser.error(f"{args.name} needs {'--tables' if args.name in REPORTS else '--warehouse'}")
        if args.tables:
            df = getattr(jobs, args.name)(spark, args.tables)
        else:
            daily.register_views(Warehouse(spark, args.warehouse, args.namespace))
            df = spark.table(args.name)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
        return 0

    wh = Warehouse(spark, args.warehouse, args.namespace)
    if args.command == "feed":
        load = daily.ingest_feed(wh, args.url, args.name, args.ds) if args.url else daily.load_feed_from_archive(
            wh, args.name, args.ds)
        print(f"{args.name}: {load.count()} rows")
        return 0
    if args.command == "catch-up" and args.runs:
        before = wh.failed_runs(ORDERS.source).count()
        start_run_upserts(wh, ORDERS.source, args.runs, f"{wh.root}/checkpoints/order_runs").awaitTermination()
        runs = wh.failed_runs(ORDERS.source)
        runs.orderBy("dt").show(truncate=False)
        failed = runs.count() > before
    else:
        if args.command == "catch-up" and not args.ds:
            parser.error("catch-up needs --ds, or --runs")
        failed = _load_databases(wh, args)
    checks = daily.build_marts(wh, Models.from_warehouse(wh), as_of=args.ds)
    checks.show(truncate=False)
    return int(failed)


def _load_databases(wh: Warehouse, args: argparse.Namespace) -> bool:
    """Load both databases for one date or a range of them; whether some table failed."""
    spark = wh.spark
    props = dict(p.split("=", 1) for p in args.jdbc_property)
    splits = {}
    for spec in args.jdbc_split:
        name, rest = spec.split("=", 1)
        column, n = rest.rsplit(":", 1)
        splits[name] = (column, int(n))
    failed = False
    for i, database in enumerate((FIRST_DATABASE, SECOND_DATABASE)):
        if args.tables:
            sources = {e.source: read_table(spark, args.tables, e.source) for e in database}
            apply_scale_settings(spark, sum(plan_bytes(df) for df in sources.values()))
        else:
            sources = daily.extract_database(spark, args.jdbc[i], database, props,
                                             partitioning=splits)
        if args.command == "catch-up":
            first, last = (_dt.date.fromisoformat(d) for d in (args.ds, args.until or args.ds))
            days = [first + _dt.timedelta(n) for n in range((last - first).days + 1)]
            loads = daily.ingest_changes(wh, sources, days, args.window_column)
        else:
            loads = daily.ingest_tables(wh, sources, args.ds, ts_column=args.window_column)
        loads.show(loads.count(), truncate=False)
        failed |= not loads.where("merge_failed").isEmpty()
    return failed


if __name__ == "__main__":
    sys.exit(main())
