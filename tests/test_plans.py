"""Plan shape: pruned and pushed scans, top-k without a full sort, no Python in the reports."""

from __future__ import annotations

import pytest

from martlake import entities as E
from martlake.operators.checks import check_relationship, check_unique
from martlake.plans import jobs
from martlake.plans.models import Models
from martlake.plans.reports import business as R
from martlake.sources.jdbc import extract_window
from martlake.sources.tables import read_table
from martlake.sources.warehouse import Warehouse
from tests.frames import frame

REPORTS = [
    "top_customers_by_spend", "avg_orders_per_customer", "highest_ltv_customer",
    "top_products_by_qty", "revenue_by_category", "avg_delivery_by_category",
    "monthly_orders_trend", "on_time_vs_delayed", "orders_by_region",
    "payment_methods_distribution", "revenue_by_payment_method", "monthly_revenue_trend",
    "top_sellers_by_item_volume", "avg_review_by_category", "avg_seller_rating",
    "payment_type_counts", "approx_orders_by_state", "approx_median_delivery_by_category",
    "ltv_by_customer_segment",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.top_products_by_qty(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = jobs.revenue_by_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:string,price:decimal(18,2),freight_value:decimal(18,2)>" in plan


def _shuffles(spark, df) -> list[str]:
    """The shuffles that ``df`` runs when no table is small enough to broadcast; reused ones are left out."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        lines = _plan(df.select("*")).splitlines()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return [x for x in lines if " Exchange hashpartitioning" in x and "ReusedExchange" not in x]


def test_spend_and_lifetime_value_shuffle_orders_once(spark, sf001):
    m = Models.from_tables(spark, sf001)
    spend = R.top_customers(m.fact_orders, m.fact_order_items).select("total_spend")
    best = R.highest_ltv_customer(m.fact_order_items, m.fact_orders, m.dim_customers).select("ltv")
    by_order = [x for x in _shuffles(spark, spend.union(best)) if "hashpartitioning(order_id" in x]
    assert len(by_order) == 2, "one shuffle of the orders and one of the items"


def test_delivery_days_shuffle_orders_once(spark, sf001):
    m = Models.from_tables(spark, sf001)
    report = R.avg_delivery_by_category(m.fact_orders, m.fact_order_items, m.dim_products)
    assert len([x for x in _shuffles(spark, report) if "hashpartitioning(order_id" in x]) == 2


def test_checks_of_one_key_shuffle_it_once(spark, sf001):
    m = Models.from_tables(spark, sf001)
    unique = check_unique(m.fact_orders, "order_id").select("key_value")
    orphans = check_relationship(m.fact_payments, "order_id", m.fact_orders, "order_id").select("key_value")
    assert len(_shuffles(spark, unique.union(orphans))) == 2, "one shuffle of the orders and one of the payments"


def test_window_extract_reaches_parquet(spark, sf001):
    df = extract_window(read_table(spark, sf001, "shop_orders"), "updated_at_timestamp", "2025-08-22")
    pushed = _plan(df).split("PushedFilters: ", 1)[1]
    assert "GreaterThanOrEqual(updated_at_timestamp" in pushed and "LessThan(updated_at_timestamp" in pushed


def test_items_are_aggregated_before_joining_products(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.revenue_by_category(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:], "items should reach the join as per-product sums"


def test_snapshot_range_reads_only_its_date_folders(spark):
    wh = Warehouse.create(spark)
    rows = frame(spark, E.ORDERS, [dict(order_id="o1")])
    for day in ["2025-08-22", "2025-08-23", "2025-08-24", "2025-08-25"]:
        wh.write_snapshot(rows, "shop_orders", day)
    ranged = wh.read_snapshots("shop_orders", E.ORDERS.schema, "2025-08-23", "2025-08-24")
    plan = _plan(ranged)
    pruning = plan.split("PartitionFilters: ", 1)[1].split("]", 1)[0]
    assert "2025-08-23" in pruning and "2025-08-24" in pruning
    assert ranged.count() == 2


def test_snapshots_and_versions_are_stored_compactly(spark):
    wh = Warehouse.create(spark)
    rows = frame(spark, E.ORDERS, [dict(order_id="o1")])
    wh.write_snapshot(rows, "shop_orders", "2025-08-22")
    for stored in (wh.load_stage("shop_orders", "2025-08-22"), wh.put_landing("shop_orders", rows)):
        assert stored.inputFiles() and all(f.endswith(".zstd.parquet") for f in stored.inputFiles())
