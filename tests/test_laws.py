"""Laws the warehouse keeps, checked on generated and real tables."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlake import entities as E
from martlake.operators.upsert import upsert
from martlake.plans import daily, jobs
from martlake.sources.warehouse import Warehouse
from tests.frames import frame, money

SCHEMA = "k bigint, v string, u string"
rows = st.lists(
    st.tuples(st.integers(0, 30), st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y"])),
    max_size=25,
)


def _unique(rs):
    seen, out = set(), []
    for r in rs:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def _collect(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target_rows=rows, source_rows=rows)
def test_upsert_with_unique_keys_is_idempotent_and_unions_keys(spark, target_rows, source_rows):
    target = spark.createDataFrame(_unique(target_rows), SCHEMA)
    source = spark.createDataFrame(_unique(source_rows), SCHEMA)
    once = upsert(target, source, ["k"], ["v"])
    assert {r[0] for r in once.collect()} == {r[0] for r in _unique(target_rows + source_rows)}
    twice = upsert(once, source, ["k"], ["v"])
    assert _collect(twice) == _collect(once)


def test_backfill_equals_merging_day_by_day(spark):
    days = ["2025-08-23", "2025-08-24", "2025-08-25"]
    landing = frame(spark, E.ORDERS, [dict(order_id=f"o{i}", order_status="created") for i in range(5)])
    runs = {
        days[0]: [dict(order_id="o1", order_status="approved"), dict(order_id="n1", order_status="created")],
        days[1]: [dict(order_id="o1", order_status="shipped"), dict(order_id="o2", order_status="canceled")],
        days[2]: [dict(order_id="n1", order_status="delivered"), dict(order_id=None, order_status="x")],
    }
    caught_up = Warehouse.create(spark)
    caught_up.put_landing("shop_orders", landing)
    stepped = Warehouse.create(spark)
    stepped.put_landing("shop_orders", landing)
    for day in days:
        run = frame(spark, E.ORDERS, runs[day])
        caught_up.write_snapshot(run, "shop_orders", day)
        stepped.upsert("shop_orders", run, E.ORDERS.keys, E.ORDERS.merge_columns)
    daily.backfill(caught_up, "shop_orders", days[0], days[-1])
    assert _collect(caught_up.landing("shop_orders")) == _collect(stepped.landing("shop_orders"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_and_month_revenue_totals_agree(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    customers = jobs.top_customers_by_spend(spark, root).agg(F.sum("total_spend")).first()[0]
    months = jobs.monthly_revenue_trend(spark, root).agg(F.sum("total_revenue")).first()[0]
    assert customers == months


def test_category_revenue_equals_customer_revenue_when_nothing_is_orphaned(spark):
    orders = frame(spark, E.ORDERS, [dict(order_id="o1", customer_id="c1"),
                                     dict(order_id="o2", customer_id="c2")])
    items = frame(spark, E.ORDER_ITEMS, [
        dict(order_id="o1", order_item_id=1, product_id="p1", price=money(10)),
        dict(order_id="o2", order_item_id=1, product_id="p2", price=money(5), freight_value=money(1)),
    ])
    products = frame(spark, E.PRODUCTS, [dict(product_id="p1"), dict(product_id="p2",
                                                                    product_category_name="toys")])
    from martlake.plans.models import Models
    m = Models({"orders": orders, "order_items": items, "products": products}.__getitem__)
    from martlake.plans.reports import business as R
    totals = [
        R.top_customers(m.fact_orders, m.fact_order_items).agg(F.sum("total_spend")).first()[0],
        R.revenue_by_category(m.fact_order_items, m.dim_products).agg(F.sum("revenue")).first()[0],
        R.monthly_revenue_trend(m.fact_orders, m.fact_order_items).agg(F.sum("total_revenue")).first()[0],
    ]
    assert len(set(totals)) == 1 and float(totals[0]) == 16.0


def test_on_time_share_is_bounded(spark, sf001):
    row = jobs.on_time_vs_delayed(spark, sf001).first()
    assert 0 <= row["pct_on_time"] <= 100
    assert row["on_time_orders"] + row["delayed_orders"] <= spark.read.parquet(
        f"{sf001}/shop_orders.parquet").count()
