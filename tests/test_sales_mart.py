"""The sales mart follows the orders landing table and rewrites changed months only."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from martlake import entities as E
from martlake.plans.sales_mart import refresh_sales_mart, sales_mart
from martlake.sources.warehouse import Warehouse
from tests.frames import frame, money, ts


def _order(i, month, customer="c1", status="created"):
    return dict(order_id=i, customer_id=customer, order_status=status,
                order_purchase_timestamp=month and ts(f"2025-{month:02}-10 12:00:00"))


def _others(spark):
    item = lambda o, n, p, price: dict(order_id=o, order_item_id=n, product_id=p, price=money(price))
    return (
        frame(spark, E.ORDER_ITEMS, [item("a", 1, "p", 5), item("a", 2, "q", None), item("b", 1, "p", 3), item("d", 1, "p", 7), item("x", 1, "p", 1)]),
        frame(spark, E.CUSTOMERS, [dict(customer_id="c1", customer_state="SP"), dict(customer_id="c2")]),
        frame(spark, E.PRODUCTS, [dict(product_id="p", product_category_name="toys"), dict(product_id="q")]))


def _rows(wh):
    return {(r["month"], r["customer_state"], r["product_category_name"]): tuple(r)[3:] for r in sales_mart(wh).collect()}


def _files(wh):
    """The mart's files by month."""
    files = sales_mart(wh).select("month", F.input_file_name()).distinct().collect()
    return {r[0]: r[1] for r in files}


def test_only_changed_months_are_rewritten(spark):
    wh, others = Warehouse.create(spark), _others(spark)
    refresh = lambda orders, day=None: refresh_sales_mart(wh, frame(spark, E.ORDERS, orders), *others, run=day)
    first = [_order("a", 1), _order("b", 2), _order("b", 2), _order("d", None, "c2")]
    assert sorted(refresh(first), key=str) == ["2025-01", "2025-02", None]
    jan = {("2025-01", "SP", "toys"): (1, 1, 5, None), ("2025-01", "SP", "unknown"): (1, 1, 0, None)}
    unknown = {(None, None, "toys"): (1, 1, 7, None)}
    assert _rows(wh) == jan | unknown | {("2025-02", "SP", "toys"): (1, 2, 6, None)}
    before = _files(wh)

    assert refresh(first[::-1], "2025-08-23") == []  # the order of rows doesn't matter
    day = _dt.date(2025, 8, 24)
    assert refresh([first[0], first[1], first[3]], day) == ["2025-02"]  # a repeated row went
    assert _rows(wh) == jan | unknown | {("2025-02", "SP", "toys"): (1, 1, 3, day)}
    after = _files(wh)
    assert after["2025-01"] == before["2025-01"] and after[None] == before[None] and after["2025-02"] != before["2025-02"]

    # February loses its only order to March, and a later session finds the mart
    moved = [first[0], _order("b", 3), first[3]]
    assert sorted(refresh(moved, day)) == ["2025-02", "2025-03"]
    assert refresh(moved, "2025-08-25") == []
    spark.sql(f"DROP TABLE {wh.table_name(wh.marts_db, 'sales_by_month')}")  # its files stay
    later = Warehouse(spark, wh.root, wh.namespace)
    assert _rows(later) == jan | unknown | {("2025-03", "SP", "toys"): (1, 1, 3, day)}


def test_without_orders_the_mart_is_empty(spark):
    wh = Warehouse.create(spark)
    assert refresh_sales_mart(wh, frame(spark, E.ORDERS, []), *_others(spark)) == [] and sales_mart(wh).count() == 0
