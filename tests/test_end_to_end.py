"""Two days of loads reach the stored marts and the report views."""

from __future__ import annotations

from martlake import entities as E
from martlake.plans import daily
from martlake.plans.models import Models
from martlake.sources.warehouse import Warehouse
from tests.frames import frame, money, ts


def test_two_days_of_loads_reach_the_reports(spark):
    wh = Warehouse.create(spark)
    day1 = {
        "shop_orders": frame(spark, E.ORDERS, [
            dict(order_id="o1", customer_id="c1", order_status="created",
                 order_purchase_timestamp=ts("2025-08-22 10:00:00")),
        ]),
        "order_items": frame(spark, E.ORDER_ITEMS, [
            dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", price=money(10)),
        ]),
        "order_payments": frame(spark, E.ORDER_PAYMENTS, [
            dict(order_id="o1", payment_sequential=1, payment_type="boleto", payment_value=money(10)),
        ]),
        "order_reviews": frame(spark, E.ORDER_REVIEWS, []),
        "products": frame(spark, E.PRODUCTS, [dict(product_id="p1", product_category_name="toys")]),
        "sellers": frame(spark, E.SELLERS, [dict(seller_id="s1", seller_state="SP")]),
        "customers": frame(spark, E.CUSTOMERS, [
            dict(customer_id="c1", customer_unique_id="u1", customer_state="SP"),
            dict(customer_id="c2", customer_unique_id="u2", customer_state="RJ"),
        ]),
        "geolocation": frame(spark, E.GEOLOCATION, []),
    }
    first = daily.ingest_tables(wh, day1, "2025-08-23").collect()
    assert all(not r["merge_failed"] for r in first)
    day2 = {
        "shop_orders": frame(spark, E.ORDERS, [
            dict(order_id="o1", customer_id="c1", order_status="delivered",
                 order_purchase_timestamp=ts("2025-08-22 10:00:00"),
                 order_delivered_customer_date=ts("2025-08-23 18:00:00")),
            dict(order_id="o2", customer_id="c2", order_status="created",
                 order_purchase_timestamp=ts("2025-08-23 09:00:00")),
        ]),
        "order_items": frame(spark, E.ORDER_ITEMS, [
            dict(order_id="o2", order_item_id=1, product_id="p1", seller_id="s1", price=money(30),
                 freight_value=money(2)),
        ]),
    }
    daily.ingest_tables(wh, day2, "2025-08-24")
    checks = {(r["model"], r["column_name"], r["check_name"]): r["failures"]
              for r in daily.build_marts(wh, Models.from_warehouse(wh), as_of="2025-08-24").collect()}
    assert len(checks) == 11 and not any(checks.values())
    assert sorted(map(tuple, spark.table("v_orders_by_region").collect())) == [("RJ", 1), ("SP", 1)]
    assert [tuple(r) for r in spark.table("v_revenue_by_category").collect()][0][1] == 42
    assert [tuple(r) for r in spark.table("v_on_time_vs_delayed").collect()] == [(0, 0, 0.0)]
    assert wh.table(wh.marts_db, "dim_calendar").count() == 3889
    assert wh.table(wh.marts_db, "fact_orders").where("order_status = 'delivered'").count() == 1
    assert [tuple(r) for r in spark.table("v_payment_type_counts").collect()] == [("boleto", 1, 1.0)]
    assert spark.table("v_ltv_by_customer_segment").count() == 2
