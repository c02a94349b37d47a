"""A hand-sized marketplace that pins the surprising semantics of every report."""

from __future__ import annotations

import pytest

from martlake import entities as E
from martlake.plans.checks.model_checks import run_checks
from martlake.plans.models import Models
from martlake.plans.reports import business as R
from tests.frames import frame, money, ts


@pytest.fixture(scope="module")
def landing(spark):
    tables = {
        "customers": frame(spark, E.CUSTOMERS, [
            dict(customer_id="c1", customer_unique_id="u1", customer_zip_code_prefix="100",
                 customer_state="SP"),
            dict(customer_id="c2", customer_unique_id="u1", customer_zip_code_prefix="200",
                 customer_state="RJ"),
            dict(customer_id="c3", customer_unique_id="u2", customer_zip_code_prefix="300",
                 customer_state="SP"),
        ]),
        "geolocation": frame(spark, E.GEOLOCATION, [
            dict(geolocation_zip_code_prefix="100", geolocation_lat=-23.5, geolocation_lng=-46.5),
            dict(geolocation_zip_code_prefix="300", geolocation_lat=-22.0, geolocation_lng=-47.0),
            dict(geolocation_zip_code_prefix="300", geolocation_lat=-22.5, geolocation_lng=-47.5),
        ]),
        "sellers": frame(spark, E.SELLERS, [
            dict(seller_id="s1", seller_city="santos", seller_state="SP"),
            dict(seller_id="s2", seller_city="recife", seller_state="PE"),
        ]),
        "products": frame(spark, E.PRODUCTS, [
            dict(product_id="p1", product_category_name="toys", product_weight_g=2.5),
            dict(product_id="p2", product_weight_g=100.0),
        ]),
        "orders": frame(spark, E.ORDERS, [
            dict(order_id="o1", customer_id="c1", order_status="delivered",
                 order_purchase_timestamp=ts("2018-01-31 23:00:00"),
                 order_delivered_customer_date=ts("2018-02-01 01:00:00"),
                 order_estimated_delivery_date=ts("2018-02-05 00:00:00")),
            dict(order_id="o2", customer_id="c2", order_status="delivered",
                 order_purchase_timestamp=ts("2018-02-01 10:00:00"),
                 order_delivered_customer_date=ts("2018-02-11 09:00:00"),
                 order_estimated_delivery_date=ts("2018-02-11 00:00:00")),
            dict(order_id="o3", customer_id="c3", order_status="delivered",
                 order_purchase_timestamp=ts("2018-02-03 08:00:00"),
                 order_delivered_customer_date=ts("2018-02-07 00:00:00"),
                 order_estimated_delivery_date=ts("2018-02-07 00:00:00")),
            dict(order_id="o4", customer_id="c3", order_status="canceled",
                 order_purchase_timestamp=ts("2018-03-01 12:00:00"),
                 order_estimated_delivery_date=ts("2018-03-10 00:00:00")),
        ]),
        "order_items": frame(spark, E.ORDER_ITEMS, [
            dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1",
                 price=money(10), freight_value=money(2)),
            dict(order_id="o1", order_item_id=2, product_id="p1", seller_id="s1",
                 price=money(10)),
            dict(order_id="o2", order_item_id=1, product_id="p1", seller_id="s2",
                 price=money(30), freight_value=money(3)),
            dict(order_id="o3", order_item_id=1, product_id="p2", seller_id="s1",
                 price=money(35), freight_value=money(5)),
        ]),
        "order_payments": frame(spark, E.ORDER_PAYMENTS, [
            dict(order_id="o1", payment_sequential=1, payment_type="card", payment_value=money(20)),
            dict(order_id="o1", payment_sequential=2, payment_type="voucher", payment_value=money(2)),
            dict(order_id="o2", payment_sequential=1, payment_type="card", payment_value=money(33)),
            dict(order_id="o3", payment_sequential=1, payment_type="boleto", payment_value=money(40)),
        ]),
        "order_reviews": frame(spark, E.ORDER_REVIEWS, [
            dict(review_id="r1", order_id="o1", review_score=5),
            dict(review_id="r2", order_id="o2", review_score=2),
            dict(review_id="r3", order_id="o3", review_score=4),
            dict(review_id="r4", order_id="o3", review_score=1),
        ]),
    }
    return tables


@pytest.fixture(scope="module")
def m(landing):
    return Models(lambda name: landing[name])


def rows(df):
    return [tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect()]


def test_top_customers_includes_freight_and_null_freight_is_zero(m):
    assert rows(R.top_customers(m.fact_orders, m.fact_order_items)) == [
        ("c3", 40.0), ("c2", 33.0), ("c1", 22.0)]


def test_avg_orders_counts_customer_ids_not_people(m):
    [(v,)] = rows(R.avg_orders_per_customer(m.fact_orders))
    assert v == pytest.approx(4 / 3)


def test_highest_ltv_repeats_value_per_geolocation_row(m, landing):
    assert rows(R.highest_ltv_customer(m.fact_order_items, m.fact_orders, m.dim_customers)) == [
        ("u2", 80.0, 1)]
    one = Models(lambda name: landing[name], one_geo_per_zip=True)
    assert rows(R.highest_ltv_customer(one.fact_order_items, one.fact_orders, one.dim_customers)) == [
        ("u1", 55.0, 2)]


def test_top_products_quantity_is_a_row_count(m):
    assert rows(R.top_products_by_qty(m.fact_order_items, m.dim_products)) == [
        ("p1", "toys", 3), ("p2", "unknown", 1)]


def test_revenue_by_category_names_missing_category_unknown(m):
    assert rows(R.revenue_by_category(m.fact_order_items, m.dim_products)) == [
        ("toys", 55.0), ("unknown", 40.0)]


def test_delivery_is_weighted_by_item_and_counts_calendar_days(m):
    assert rows(R.avg_delivery_by_category(m.fact_orders, m.fact_order_items, m.dim_products)) == [
        ("toys", 4.0), ("unknown", 4.0)]


def test_monthly_orders_count_cancelled_orders(m):
    assert rows(R.monthly_orders_trend(m.fact_orders)) == [
        ("2018-01", 1), ("2018-02", 2), ("2018-03", 1)]


def test_on_time_compares_timestamps_and_keeps_undelivered_in_denominator(m):
    assert rows(R.on_time_vs_delayed(m.fact_orders)) == [(2, 1, 50.0)]


def test_orders_by_region_absorbs_the_geolocation_fan_out(m):
    assert rows(R.orders_by_region(m.fact_orders, m.dim_customers)) == [("SP", 3), ("RJ", 1)]


def test_payment_reports_sum_values(m):
    expected = [("card", 53.0), ("boleto", 40.0), ("voucher", 2.0)]
    assert rows(R.payment_methods_distribution(m.fact_payments)) == expected
    assert rows(R.revenue_by_payment_method(m.fact_payments)) == expected


def test_payment_type_counts_are_counts(m):
    assert rows(R.payment_type_counts(m.fact_payments)) == [
        ("card", 2, 0.5), ("boleto", 1, 0.25), ("voucher", 1, 0.25)]


def test_monthly_revenue_sums_line_totals(m):
    assert rows(R.monthly_revenue_trend(m.fact_orders, m.fact_order_items)) == [
        ("2018-01", 22.0), ("2018-02", 73.0)]


def test_top_sellers_count_items_not_orders(m):
    assert rows(R.top_sellers_by_item_volume(m.fact_order_items, m.dim_sellers)) == [
        ("s1", "santos", "SP", 3), ("s2", "recife", "PE", 1)]


def test_review_by_category_weights_item_review_pairs(m):
    assert rows(R.avg_review_by_category(m.dim_products, m.fact_order_items, m.fact_orders,
                                         m.stg_order_reviews)) == [("toys", 4.0), ("unknown", 2.5)]


def test_seller_rating_counts_each_review_once_per_seller(m):
    got = dict((s, (a, n)) for s, a, n in rows(R.avg_seller_rating(m.fact_order_items,
                                                                     m.stg_order_reviews)))
    assert got["s1"] == (pytest.approx((5 + 4 + 1) / 3), 3)
    assert got["s2"] == (2.0, 1)


def test_exactly_one_check_fails(m):
    models = {
        "dim_customers": m.dim_customers, "dim_products": m.dim_products,
        "dim_sellers": m.dim_sellers, "fact_orders": m.fact_orders,
        "fact_order_items": m.fact_order_items, "fact_payments": m.fact_payments,
    }
    failing = [tuple(r[:3]) + (r[3],) for r in run_checks(models).collect() if r["failures"]]
    assert failing == [("dim_customers", "customer_id", "unique", 1)]


def test_dim_products_rounds_half_away_from_zero(m):
    weights = dict((r["product_id"], r["product_weight_g"]) for r in m.dim_products.collect())
    assert weights == {"p1": 3, "p2": 100}
