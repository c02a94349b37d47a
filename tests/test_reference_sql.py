"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from martlake.plans import jobs
from martlake.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()

# Sorted reports: the column whose sequence must match the order the SQL gives.
ORDERED = {
    "top_customers_by_spend": 1,
    "top_customers_with_order_count": 1,
    "top_products_by_qty": 2,
    "revenue_by_category": 1,
    "avg_delivery_by_category": 1,
    "monthly_orders_trend": 0,
    "monthly_revenue_trend": 0,
    "orders_by_region": 1,
    "payment_methods_distribution": 1,
    "revenue_by_payment_method": 1,
    "payment_type_counts": 1,
    "top_sellers_by_item_volume": 3,
    "avg_review_by_category": 1,
    "avg_seller_rating": 1,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), SQL[name], ORDERED.get(name))
