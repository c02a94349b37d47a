"""Staging projections, intermediate models, dimensions and facts."""

from martlake.plans.models.star import (
    Models,
    dim_calendar,
    dim_calendar_for,
    dim_customers,
    dim_products,
    dim_sellers,
    fact_order_items,
    fact_orders,
    fact_payments,
    int_order_items_priced,
    int_orders_enriched,
)

__all__ = [
    "Models",
    "dim_calendar",
    "dim_calendar_for",
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "fact_order_items",
    "fact_orders",
    "fact_payments",
    "int_order_items_priced",
    "int_orders_enriched",
]
