"""Intermediate models, dimensions and facts of the order star schema."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import (
    calendar_days,
    category_or_unknown,
    line_total,
    month_label,
    round_half_away_to_long,
    sunday_week_of_year,
)
from martlake.entities import entity
from martlake.plans.models.staging import stage
from martlake.sources.tables import read_table


def int_order_items_priced(stg_order_items: DataFrame) -> DataFrame:
    """Items with ``line_total`` = price + freight, NULLs read as 0; price and freight keep their NULLs."""
    return stg_order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        line_total("price", "freight_value").alias("line_total"),
    )


def int_orders_enriched(stg_orders: DataFrame) -> DataFrame:
    """Orders with ``delivery_days``: calendar days from purchase to delivery."""
    return stg_orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_days"),
    )


def fact_orders(orders_enriched: DataFrame) -> DataFrame:
    """One row per landed order row, repeats and NULL ids kept."""
    return orders_enriched.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date", "delivery_days",
    )


def fact_order_items(items_priced: DataFrame) -> DataFrame:
    """One row per item row with its line total."""
    return items_priced.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "line_total",
    )


def fact_payments(stg_order_payments: DataFrame) -> DataFrame:
    """The landed payments: type, installments and value."""
    return stg_order_payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value",
    )


def dim_customers(
    stg_customers: DataFrame, stg_geolocation: DataFrame, one_geo_per_zip: bool = False
) -> DataFrame:
    """Customers with the coordinates of their zip prefix.

    By default every geolocation row of the prefix pairs with the customer,
    so a prefix with k rows repeats the customer k times; a customer with no
    match appears once with NULL coordinates. With ``one_geo_per_zip`` the
    coordinates are first averaged per prefix and each customer appears once.

    Geolocation is keyed by a five-digit prefix, so even unaggregated it is a
    bounded lookup table; Spark broadcasts it by its measured size rather
    than shuffling the customers.
    """
    geo = stg_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("__zip"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    if one_geo_per_zip:
        geo = geo.groupBy("__zip").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    c = stg_customers
    joined = c.join(geo, c["customer_zip_code_prefix"] == geo["__zip"], "left")
    return joined.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix", F.col("lat").cast("double"), F.col("lng").cast("double"),
    )


_PRODUCT_MEASURES = [
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
]


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Products with ``'unknown'`` for a missing category and whole-number measures."""
    return stg_products.select(
        "product_id",
        category_or_unknown("product_category_name").alias("product_category_name"),
        *[round_half_away_to_long(src).alias(dst) for src, dst in _PRODUCT_MEASURES],
    )


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Sellers as landed, with no trimming or case folding."""
    return stg_sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def _calendar_from_days(days: DataFrame) -> DataFrame:
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        month_label(d).alias("year_month"),
        sunday_week_of_year(d).alias("week"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def dim_calendar(
    spark: SparkSession,
    start: str | _dt.date = "2016-01-01",
    as_of: str | _dt.date | None = None,
) -> DataFrame:
    """One row per day from ``start`` through ``as_of + 365`` inclusive (``as_of`` defaults to today)."""
    lo = F.lit(str(start)).cast("date")
    hi = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    days = spark.range(1).select(F.explode(F.sequence(lo, F.date_add(hi, 365))).alias("date_day"))
    return _calendar_from_days(days)


def dim_calendar_for(orders: DataFrame, ts: str | Column = "order_purchase_timestamp") -> DataFrame:
    """Calendar from 1 January of the first purchase year through the last purchase day + 365.

    The bounds are an aggregate over the orders, so the range follows the data
    without a round trip to the driver.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    bounds = orders.agg(F.min(F.to_date(c)).alias("lo"), F.max(F.to_date(c)).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.trunc("lo", "year"), F.date_add("hi", 365))).alias("date_day")
    )
    return _calendar_from_days(days)


class Models:
    """Lazily built staging views, intermediates, dimensions and facts over landing tables.

    ``landing(name)`` returns the landing table of an entity. Nothing is read
    until a result is evaluated.
    """

    def __init__(self, landing: Callable[[str], DataFrame], one_geo_per_zip: bool = False):
        self._landing = landing
        self.one_geo_per_zip = one_geo_per_zip

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, one_geo_per_zip: bool = False) -> Models:
        """Models over operational tables stored as ``{root}/{source}.parquet``."""
        return cls(lambda name: read_table(spark, root, name), one_geo_per_zip)

    @classmethod
    def from_warehouse(cls, wh, one_geo_per_zip: bool = False) -> Models:
        """Models over a warehouse's landing tables, which carry their source names."""
        return cls(lambda name: wh.landing(entity(name).source), one_geo_per_zip)

    def staged(self, name: str) -> DataFrame:
        return stage(self._landing(name), name)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self.staged("orders")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self.staged("order_items")

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return self.staged("order_payments")

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return self.staged("order_reviews")

    @cached_property
    def stg_products(self) -> DataFrame:
        return self.staged("products")

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return self.staged("product_category_name_translation")

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return self.staged("sellers")

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self.staged("customers")

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return self.staged("geolocation")

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact_orders(int_orders_enriched(self.stg_orders))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return fact_order_items(int_order_items_priced(self.stg_order_items))

    @cached_property
    def fact_payments(self) -> DataFrame:
        return fact_payments(self.stg_order_payments)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.stg_customers, self.stg_geolocation, self.one_geo_per_zip)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.stg_products)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dim_sellers(self.stg_sellers)
