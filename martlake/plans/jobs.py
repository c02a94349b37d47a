"""Jobs over a folder of operational tables stored as ``<table>.parquet``.

Each function takes a session and the folder and returns the job's result
as a DataFrame. Jobs that store tables write them into a new warehouse
under the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.entities import ORDERS, SECOND_DATABASE, FIRST_DATABASE, UPDATED_AT
from martlake.operators import cities
from martlake.operators.history import change_history
from martlake.plans import daily, extracts
from martlake.plans.checks import model_checks
from martlake.plans.models import Models, dim_calendar_for
from martlake.plans.reports import business as R
from martlake.plans.reports import connections, operations
from martlake.plans.review_risk import PipelineModel, fit_review_risk, review_risk
from martlake.sources.jdbc import extract_window
from martlake.sources.tables import read_table
from martlake.sources.warehouse import Warehouse

ORDERS_WINDOW_DAY = "2025-08-22"


def _m(spark: SparkSession, root: str, one_geo_per_zip: bool = False) -> Models:
    return Models.from_tables(spark, root, one_geo_per_zip)


def _keyed_models(m: Models) -> dict[str, DataFrame]:
    return {
        "dim_customers": m.dim_customers,
        "dim_products": m.dim_products,
        "dim_sellers": m.dim_sellers,
        "fact_orders": m.fact_orders,
        "fact_order_items": m.fact_order_items,
        "fact_payments": m.fact_payments,
    }


# -- reports -------------------------------------------------------------------


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids by total item value (price plus freight), largest first."""
    m = _m(spark, root)
    return R.top_customers(m.fact_orders, m.fact_order_items)


def top_customers_with_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids by total item value, with the distinct orders behind it."""
    m = _m(spark, root)
    return R.top_customers_with_order_count(m.fact_orders, m.fact_order_items)


def avg_orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Mean distinct orders per customer id, in one row."""
    return R.avg_orders_per_customer(_m(spark, root).fact_orders)


def highest_ltv_customer(spark: SparkSession, root: str) -> DataFrame:
    """The person with the largest lifetime value, counting the customer dimension's fan-out."""
    m = _m(spark, root)
    people = R.customer_dimension_rows(m.stg_customers, m.stg_geolocation)
    return R.highest_ltv_from_weights(m.fact_order_items, m.fact_orders, people)


def ltv_by_customer_segment(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per segment of home state and purchase frequency."""
    m = _m(spark, root)
    return R.ltv_by_customer_segment(m.fact_order_items, m.fact_orders, m.stg_customers)


def top_products_by_qty(spark: SparkSession, root: str) -> DataFrame:
    """The 100 products with the most units sold, with their category."""
    m = _m(spark, root)
    return R.top_products_by_qty(m.fact_order_items, m.dim_products)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Item value per product category, largest first."""
    m = _m(spark, root)
    return R.revenue_by_category(m.fact_order_items, m.dim_products)


def avg_delivery_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean calendar days to delivery per category, weighted by item, fastest first."""
    m = _m(spark, root)
    return R.avg_delivery_by_category(m.fact_orders, m.fact_order_items, m.dim_products)


def approx_median_delivery_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Median days to delivery per category, weighted by item."""
    m = _m(spark, root)
    return R.approx_median_delivery_by_category(m.fact_orders, m.fact_order_items, m.dim_products)


def monthly_orders_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per purchase month, oldest first."""
    return R.monthly_orders_trend(_m(spark, root).fact_orders)


def on_time_vs_delayed(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered by and after their estimate, and the on-time share."""
    return R.on_time_vs_delayed(_m(spark, root).fact_orders)


def orders_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per customer state, largest first."""
    m = _m(spark, root)
    return R.orders_by_region(m.fact_orders, m.stg_customers)


def approx_orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per customer state, estimated with sketches."""
    m = _m(spark, root)
    return R.approx_orders_by_state(m.fact_orders, m.stg_customers)


def payment_methods_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Total payment value per payment type, largest first."""
    return R.payment_methods_distribution(_m(spark, root).fact_payments)


def revenue_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per payment type, largest first."""
    return R.revenue_by_payment_method(_m(spark, root).fact_payments)


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payments per type and their share of all payments."""
    return R.payment_type_counts(_m(spark, root).fact_payments)


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Item value per purchase month, oldest first."""
    m = _m(spark, root)
    return R.monthly_revenue_trend(m.fact_orders, m.fact_order_items)


def top_sellers_by_item_volume(spark: SparkSession, root: str) -> DataFrame:
    """The 50 sellers with the most items sold, with city and state."""
    m = _m(spark, root)
    return R.top_sellers_by_item_volume(m.fact_order_items, m.dim_sellers)


def avg_review_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per category over item and review pairs, highest first."""
    m = _m(spark, root)
    return R.avg_review_by_category(m.dim_products, m.fact_order_items, m.fact_orders,
                                    m.stg_order_reviews)


def avg_seller_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per seller over the reviews of orders holding its items."""
    m = _m(spark, root)
    return R.avg_seller_rating(m.fact_order_items, m.stg_order_reviews)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, with the strength of each link."""
    return connections.products_bought_together(_m(spark, root).stg_order_items)


def delivery_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Freight, delivery time and lateness by the distance between seller and customer."""
    m = _m(spark, root)
    return connections.delivery_by_distance(
        m.stg_order_items, m.fact_orders, m.stg_customers, m.stg_sellers, m.stg_geolocation)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """People of each first-purchase month who buy again in later months, and what they spend."""
    m = _m(spark, root)
    return connections.customer_cohort_retention(m.fact_orders, m.stg_customers, m.fact_order_items)


def reconcile_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments don't add up to their items plus freight."""
    return connections.reconcile_order_payments(read_table(spark, root, "order_items"), read_table(spark, root, "order_payments"))


def lead_funnel_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Leads, wins and the won sellers' revenue per marketing origin."""
    return connections.lead_funnel_by_origin(
        *(read_table(spark, root, t) for t in ("leads_qualified", "leads_closed", "order_items")))


def seller_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's monthly sales, cancellations, late dispatch and ratings."""
    return operations.seller_monthly_scorecard(*(read_table(spark, root, t) for t in ("order_items", "shop_orders", "order_reviews")))


def installment_receivables(spark: SparkSession, root: str) -> DataFrame:
    """The money that falls due in each month when payments are collected in installments."""
    return operations.installment_receivables(read_table(spark, root, "order_payments"), read_table(spark, root, "shop_orders"))


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """The words that set bad reviews apart from good ones, by product category."""
    return operations.complaint_words(*(read_table(spark, root, t) for t in ("order_reviews", "order_items", "products")))


def standardize_cities(spark: SparkSession, root: str) -> DataFrame:
    """Customers and sellers with one agreed spelling of their city."""
    return cities.standardize_cities(*(read_table(spark, root, t) for t in ("customers", "sellers", "geolocation")))


# -- models, stored as tables ---------------------------------------------------


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return Warehouse.create(spark).save_mart(name, df)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact, stored as a table in a new warehouse."""
    return _stored(spark, "fact_orders", _m(spark, root).fact_orders)


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The order item fact with line totals, stored as a table in a new warehouse."""
    return _stored(spark, "fact_order_items", _m(spark, root).fact_order_items)


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    """The payment fact, stored as a table in a new warehouse."""
    return _stored(spark, "fact_payments", _m(spark, root).fact_payments)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with its geolocation fan-out, stored as a table."""
    return _stored(spark, "dim_customers", _m(spark, root).dim_customers)


def dim_customers_one_geo_per_zip(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with coordinates averaged per zip prefix, stored as a table."""
    return _stored(spark, "dim_customers", _m(spark, root, one_geo_per_zip=True).dim_customers)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension, stored as a table."""
    return _stored(spark, "dim_products", _m(spark, root).dim_products)


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The seller dimension, stored as a table."""
    return _stored(spark, "dim_sellers", _m(spark, root).dim_sellers)


def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar spanning the orders' purchase dates plus a year ahead."""
    return dim_calendar_for(_m(spark, root).fact_orders)


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """The products staging view."""
    return _m(spark, root).stg_products


def order_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past state of each order with its period of validity, stored as a table."""
    landed = read_table(spark, root, ORDERS.source).withColumn("dt", F.lit(None).cast("date"))
    runs = spark.read.parquet(f"{root.rstrip('/')}/order_updates.parquet").select(*landed.columns)
    return _stored(spark, "order_history", change_history(
        landed.unionByName(runs), ORDERS.keys, ORDERS.merge_columns, UPDATED_AT))


def predict_bad_reviews(spark: SparkSession, root: str, split: str = "2025-05-01 00:00:00") -> DataFrame:
    """The chance of a bad review for delivered orders bought since ``split``, by a stored model of the earlier ones."""
    orders, items, reviews = (read_table(spark, root, t) for t in ("shop_orders", "order_items", "order_reviews"))
    path = f"{Warehouse.create(spark).root}/models/bad_reviews"
    fit_review_risk(orders, items, reviews, before=split).write().save(path)
    return review_risk(PipelineModel.load(path), orders, items, since=split)


# -- checks ------------------------------------------------------------------------


def _weighted_customers(m: Models) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Keyed models with the customer dimension as its rows per customer, not its fan-out."""
    models = _keyed_models(m)
    models["dim_customers"] = R.customer_dimension_rows(m.stg_customers, m.stg_geolocation)
    return models, {"dim_customers": "dim_rows"}


def check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL keys per keyed model."""
    return model_checks.not_null_keys(*_weighted_customers(_m(spark, root)))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values repeated within each keyed model."""
    return model_checks.unique_keys(*_weighted_customers(_m(spark, root)))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Child key values with no parent, per declared relationship."""
    models, _ = _weighted_customers(_m(spark, root))
    return model_checks.relationships(models)


# -- loads and builds ----------------------------------------------------------------


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build every model and report from the tables as landed, then run the checks."""
    return daily.build_marts(Warehouse.create(spark), _m(spark, root))


def _ingest(spark: SparkSession, root: str, entities, ds: str) -> DataFrame:
    wh = Warehouse.create(spark)
    sources = {e.source: read_table(spark, root, e.source) for e in entities}
    return daily.ingest_tables(wh, sources, ds).select("table_name", "snapshot_rows",
                                                          "landing_rows")


def ingest_db1_tables(spark: SparkSession, root: str, ds: str = "2025-08-23") -> DataFrame:
    """First load of the order-side database into an empty warehouse."""
    return _ingest(spark, root, FIRST_DATABASE, ds)


def ingest_db2_tables(spark: SparkSession, root: str, ds: str = "2025-08-23") -> DataFrame:
    """First load of the customer and leads database into an empty warehouse."""
    return _ingest(spark, root, SECOND_DATABASE, ds)


def reload_with_quarantine(spark: SparkSession, root: str, days: tuple[str, ...] = ("2025-08-23", "2025-08-24")) -> DataFrame:
    """The order-side database loaded in full on each of ``days``, rows that no merge can take set aside; the last day's counts."""
    wh = Warehouse.create(spark)
    sources = {e.source: read_table(spark, root, e.source) for e in FIRST_DATABASE}
    for ds in days:
        counts = daily.ingest_with_quarantine(wh, sources, ds)
    return counts


def extract_orders_window(spark: SparkSession, root: str, ds: str = ORDERS_WINDOW_DAY) -> DataFrame:
    """The orders changed in the day before ``ds``, written as that day's snapshot and read back."""
    wh = Warehouse.create(spark)
    rows = extract_window(read_table(spark, root, ORDERS.source), "updated_at_timestamp", ds)
    path = wh.write_snapshot(rows, ORDERS.source, ds)
    return spark.read.parquet(path)


def late_order_updates(spark: SparkSession, root: str) -> DataFrame:
    """Order extract rows that arrived after their update day had been extracted."""
    updates = spark.read.parquet(f"{root.rstrip('/')}/order_updates.parquet")
    return extracts.late_order_updates(updates)
