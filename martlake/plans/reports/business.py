"""The business questions as DataFrame functions over facts and dimensions.

Every join is an equi-join on an order, product, seller or customer id. The
plans aggregate before they join: item rows are reduced per order, product
or seller first, so each join meets one row per key. A product or seller
holding a large share of all items therefore never creates a skewed join
partition, and the shuffles carry partial aggregates rather than item rows.
Products and orders grow with the data, so the choice between a broadcast
and a sort-merge join is left to Spark's measured sizes.

Sorted reports break ties by their group key; top-k reports are a sort with
a limit, which Spark runs as a per-partition top-k without a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import month_label
from martlake.functions.expressions import LINE_TOTAL_TYPE


def _rows():
    """``count(1)``: every row, NULLs included."""
    return F.count(F.lit(1))


def order_totals(fact_order_items: DataFrame) -> DataFrame:
    """Per order id: the sum of its items' line totals (``order_total``)."""
    return fact_order_items.groupBy("order_id").agg(F.sum("line_total").alias("order_total"))


def _product_categories(dim_products: DataFrame) -> DataFrame:
    return dim_products.select("product_id", "product_category_name")


def _safe_ratio(num, den):
    return (num / F.nullif(den, F.lit(0))).cast("double")


# -- customers -------------------------------------------------------------


def top_customers(fact_orders: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Customers by total order value (items' price plus freight), largest first, no limit.

    Every order row pairs with its order's items, so a repeated order row
    counts its items twice; orders without items drop out.
    """
    spend = fact_orders.select("order_id", "customer_id").join(
        order_totals(fact_order_items), "order_id"
    )
    return (
        spend.groupBy("customer_id")
        .agg(F.sum("order_total").cast(LINE_TOTAL_TYPE).alias("total_spend"))
        .orderBy(F.desc("total_spend"), F.asc("customer_id"))
    )


def top_customers_with_order_count(fact_orders: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """``top_customers`` with the number of distinct orders the value comes from."""
    spend = fact_orders.select("order_id", "customer_id").join(
        order_totals(fact_order_items), "order_id"
    )
    return (
        spend.groupBy("customer_id")
        .agg(
            F.sum("order_total").cast(LINE_TOTAL_TYPE).alias("total_spend"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .orderBy(F.desc("total_spend"), F.asc("customer_id"))
    )


def avg_orders_per_customer(fact_orders: DataFrame) -> DataFrame:
    """Mean number of distinct orders per customer id; one row, NULL on empty input."""
    per_customer = fact_orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n"))
    return per_customer.agg(F.avg("n").cast("double").alias("avg_orders_per_customer"))


def highest_ltv_customer(
    fact_order_items: DataFrame, fact_orders: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """The person (``customer_unique_id``) with the largest lifetime value, and their distinct orders.

    The value pairs each item with every row of the customer dimension, so a
    zip prefix with k geolocation rows multiplies it by k. The dimension is
    first counted per (customer id, person), and orders are reduced to one
    total each, so the fan-out is a multiplication instead of extra rows.
    Ties go to the smallest id.
    """
    people = dim_customers.groupBy("customer_id", "customer_unique_id").agg(
        _rows().alias("dim_rows")
    )
    return highest_ltv_from_weights(fact_order_items, fact_orders, people)


def customer_dimension_rows(stg_customers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Rows the customer dimension holds per (customer id, person), without building its fan-out.

    A customer row appears once per geolocation row of its zip prefix, or
    once when there is none. Geolocation is counted per prefix first, a table
    bounded by the prefixes, so the multiplication needs no fan-out rows.
    """
    per_zip = stg_geolocation.groupBy(
        F.col("geolocation_zip_code_prefix").alias("__zip")
    ).agg(_rows().alias("geo_rows"))
    c = stg_customers
    joined = c.join(per_zip, c["customer_zip_code_prefix"] == per_zip["__zip"], "left")
    return joined.groupBy("customer_id", "customer_unique_id").agg(
        F.sum(F.coalesce(F.col("geo_rows"), F.lit(1))).alias("dim_rows")
    )


def highest_ltv_from_weights(
    fact_order_items: DataFrame, fact_orders: DataFrame, people: DataFrame
) -> DataFrame:
    """``highest_ltv_customer`` given the dimension's rows per (customer id, person) as ``dim_rows``.

    Orders of unknown customers are left out after the sums, not by the join. So the orders are read and shuffled
    as in ``top_customers``, and a job with both reports does that once.
    """
    per_order = fact_orders.select("order_id", "customer_id").join(
        order_totals(fact_order_items), "order_id"
    )
    joined = per_order.join(people, "customer_id", "left")
    known = F.col("dim_rows").isNotNull()
    value = F.col("order_total") * F.col("dim_rows").cast("decimal(20,0)")
    return (
        joined.groupBy("customer_unique_id")
        .agg(
            F.sum(value).cast(LINE_TOTAL_TYPE).alias("ltv"),
            F.count_distinct(F.when(known, F.col("order_id"))).alias("total_orders"),
            F.count("dim_rows").alias("matches"),
        )
        .where(F.col("matches") > 0)
        .select("customer_unique_id", "ltv", "total_orders")
        .orderBy(F.desc("ltv"), F.asc("customer_unique_id"))
        .limit(1)
    )


def ltv_by_customer_segment(
    fact_order_items: DataFrame, fact_orders: DataFrame, stg_customers: DataFrame
) -> DataFrame:
    """Lifetime value per customer segment: home state by purchase frequency.

    A person is a ``customer_unique_id``. Their lifetime value is the line
    total of all items of their orders, their frequency segment is
    ``one_time`` (one distinct order) or ``repeat``, and their home state is
    the state on the customer record of their latest purchase. Each segment
    reports its people, their total and mean value and mean distinct orders,
    highest mean value first.
    """
    per_order = fact_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        order_totals(fact_order_items), "order_id"
    )
    records = stg_customers.select("customer_id", "customer_unique_id", "customer_state")
    rows = per_order.join(records, "customer_id")
    people = rows.groupBy("customer_unique_id").agg(
        F.sum("order_total").alias("ltv"),
        F.count_distinct("order_id").alias("orders"),
        F.max(F.struct("order_purchase_timestamp", "customer_state"))["customer_state"].alias(
            "customer_state"
        ),
    )
    segmented = people.withColumn(
        "frequency_segment",
        F.when(F.col("orders") > 1, F.lit("repeat")).otherwise(F.lit("one_time")),
    )
    return (
        segmented.groupBy("customer_state", "frequency_segment")
        .agg(
            _rows().alias("customers"),
            F.sum("ltv").cast(LINE_TOTAL_TYPE).alias("total_ltv"),
            F.avg("ltv").cast("double").alias("avg_ltv"),
            F.avg("orders").cast("double").alias("avg_orders"),
        )
        .orderBy(F.desc("avg_ltv"), F.asc("customer_state"), F.asc("frequency_segment"))
    )


def orders_by_region(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer state, largest first.

    ``customers`` needs ``customer_id`` and ``customer_state``. A customer
    repeated by the geolocation fan-out of the dimension repeats pairs, which
    the distinct count absorbs; pass the staged customers to avoid the
    repeats altogether.
    """
    states = customers.select("customer_id", "customer_state")
    pairs = fact_orders.select("order_id", "customer_id").join(states, "customer_id")
    return (
        pairs.groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc("customer_state"))
    )


def approx_orders_by_state(fact_orders: DataFrame, customers: DataFrame, log2_size: int = 13) -> DataFrame:
    """``orders_by_region`` estimated with HyperLogLog sketches of 2^``log2_size`` registers (error about 1%).

    Each task folds its order ids into one sketch per state, so only
    sketches are shuffled, not the ids.
    """
    states = customers.select("customer_id", "customer_state")
    pairs = fact_orders.select("order_id", "customer_id").join(states, "customer_id")
    return (
        pairs.groupBy("customer_state")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", F.lit(log2_size))).cast("double")
             .alias("approx_total_orders"))
        .orderBy(F.desc("approx_total_orders"), F.asc("customer_state"))
    )


# -- products and categories ----------------------------------------------


def top_products_by_qty(fact_order_items: DataFrame, dim_products: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products with the most item rows (one row is one unit), with their category."""
    counts = fact_order_items.groupBy("product_id").agg(_rows().alias("n"))
    joined = counts.join(_product_categories(dim_products), "product_id")
    return (
        joined.groupBy("product_id", "product_category_name")
        .agg(F.sum("n").alias("total_items"))
        .orderBy(F.desc("total_items"), F.asc("product_id"))
        .limit(k)
    )


def revenue_by_category(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Line totals per product category, largest first; items without a product row drop out."""
    per_product = fact_order_items.groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    joined = per_product.join(_product_categories(dim_products), "product_id")
    return (
        joined.groupBy("product_category_name")
        .agg(F.sum("revenue").cast(LINE_TOTAL_TYPE).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("product_category_name"))
    )


def _items_with_delivery(fact_orders: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Item rows with their order's delivery days; ``items`` counts the item x order row pairs.

    Order rows are first counted per (order, delivery days), so copies of an
    order row become one weighted row before the join; the per-product sums
    that follow are partially aggregated before their shuffle.
    """
    items = fact_order_items.select("order_id", "product_id")
    days = fact_orders.groupBy("order_id", "delivery_days").agg(_rows().alias("items"))
    return items.join(days, "order_id")


def avg_delivery_by_category(
    fact_orders: DataFrame, fact_order_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Mean delivery days per category, weighted by item, fastest first (NULL first).

    Order rows are reduced to one sum per order id, so they are shuffled once.
    """
    days = fact_orders.groupBy("order_id").agg(
        F.sum("delivery_days").alias("day_sum"), F.count("delivery_days").alias("day_n")
    )
    per_product = fact_order_items.select("order_id", "product_id").join(days, "order_id").groupBy("product_id").agg(
        F.sum("day_sum").alias("day_sum"), F.sum("day_n").alias("day_n")
    )
    joined = per_product.join(_product_categories(dim_products), "product_id")
    return (
        joined.groupBy("product_category_name")
        .agg(_safe_ratio(F.sum("day_sum"), F.sum("day_n")).alias("avg_delivery_days"))
        .orderBy(F.asc_nulls_first("avg_delivery_days"), F.asc("product_category_name"))
    )


def approx_median_delivery_by_category(
    fact_orders: DataFrame, fact_order_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Median delivery days per category, weighted by item (the lower median).

    Items are reduced to a weight per (category, delivery days). That table
    is bounded by the categories times the distinct day counts, so the
    median is found exactly with a running sum per category at the cost an
    approximate sketch would have. Categories with no known delivery are absent.
    """
    pairs = _items_with_delivery(fact_orders, fact_order_items).where(
        F.col("delivery_days").isNotNull()
    )
    per_product = pairs.groupBy("product_id", "delivery_days").agg(F.sum("items").alias("w"))
    weights = (
        per_product.join(_product_categories(dim_products), "product_id")
        .groupBy("product_category_name", "delivery_days")
        .agg(F.sum("w").alias("w"))
    )
    by_cat = Window.partitionBy("product_category_name")
    running = by_cat.orderBy("delivery_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = weights.select(
        "product_category_name",
        "delivery_days",
        "w",
        F.sum("w").over(running).alias("upto"),
        F.ceil(F.sum("w").over(by_cat) / 2).alias("middle"),
    )
    return (
        ranked.where((F.col("upto") >= F.col("middle")) & (F.col("upto") - F.col("w") < F.col("middle")))
        .select("product_category_name", F.col("delivery_days").alias("median_delivery_days"))
        .orderBy("product_category_name")
    )


def _review_weights(fact_orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Per order: score sum and scored count of its reviews, times its order rows, and pair count."""
    reviews = order_reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        _rows().alias("review_rows"),
    )
    orders = fact_orders.groupBy("order_id").agg(_rows().alias("order_rows"))
    return reviews.join(orders, "order_id")


def avg_review_by_category(
    dim_products: DataFrame,
    fact_order_items: DataFrame,
    fact_orders: DataFrame,
    order_reviews: DataFrame,
) -> DataFrame:
    """Mean review score per category over item x review pairs, highest first (NULL last).

    An order with 3 items and 2 reviews contributes 6 pairs. Reviews and
    order rows are reduced per order and joined to the item rows on the
    order id, and the pair counts are multiplied out, so no pair row is
    ever built.
    """
    items = fact_order_items.select("order_id", "product_id")
    weighted = items.join(_review_weights(fact_orders, order_reviews), "order_id")
    mult = F.col("order_rows")
    per_product = weighted.groupBy("product_id").agg(
        F.sum(mult * F.col("score_sum")).alias("score_sum"),
        F.sum(mult * F.col("score_n")).alias("score_n"),
    )
    joined = per_product.join(_product_categories(dim_products), "product_id")
    return (
        joined.groupBy("product_category_name")
        .agg(_safe_ratio(F.sum("score_sum"), F.sum("score_n")).alias("avg_review_score"))
        .orderBy(F.desc_nulls_last("avg_review_score"), F.asc("product_category_name"))
    )


# -- orders over time and delivery ------------------------------------------


def monthly_orders_trend(fact_orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase month ``YYYY-MM``, oldest first; empty months absent."""
    return (
        fact_orders.groupBy(month_label("order_purchase_timestamp").alias("month"))
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy(F.asc_nulls_first("month"))
    )


def monthly_revenue_trend(fact_orders: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Line totals per purchase month of the order, oldest first; months without items absent."""
    months = fact_orders.select("order_id", month_label("order_purchase_timestamp").alias("month"))
    joined = months.join(order_totals(fact_order_items), "order_id")
    return (
        joined.groupBy("month")
        .agg(F.sum("order_total").cast(LINE_TOTAL_TYPE).alias("total_revenue"))
        .orderBy(F.asc_nulls_first("month"))
    )


def on_time_vs_delayed(fact_orders: DataFrame) -> DataFrame:
    """Orders delivered by the estimate and after it, and the on-time share of all order rows.

    A NULL delivery or estimate puts a row in neither count but keeps it in
    the denominator. The share is rounded to 2 decimals; NULL with no rows.
    """
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    counts = fact_orders.agg(
        F.count_if(delivered <= estimate).alias("on_time_orders"),
        F.count_if(delivered > estimate).alias("delayed_orders"),
        _rows().alias("orders"),
    )
    return counts.select(
        "on_time_orders",
        "delayed_orders",
        F.round(100 * F.col("on_time_orders") / F.nullif(F.col("orders"), F.lit(0)), 2)
        .cast("double")
        .alias("pct_on_time"),
    )


# -- payments ----------------------------------------------------------------


def payment_methods_distribution(fact_payments: DataFrame) -> DataFrame:
    """Sum of payment value per payment type, largest first (NULL last)."""
    return (
        fact_payments.groupBy("payment_type")
        .agg(F.sum("payment_value").alias("total_value"))
        .orderBy(F.desc_nulls_last("total_value"), F.asc("payment_type"))
    )


def revenue_by_payment_method(fact_payments: DataFrame) -> DataFrame:
    """Revenue per payment type, largest first: the payment values summed."""
    return (
        fact_payments.groupBy("payment_type")
        .agg(F.sum("payment_value").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc("payment_type"))
    )


def payment_type_counts(fact_payments: DataFrame) -> DataFrame:
    """Payments per type and their share of all payments, most used first.

    The share divides by a total over the aggregated rows, one per payment
    type, so the unpartitioned window sees a handful of rows.
    """
    counts = fact_payments.groupBy("payment_type").agg(_rows().alias("payments"))
    return counts.select(
        "payment_type",
        "payments",
        (F.col("payments") / F.sum("payments").over(Window.partitionBy())).cast("double").alias("share"),
    ).orderBy(F.desc("payments"), F.asc("payment_type"))


# -- sellers -------------------------------------------------------------------


def top_sellers_by_item_volume(fact_order_items: DataFrame, dim_sellers: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` sellers with the most item rows (not distinct orders), with city and state."""
    counts = fact_order_items.groupBy("seller_id").agg(_rows().alias("n"))
    joined = counts.join(dim_sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")
    return (
        joined.groupBy("seller_id", "seller_city", "seller_state")
        .agg(F.sum("n").alias("order_items_count"))
        .orderBy(F.desc("order_items_count"), F.asc("seller_id"))
        .limit(k)
    )


def avg_seller_rating(fact_order_items: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Mean review score per seller over the reviews of orders holding the seller's items.

    Each review of such an order counts once per seller however many of the
    seller's items the order holds. Reviews are reduced to per-order sums and
    joined to the item rows on the order id; the (order, seller) links are
    then deduplicated inside that order-partitioned output without another
    shuffle, and the per-seller sums are partially aggregated, so a seller
    with a large share of items is spread across tasks.
    """
    items = fact_order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
    reviews = order_reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n")
    )
    links = items.join(reviews, "order_id").dropDuplicates(["order_id", "seller_id"])
    return (
        links.groupBy("seller_id")
        .agg(
            _safe_ratio(F.sum("score_sum"), F.sum("score_n")).alias("avg_review_score"),
            F.sum("score_n").cast("long").alias("review_count"),
        )
        .orderBy(F.desc_nulls_last("avg_review_score"), F.asc("seller_id"))
    )
