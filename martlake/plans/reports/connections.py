"""Reports that connect orders with one another, with places, with payments and with marketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import calendar_days, line_total, month_label
from martlake.functions.expressions import LINE_TOTAL_TYPE
from martlake.plans.reports.business import order_totals

BASKET_PART = 1000
EARTH_RADIUS_KM = 6371
MONEY_TOTAL = "decimal(28,2)"


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products with a common order, and how strongly each product points to the other.

    An order holds a product once, however many units it has. ``confidence_a_b`` is the share of the orders with
    a that also hold b, and ``lift`` compares the common orders with those that chance would bring.

    Orders with a single product are dropped before the pairing. The products of a very large order are dealt into parts of
    about ``BASKET_PART``, and each pair of parts is paired up in a task of its own.
    """
    baskets = items.where("product_id is not null").select("order_id", "product_id").distinct().checkpoint()
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / BASKET_PART).cast("int")
    dealt = baskets.join(sizes.where("size > 1"), "order_id").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    a = dealt.select("order_id", F.col("own").alias("part_a"), F.col("other").alias("part_b"), F.col("product_id").alias("product_id_a"))
    b = dealt.select("order_id", F.col("other").alias("part_a"), F.col("own").alias("part_b"), F.col("product_id").alias("product_id_b"))
    pairs = (
        a.join(b, ["order_id", "part_a", "part_b"]).where("product_id_a < product_id_b")
        .groupBy("product_id_a", "product_id_b").agg(F.count("*").alias("orders_together")))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    side = lambda s: orders.select(F.col("product_id").alias(f"product_id_{s}"), F.col("orders").alias(f"orders_{s}"))
    total = sizes.agg(F.count("*").alias("all_orders"))  # one row
    together = F.col("orders_together")
    return pairs.join(side("a"), "product_id_a").join(side("b"), "product_id_b").join(F.broadcast(total)).select(
        "product_id_a", "product_id_b", "orders_together", (together / F.col("orders_a")).alias("confidence_a_b"),
        (together / F.col("orders_b")).alias("confidence_b_a"),
        (together * F.col("all_orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def _distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str):
    """Great-circle distance by the haversine formula."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = lambda x: F.pow(F.sin(x / 2), 2)
    h = half(a - b) + F.cos(a) * F.cos(b) * half(F.radians(lng_a) - F.radians(lng_b))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def delivery_by_distance(
    items: DataFrame, fact_orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Freight, delivery time and lateness of items by the distance they travel, in steps of 100 km.

    A zip prefix lies at the mean of its points. Items to or from an unknown place form a group with a NULL distance.
    Items are first summed per order and seller, so the joins carry one row for each of those.
    """
    places = geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))

    def located(people: DataFrame, who: str) -> DataFrame:
        return people.select(f"{who}_id", F.col(f"{who}_zip_code_prefix").alias("zip")).join(places, "zip", "left").select(
            f"{who}_id", F.col("lat").alias(f"{who}_lat"), F.col("lng").alias(f"{who}_lng"))

    parcels = items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("n"), F.sum("freight_value").alias("freight"), F.count("freight_value").alias("n_freight"))
    pairs = (
        parcels.join(fact_orders, "order_id")
        .join(located(customers, "customer"), "customer_id").join(located(sellers, "seller"), "seller_id"))
    distance = _distance_km("customer_lat", "customer_lng", "seller_lat", "seller_lng")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    mean = lambda total, n: F.try_divide(F.sum(total).cast("double"), F.sum(n)).cast("double")
    return pairs.groupBy((F.floor(distance / 100) * 100).cast("long").alias("distance_from_km")).agg(
        F.sum("n").alias("items"), mean("freight", "n_freight").alias("avg_freight"),
        mean(F.col("delivery_days") * F.col("n"), F.when(F.col("delivery_days").isNotNull(), F.col("n"))).alias("avg_delivery_days"),
        mean(F.when(late, F.col("n")).when(~late, 0), F.when(late.isNotNull(), F.col("n"))).alias("late_share"))


def customer_cohort_retention(fact_orders: DataFrame, customers: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """How many people of each first-purchase month buy in later months, and for how much.

    ``months_since`` counts calendar months, so month 0 holds the whole cohort. Purchases are summed per person and month
    before people are told apart by their first one.
    """
    purchases = (
        fact_orders.where("order_purchase_timestamp is not null")
        .select("order_id", "customer_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(order_totals(fact_order_items), "order_id", "left"))
    spent = F.coalesce(F.sum("order_total"), F.lit(0)).cast(LINE_TOTAL_TYPE)
    months = purchases.groupBy("customer_unique_id", "month").agg(spent.alias("order_total"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "first").cast("long")
    cohorts = months.withColumn("first", first).groupBy(month_label("first").alias("cohort_month"), since.alias("months_since")).agg(
        F.count("*").alias("customers"), spent.alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def reconcile_order_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments don't add up to their items plus freight, to the cent.

    Rows repeated exactly count once. A total is NULL if the order has no row on that side, and counts as 0 in
    ``difference``, which is negative where too little was paid.
    """
    sums = lambda rows, amount, name: rows.distinct().groupBy("order_id").agg(F.sum(amount).cast(MONEY_TOTAL).alias(name))
    owed = sums(items, line_total(), "items_total")
    paid = sums(payments, F.coalesce("payment_value", F.lit(0).cast("decimal(18,2)")), "paid_total")
    zero = F.lit(0).cast(MONEY_TOTAL)
    difference = F.coalesce("paid_total", zero) - F.coalesce("items_total", zero)
    return owed.join(paid, "order_id", "full").where(~F.col("items_total").eqNullSafe(F.col("paid_total"))).select(
        "order_id", "items_total", "paid_total", difference.cast(MONEY_TOTAL).alias("difference"))


def lead_funnel_by_origin(leads_qualified: DataFrame, leads_closed: DataFrame, items: DataFrame) -> DataFrame:
    """Leads per marketing origin, the share won, the days that took, and what the won sellers sell.

    A seller counts once per origin. Leads are summed per origin and seller, which then meet the sellers' revenue.
    """
    won = leads_closed.select("mql_id", "seller_id", "won_date", F.lit(1).alias("won"))
    days = calendar_days("first_contact_date", "won_date")
    per_seller = leads_qualified.select("mql_id", "origin", "first_contact_date").join(won, "mql_id", "left").groupBy(
        "origin", "seller_id").agg(F.count("*").alias("leads"), F.count("won").alias("won"),
                                   F.sum(days).alias("days"), F.count(days).alias("n_days"))
    revenue = items.groupBy("seller_id").agg(F.sum(line_total()).alias("revenue"))
    return per_seller.join(revenue, "seller_id", "left").groupBy("origin").agg(
        F.sum("leads").alias("leads"), F.sum("won").alias("won"), (F.sum("won") / F.sum("leads")).alias("win_rate"),
        F.try_divide(F.sum("days"), F.sum("n_days")).alias("avg_days_to_win"), F.count("seller_id").alias("sellers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(LINE_TOTAL_TYPE).alias("revenue"))
