"""Reports for running the marketplace: how sellers do, what money is due, and what buyers complain about."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import category_or_unknown, line_total, month_label
from martlake.functions.expressions import LINE_TOTAL_TYPE

MONEY_TOTAL = "decimal(28,2)"
WORD = r"\p{L}[\p{L}\p{M}]*"


def seller_monthly_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each seller's sales, cancellations, late dispatch and ratings by purchase month.

    Items meet their order's rows, and items without a seller or an order drop out. ``revenue_change`` compares with the
    calendar month before, in which a seller without sales earned 0. It is NULL where the purchase time is unknown.
    A review counts once per seller and month, however many items its order has.

    Items are summed per order and seller first. That step, the order join and the review join all go by order id, so a
    seller with a large share of all sales is spread over the cluster until few rows are left.
    """
    sold = items.where("seller_id is not null").select("order_id", "seller_id", "shipping_limit_date", line_total().alias("amount"))
    placed = orders.select("order_id", "order_status", "order_delivered_carrier_date",
                           F.trunc("order_purchase_timestamp", "month").alias("month_start"))
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = sold.join(placed, "order_id").groupBy("order_id", "seller_id", "month_start").agg(
        F.count("*").alias("pairs"), F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        F.count_if(late).alias("late"), F.count(late).alias("dispatched"))
    scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))
    months = per_order.join(scores, "order_id", "left").groupBy("seller_id", "month_start").agg(
        F.count("*").alias("orders"), F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
        (F.sum("canceled") / F.sum("pairs")).alias("canceled_share"),
        F.try_divide(F.sum("late"), F.sum("dispatched")).alias("late_dispatch_share"),
        F.try_divide(F.sum("score"), F.sum("scores")).alias("avg_review_score"))
    by_month = Window.partitionBy("seller_id").orderBy("month_start")
    follows = F.lag("month_start").over(by_month) == F.add_months("month_start", -1)
    before = F.when(follows, F.lag("revenue").over(by_month)).otherwise(F.lit(0).cast(MONEY_TOTAL))
    change = F.when(F.col("month_start").isNotNull(), F.col("revenue") - before)
    return months.select(
        "seller_id", month_label("month_start").alias("month"), "orders", F.col("revenue").cast(LINE_TOTAL_TYPE).alias("revenue"),
        change.cast(LINE_TOTAL_TYPE).alias("revenue_change"), "canceled_share", "late_dispatch_share", "avg_review_score")


def installment_receivables(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """The money that falls due per month and payment type when installments are collected monthly.

    The first part is due in the order's earliest purchase month. All parts are equal, cut to whole cents, and the first also
    takes what is left over, so the amounts add up to the payments. A payment without a known purchase is one part
    with a NULL month.

    Payments of equal month, type and number of parts are summed before they are split, so no payment is multiplied.
    """
    first = orders.groupBy("order_id").agg(F.trunc(F.min("order_purchase_timestamp"), "month").alias("start"))
    cents = (F.coalesce("payment_value", F.lit(0)) * 100).cast("long")
    parts = F.when(F.col("start").isNotNull() & (F.col("payment_installments") > 1), F.col("payment_installments")).otherwise(1)
    split = payments.join(first, "order_id", "left").select(
        "start", "payment_type", cents.alias("cents"), parts.cast("long").alias("n")).withColumn("part", F.expr("cents div n"))
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)"))
    alike = split.groupBy("start", "payment_type", "n").agg(
        F.count("*").alias("parts"), total("part").alias("part"), total("cents").alias("cents"))
    due = alike.select("*", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("later"))
    amount = F.when(F.col("later") == 0, F.col("cents") - F.col("part") * (F.col("n") - 1)).otherwise(F.col("part"))
    return due.groupBy(month_label(F.add_months("start", F.col("later"))).alias("due_month"), "payment_type").agg(
        F.sum("parts").alias("parts"), (F.sum(amount.cast("decimal(28,0)")) / 100).cast(MONEY_TOTAL).alias("amount"))


@F.pandas_udf(T.StringType())
def _composed_lower(texts: pd.Series) -> pd.Series:
    """Lower case with letters and their accents as one character; Spark has no function that composes them."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()))


def complaint_words(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """How much more often each word occurs in bad reviews (1 or 2) than in good ones (4 or 5), by product category.

    Repeated reviews count once. A review belongs to every category in its order, and counts once there for each
    word in its title or message. Case doesn't matter, accents do. ``weight`` is the ratio of the word's smoothed shares of bad and
    good reviews with any word, above 1 for complaints.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    rated = (
        reviews.distinct().where("review_score in (1, 2, 4, 5)")
        .select("order_id", (F.col("review_score") < 3).cast("int").alias("bad"), text.alias("text")).where("text != ''")
        .select("order_id", "bad", F.array_distinct(F.regexp_extract_all(_composed_lower("text"), F.lit(WORD), F.lit(0))).alias("words"))
        .where("size(words) > 0"))
    categories = items.select("order_id", "product_id").join(
        products.select("product_id", category_or_unknown().alias("product_category_name")), "product_id"
    ).select("order_id", "product_category_name").distinct()
    # The empty word stands for the review itself, so that one pass counts words and reviews alike.
    counted = rated.join(categories, "order_id").select(
        "product_category_name", "bad", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word")
    ).groupBy("product_category_name", "word").agg(
        F.sum("bad").alias("bad_reviews"), F.sum(1 - F.col("bad")).alias("good_reviews")).checkpoint()
    totals = counted.where("word = ''").select(
        "product_category_name", F.col("bad_reviews").alias("all_bad"), F.col("good_reviews").alias("all_good"))
    share = lambda n, of: (F.col(n) + 1) / (F.col(of) + 2)
    return counted.where("word != ''").join(totals, "product_category_name").select(
        "product_category_name", "word", "bad_reviews", "good_reviews",
        (share("bad_reviews", "all_bad") / share("good_reviews", "all_good")).alias("weight"))
