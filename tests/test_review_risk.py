"""Predicted bad reviews: better than their share on held-out orders, and defined without anything to learn from."""

from __future__ import annotations

import math

from martlake import entities as E
from martlake.plans import jobs
from martlake.plans.review_risk import delivered_orders, fit_review_risk, review_risk
from martlake.sources.tables import read_table
from tests.frames import frame, ts

SPLIT = "2025-05-01 00:00:00"


def test_predictions_beat_the_share_of_bad_orders(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {r["order_id"]: r["bad_probability"] for r in jobs.predict_bad_reviews(spark, root, SPLIT).collect()}
    delivered, _ = delivered_orders(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items"))
    bad = read_table(spark, root, "order_reviews").where("review_score is not null").selectExpr("order_id", "review_score <= 2 as bad")
    bad = bad.groupBy("order_id").agg({"bad": "max"}).toDF("order_id", "bad")
    rows = delivered.join(bad, "order_id", "left").selectExpr("order_id", f"bought >= timestamp_ntz'{SPLIT}' as later", "bad").collect()
    assert set(got) == {r["order_id"] for r in rows if r["later"]} and all(0 < p < 1 for p in got.values())
    known = [r["bad"] for r in rows if not r["later"] and r["bad"] is not None]
    share = sum(known) / len(known)
    held_out = [(r["bad"], got[r["order_id"]]) for r in rows if r["later"] and r["bad"] is not None]
    loss = lambda pairs: -sum(math.log(p if b else 1 - p) for b, p in pairs) / len(held_out)
    assert len(held_out) > 1000 and loss(held_out) < 0.98 * loss([(b, share) for b, _ in held_out])


def test_without_reviews_every_order_is_even(spark):
    order = lambda i, bought, delivered: dict(order_id=i, order_purchase_timestamp=ts(bought), order_delivered_customer_date=ts(delivered))
    orders = frame(spark, E.ORDERS, [
        order("a", "2025-06-01", "2025-06-09"), order("a", "2025-06-01", None), order("b", "2025-06-01", None),
        order("c", None, "2025-06-09"), order("d", "2025-01-01", "2025-01-09"), order(None, "2025-06-01", "2025-06-09")])
    items, reviews = frame(spark, E.ORDER_ITEMS, []), frame(spark, E.ORDER_REVIEWS, [])
    model = fit_review_risk(orders, items, reviews, SPLIT)
    assert [(r[0], round(r[1], 6)) for r in review_risk(model, orders, items, SPLIT).collect()] == [("a", 0.5)]
