"""How likely a delivered order is to get a bad review, so that customer service can step in first."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import calendar_days

LEAST = 1e-6


def _between(value, low: float, high: float):
    """``value`` within bounds, so that no odd date or price dominates; NULL counts as 0."""
    return F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), value.cast("double"))), F.lit(0.0))


def delivered_orders(orders: DataFrame, items: DataFrame) -> tuple[DataFrame, list[str]]:
    """A row per delivered order with ``order_id``, ``bought`` and what is known at delivery, and the names of the latter.

    Rows that repeat an order are put together: its earliest purchase, and the latest of its other dates.
    """
    placed = orders.where("order_id is not null").groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("bought"), F.max("order_delivered_customer_date").alias("delivered"),
        F.max("order_estimated_delivery_date").alias("promised"), F.max("order_delivered_carrier_date").alias("sent"),
    ).where("delivered is not null and bought is not null")
    content = items.groupBy("order_id").agg(
        F.count("*").alias("units"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.max("shipping_limit_date").alias("ship_by"), (F.min("seller_id") != F.max("seller_id")).alias("several_sellers"))
    late = calendar_days("promised", "delivered")
    known = {
        "is_late": _between((late > 0).cast("int"), 0, 1), "days_late": _between(late, 0, 30), "days_early": _between(-late, 0, 30),
        "days_to_deliver": _between(calendar_days("bought", "delivered"), 0, 60),
        "sent_late": _between((F.col("sent") > F.col("ship_by")).cast("int"), 0, 1),
        "units": _between(F.col("units"), 0, 20), "several_sellers": _between(F.col("several_sellers").cast("int"), 0, 1),
        "price": F.log1p(_between(F.col("price"), 0, 1e6)), "freight": F.log1p(_between(F.col("freight"), 0, 1e6)),
    }
    return placed.join(content, "order_id", "left").select("order_id", "bought", *[c.alias(n) for n, c in known.items()]), list(known)


def fit_review_risk(orders: DataFrame, items: DataFrame, reviews: DataFrame, before: str) -> PipelineModel:
    """Learn from the reviewed orders bought before a time. A review is bad if it has a score of 1 or 2.

    One made-up bad order and one good one are added, so there's always something to learn from.
    """
    delivered, known = delivered_orders(orders.where("order_id is not null"), items)
    bad = reviews.where("review_score is not null").groupBy("order_id").agg(F.max((F.col("review_score") <= 2).cast("double")).alias("bad"))
    learned = delivered.where(F.col("bought") < F.lit(before).cast("timestamp_ntz")).join(bad, "order_id").select("bad", *known)
    typical = learned.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in known])
    both = typical.select(F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("bad"), *known)
    return Pipeline(stages=[
        VectorAssembler(inputCols=known, outputCol="known"),
        LogisticRegression(featuresCol="known", labelCol="bad", regParam=0.001, maxIter=50),
    ]).fit(learned.unionByName(both))


def review_risk(model: PipelineModel, orders: DataFrame, items: DataFrame, since: str) -> DataFrame:
    """``order_id, bad_probability`` of every delivered order bought at or after a time."""
    delivered, _ = delivered_orders(orders, items)
    chance = vector_to_array("probability")[1]
    return model.transform(delivered.where(F.col("bought") >= F.lit(since).cast("timestamp_ntz"))).select(
        "order_id", F.greatest(F.lit(LEAST), F.least(F.lit(1 - LEAST), chance)).alias("bad_probability"))
