"""A dashboard table of sales by month, customer state and category that follows the orders landing table.

The mart is partitioned by purchase month. Each partition also keeps a fingerprint of the landing rows that it was
built from. A refresh compares these with the landing table and rewrites only the months that differ, so it can be
repeated after a stop, and a run that changed nothing writes nothing.

A month without sales keeps one row without items, which :func:`sales_mart` leaves out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import category_or_unknown, line_total, month_label
from martlake.functions.expressions import LINE_TOTAL_TYPE
from martlake.operators.key_filter import mark_likely
from martlake.sources.warehouse import Warehouse

TABLE = "sales_by_month"
COLUMNS = ("month", "customer_state", "product_category_name", "orders", "items", "revenue", "last_run")
SCHEMA = (f"customer_state string, product_category_name string, orders bigint, items bigint, revenue {LINE_TOTAL_TYPE}, "
          "last_run date, landed string, month string")


def _table(wh: Warehouse) -> str:
    return wh.partitioned_table(wh.marts_db, TABLE, SCHEMA, "month")


def sales_mart(wh: Warehouse) -> DataFrame:
    """The stored mart: distinct orders, items and revenue, and the latest run that changed the month (NULL if none did)."""
    return wh.spark.table(_table(wh)).where("items > 0").select(*COLUMNS)


def _fingerprints(orders: DataFrame) -> DataFrame:
    """``month, landed``: a text that changes with the month's rows, repeats included, but not with their order.

    The hash skips NULLs, so it also takes in which columns are NULL.
    """
    row = F.xxhash64(*orders.columns, *[F.col(c).isNull() for c in orders.columns]).cast("decimal(20,0)")
    return orders.groupBy(month_label("order_purchase_timestamp").alias("month")).agg(
        F.concat_ws(":", F.count("*"), F.sum(row)).alias("landed"))


def _likely(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't in ``wanted``, so that a join shuffles fewer."""
    return mark_likely(rows, wanted, [column], "__likely").where("__likely").drop("__likely")


def refresh_sales_mart(
    wh: Warehouse, orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
    run: str | _dt.date | None = None,
) -> list[str | None]:
    """Rebuild the months whose ``orders`` rows changed since the last refresh; returns them.

    ``run`` is the date to record as their last run. The first refresh builds every month. Only changed orders are looked for:
    after changes of the other tables alone, the months concerned stay as they are.
    """
    name = _table(wh)
    stored = wh.spark.table(name).groupBy("month").agg(F.max("landed").alias("was")).withColumnRenamed("month", "stored_month")
    changed = _fingerprints(orders).join(stored, F.col("month").eqNullSafe(F.col("stored_month")), "full").where(
        ~F.col("landed").eqNullSafe(F.col("was"))).select(F.coalesce("month", "stored_month").alias("month"), "landed")
    rows = changed.collect()  # one row per month
    if not rows:
        return []
    months = wh.spark.createDataFrame(rows, "changed_month string, landed string")
    same_month = F.col("changed_month").eqNullSafe(F.col("month"))
    placed = orders.select("order_id", "customer_id", month_label("order_purchase_timestamp").alias("month")).join(
        F.broadcast(months), same_month, "left_semi")
    sold = (
        _likely(items.select("order_id", "product_id", line_total().alias("amount")), placed, "order_id")
        .join(products.select("product_id", category_or_unknown().alias("product_category_name")), "product_id"))
    group = ("month", "customer_state", "product_category_name")
    sales = (
        placed.join(_likely(customers.select("customer_id", "customer_state"), placed, "customer_id"), "customer_id")
        .join(sold, "order_id")
        .groupBy("order_id", *group).agg(F.count("*").alias("items"), F.sum("amount").alias("revenue"))  # where the join left them
        .groupBy(*group).agg(F.count("*").alias("orders"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue")))
    day = None if run is None else str(run)
    months.join(sales, same_month, "left").select(
        "customer_state", "product_category_name", F.coalesce("orders", F.lit(0)), F.coalesce("items", F.lit(0)),
        F.coalesce("revenue", F.lit(0)).cast(LINE_TOTAL_TYPE), F.lit(day).cast("date"), "landed", "changed_month",
    ).repartition("changed_month").write.insertInto(name, overwrite=True)
    return [r["month"] for r in rows]
