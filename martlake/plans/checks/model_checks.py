"""Key and relationship checks declared on the marts.

``not_null`` and ``unique`` apply to the key of each keyed model; the
relationships tie orders to customers and items and payments to orders.
Every check is one aggregate over one column, so the scans read only that
column, and all of them run after the build: a failure undoes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.checks import check_not_null, check_relationship, check_unique

KEYED_MODELS = (
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("dim_sellers", "seller_id"),
    ("fact_orders", "order_id"),
)

RELATIONSHIPS = (
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_payments", "order_id", "fact_orders", "order_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_keys(models: Mapping[str, DataFrame], weights: Mapping[str, str] | None = None) -> DataFrame:
    """One row per keyed model: ``model, column_name, null_rows``.

    ``weights`` may name, per model, a column holding how many model rows
    each given row stands for.
    """
    weights = weights or {}

    def nulls(m: str, c: str):
        if m not in weights:
            return F.count_if(F.col(c).isNull())
        return F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col(weights[m]))), F.lit(0)).cast("long")

    return _union([
        models[m].agg(nulls(m, c).alias("null_rows")).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), "null_rows"
        )
        for m, c in KEYED_MODELS
    ])


def unique_keys(models: Mapping[str, DataFrame], weights: Mapping[str, str] | None = None) -> DataFrame:
    """Key values held by two or more rows: ``model, column_name, key_value, occurrences``.

    ``weights`` may name, per model, a column holding how many model rows
    each given row stands for.
    """
    weights = weights or {}
    return _union([
        check_unique(models[m], c, weights.get(m)).select(
            F.lit(m).alias("model"),
            F.lit(c).alias("column_name"),
            F.col("key_value").cast("string").alias("key_value"),
            "occurrences",
        )
        for m, c in KEYED_MODELS
    ])


def relationships(models: Mapping[str, DataFrame]) -> DataFrame:
    """Child values with no parent: ``relationship, key_value, child_rows``."""
    return _union([
        check_relationship(models[child], col, models[parent], field).select(
            F.lit(f"{child}.{col}").alias("relationship"),
            F.col("key_value").cast("string").alias("key_value"),
            "child_rows",
        )
        for child, col, parent, field in RELATIONSHIPS
    ])


def run_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """All eleven checks: ``model, column_name, check_name, failures`` (0 when it passes)."""
    frames = []
    for m, c in KEYED_MODELS:
        frames.append(
            check_not_null(models[m], c).agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                    F.lit("not_null").alias("check_name"), "failures")
        )
        frames.append(
            check_unique(models[m], c).agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                    F.lit("unique").alias("check_name"), "failures")
        )
    for child, col, parent, field in RELATIONSHIPS:
        frames.append(
            check_relationship(models[child], col, models[parent], field)
            .agg(F.coalesce(F.sum("child_rows"), F.lit(0)).cast("long").alias("failures"))
            .select(F.lit(child).alias("model"), F.lit(col).alias("column_name"),
                    F.lit("relationships").alias("check_name"), "failures")
        )
    return _union(frames)
