"""Column data checks. A check passes when it returns no rows.

NULL handling follows the usual warehouse tests: ``not_null`` counts NULLs,
``unique`` ignores them, and a relationship never fails on a NULL child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """One row per non-NULL value of ``column`` held by two or more rows: ``key_value, occurrences``.

    With ``weight``, each input row stands for that many rows of the checked
    model, so a model's repeats can be checked without building them. The
    count is a hash aggregate with a map-side partial phase, so a value
    repeated many times is reduced before the shuffle.
    """
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(rows.cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values missing from ``parent.field``: ``key_value, child_rows``.

    The child is counted per value before the anti join, so only one row per
    distinct value is shuffled against the parent's distinct keys. The parent is
    counted as in :func:`check_unique`, so Spark shuffles its keys once when one job runs both.
    """
    counted = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = (
        parent.where(F.col(field).isNotNull())
        .groupBy(F.col(field).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("parent_rows"))
        .where(F.col("parent_rows") > 0)
    )
    return counted.join(parents, on="key_value", how="left_anti")
