"""Extracts from an operational database over JDBC.

A full extract reads every row and column, split into range partitions on a
numeric, date or timestamp column when one is given so that executors read
in parallel. The incremental extract keeps the half-open day before the run
date; both bounds reach the database as a pushed predicate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from martlake.functions import half_open_day_window


def extract_full(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table. With ``partition_column`` the read is split into ``num_partitions`` ranges."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def extract_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
    quote: str = '"',
) -> DataFrame:
    """Read a whole table in ``num_partitions`` ranges of ``column`` (numeric, date or timestamp).

    The range comes from the database itself: one query run there returns
    the column's minimum and maximum, and each executor then reads its own
    slice. Rows with a NULL ``column`` land in the first slice, so nothing
    is left out. An empty table is read in one partition. The column is
    quoted with ``quote`` under the exact name the database reports (use a
    backtick for databases that do not take ANSI quotes).
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    fields = extract_full(spark, url, table, props).schema.fieldNames()
    exact = next((f for f in fields if f.lower() == column.lower()), column)
    quoted = f"{quote}{exact}{quote}"
    row = spark.read.jdbc(
        url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds", properties=props
    ).first()
    values = {k.lower(): v for k, v in row.asDict().items()} if row is not None else {}
    lo, hi = values.get("lo"), values.get("hi")
    if lo is None:
        return extract_full(spark, url, table, props, fetch_size=fetch_size)
    if not isinstance(lo, int):
        lo, hi = str(lo), str(hi)
    return extract_full(
        spark, url, table, props,
        partition_column=quoted, lower_bound=lo, upper_bound=hi,
        num_partitions=num_partitions, fetch_size=fetch_size,
    )


def extract_window(source: DataFrame, ts_column: str, ds: str | _dt.date) -> DataFrame:
    """Rows whose ``ts_column`` lies in ``[ds - 1 day, ds)``; NULL timestamps never qualify."""
    return source.where(half_open_day_window(ts_column, ds))
