"""Compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "shop_orders", "order_updates", "order_items", "order_payments", "order_reviews",
    "products", "product_category_name_translation", "sellers", "customers", "geolocation",
    "leads_qualified", "leads_closed",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, con, sql: str, ordered_by: int | None = None) -> None:
    """Same columns and rows; with ``ordered_by``, the same sequence in that column too."""
    cols, expected = duck_rows(con, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalise(actual), normalise(expected)
    for x, y in zip(a, e):
        assert x == y, (x, y)
    if ordered_by is not None:
        assert [_norm(r[ordered_by]) for r in actual] == [_norm(r[ordered_by]) for r in expected]
