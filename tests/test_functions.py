"""Column expressions and small-model edge cases."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from martlake import entities as E
from martlake.operators.checks import check_not_null, check_relationship, check_unique
from martlake.plans.models import dim_calendar
from martlake.plans.reports import business as R
from martlake.plans.models.star import fact_orders, int_orders_enriched
from martlake.sources.jdbc import extract_window
from tests.frames import frame


def test_calendar_span_and_sunday_weeks(spark):
    cal = dim_calendar(spark, "2016-01-01", "2025-08-25")
    rows = cal.orderBy("date_day").collect()
    assert len(rows) == 3890
    assert rows[-1]["date_day"] == _dt.date(2026, 8, 25)
    by_day = {r["date_day"]: r for r in rows}
    assert by_day[_dt.date(2016, 1, 1)]["week"] == 0
    assert by_day[_dt.date(2017, 1, 1)]["week"] == 1
    for d, r in by_day.items():
        assert r["week"] == int(d.strftime("%U"))
        assert r["day_name"] == d.strftime("%A")
        assert r["year_month"] == d.strftime("%Y-%m")
        assert r["quarter"] == (d.month - 1) // 3 + 1


def test_on_time_with_no_orders_is_one_row(spark):
    empty = fact_orders(int_orders_enriched(frame(spark, E.ORDERS, [])))
    assert [tuple(r) for r in R.on_time_vs_delayed(empty).collect()] == [(0, 0, None)]
    assert [tuple(r) for r in R.avg_orders_per_customer(empty).collect()] == [(None,)]


def test_lifetime_value_leaves_out_orders_of_unknown_customers(spark):
    orders = spark.createDataFrame(
        [("o1", "c1"), ("o2", "gone"), ("o3", None), ("o4", "c2")], "order_id string, customer_id string")
    items = spark.createDataFrame(
        [("o1", 5), ("o2", 90), ("o3", 70), ("o4", 8)], "order_id string, line_total int"
    ).withColumn("line_total", F.col("line_total").cast("decimal(18,2)"))
    people = spark.createDataFrame(
        [("c1", "u1"), ("c2", None), ("c2", None)], "customer_id string, customer_unique_id string")
    assert [tuple(r) for r in R.highest_ltv_customer(items, orders, people).collect()] == [(None, 16, 1)]
    assert R.highest_ltv_customer(items, orders, people.limit(0)).collect() == []


def test_key_checks_on_repeats_and_nulls(spark):
    keys = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    assert check_not_null(keys, "k").count() == 2
    assert [tuple(r) for r in check_unique(keys, "k").collect()] == [("a", 3)]
    child = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [tuple(r) for r in check_relationship(child, "k", parent, "k").collect()] == [("x", 2)]


def test_day_window_is_half_open(spark):
    start = _dt.datetime(2025, 8, 22)
    hours = spark.createDataFrame(
        [(start + _dt.timedelta(hours=h),) for h in range(72)], "ts timestamp_ntz"
    )
    got = [r["ts"] for r in extract_window(hours, "ts", "2025-08-24").collect()]
    assert len(got) == 24
    assert min(got) == _dt.datetime(2025, 8, 23) and max(got) == _dt.datetime(2025, 8, 23, 23)


def test_delivery_days_cross_calendar_dates(spark):
    orders = frame(spark, E.ORDERS, [
        dict(order_id="a", order_purchase_timestamp=_dt.datetime(2018, 1, 31, 23),
             order_delivered_customer_date=_dt.datetime(2018, 2, 1, 1)),
        dict(order_id="b", order_purchase_timestamp=_dt.datetime(2018, 2, 5, 8),
             order_delivered_customer_date=_dt.datetime(2018, 2, 3, 9)),
        dict(order_id="c", order_purchase_timestamp=_dt.datetime(2018, 2, 5, 8)),
    ])
    got = dict((r["order_id"], r["delivery_days"])
               for r in fact_orders(int_orders_enriched(orders)).collect())
    assert got == {"a": 1, "b": -2, "c": None}


def test_line_total_keeps_nine_decimals(spark):
    from martlake.functions import line_total
    df = spark.createDataFrame([(None, None)], "price decimal(18,2), freight_value decimal(18,2)")
    assert df.select(line_total()).schema[0].dataType.simpleString() == "decimal(38,9)"
    assert df.select(line_total().alias("t")).first()["t"] == 0
    assert df.select(F.lit(1)).count() == 1


def test_scale_settings_grow_partitions_with_the_input():
    from martlake.session import scale_settings

    small = scale_settings(48 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = scale_settings(100 * 1024**4, 8000)
    assert 8000 <= int(big["spark.sql.shuffle.partitions"]) <= 50_000  # as many as a driver can track
    assert int(big["spark.sql.files.maxPartitionBytes"]) >= 100 * 1024**4 // 50_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_calendar_for_orders_spans_first_purchase_year_to_a_year_past_the_last(spark, sf001):
    from martlake.plans import jobs

    purchases = [r[0] for r in spark.read.parquet(f"{sf001}/shop_orders.parquet")
                 .select("order_purchase_timestamp").collect() if r[0] is not None]
    first = _dt.date(min(purchases).year, 1, 1)
    last = max(purchases).date() + _dt.timedelta(days=365)
    days = [r["date_day"] for r in jobs.dim_calendar(spark, sf001).orderBy("date_day").collect()]
    assert days[0] == first and days[-1] == last
    assert len(days) == (last - first).days + 1 == len(set(days))


def test_apply_scale_settings_sets_the_session(spark):
    from martlake.session import apply_scale_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        applied = apply_scale_settings(spark, 3 * 128 * 1024 * 1024, total_cores=2)
        assert spark.conf.get("spark.sql.shuffle.partitions") == applied["spark.sql.shuffle.partitions"] == "3"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
