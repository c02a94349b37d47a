"""Sources and sinks: JDBC extracts, feed CSV parsing, HTTP fetch errors, snapshots and stages."""

from __future__ import annotations

import datetime as _dt
import urllib.error
import uuid

import pytest

from martlake import entities as E
from martlake.plans import daily
from martlake.sources import http_feed
from martlake.sources.jdbc import extract_full, extract_partitioned, extract_window
from martlake.sources.warehouse import MergeConflictError, Warehouse
from tests.frames import frame, ts

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_jdbc_full_and_window_extracts(spark):
    url = f"jdbc:derby:memory:m{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": DERBY}
    start = _dt.datetime(2025, 8, 22)
    rows = [(i, "s", start + _dt.timedelta(hours=i)) for i in range(72)]
    spark.createDataFrame(rows, "id bigint, status string, updated_at timestamp").write.jdbc(
        url, "ORDERS_SRC", properties=props)
    full = extract_full(spark, url, "ORDERS_SRC", props, partition_column="ID",
                        lower_bound=0, upper_bound=72, num_partitions=4)
    assert full.rdd.getNumPartitions() == 4
    assert full.count() == 72
    window = extract_window(extract_full(spark, url, "ORDERS_SRC", props), "UPDATED_AT",
                            "2025-08-24")
    plan = window._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ", 1)[1]
    assert "*GreaterThanOrEqual(updated_at" in pushed and "*LessThan(updated" in pushed
    assert window.count() == 24


def test_fetch_raises_on_error_status(monkeypatch):
    def refuse(url, timeout):
        raise urllib.error.HTTPError(url, 503, "unavailable", {}, None)

    monkeypatch.setattr(http_feed.urllib.request, "urlopen", refuse)
    with pytest.raises(urllib.error.HTTPError):
        list(http_feed.feed_lines("http://feed.invalid/payments.csv", 60))


def test_error_status_without_exception_still_fails(monkeypatch):
    class Answer:
        status = 500

        def close(self):
            pass

    monkeypatch.setattr(http_feed.urllib.request, "urlopen", lambda url, timeout: Answer())
    with pytest.raises(http_feed.FeedFetchError):
        list(http_feed.feed_lines("http://feed.invalid/sellers.csv", 60))


def test_feed_lines_rebuild_the_body(spark, tmp_path):
    # Made-up feed page: CR LF endings, a quoted line break and accented text.
    body = 'a,b\r\n1,"x\ny"\r\n2,ç\r\n'
    page = tmp_path / "page.csv"
    page.write_bytes(body.encode("utf-8"))
    rows = http_feed.read_feed_lines(spark, [page.as_uri()]).collect()
    assert "\n".join(r["line"] for r in rows) + "\n" == body


def test_feed_csv_keeps_zeros_quotes_and_line_breaks(spark, tmp_path):
    # Made-up feed page with a leading-zero zip, doubled quotes and a quoted line break.
    page = tmp_path / "page.csv"
    page.write_text(
        'seller_id,seller_zip_code_prefix,seller_city,seller_state\n'
        's1,01037,"sao ""paulo""",SP\n'
        's2,20000,"rio\nde janeiro",\n'
        's3,,  santos  ,SP\n',
        encoding="utf-8",
    )
    got = sorted(map(tuple, daily.read_feed_csv(
        spark, str(page), daily.FEED_SCHEMAS["sellers"]).collect()))
    assert got == [("s1", "01037", 'sao "paulo"', "SP"), ("s2", "20000", "rio\nde janeiro", None),
                   ("s3", None, "  santos  ", "SP")]


def test_failed_feed_fetch_leaves_table_and_archive(spark, tmp_path):
    wh = Warehouse.create(spark)
    page = tmp_path / "p.csv"
    page.write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1,a,SP\n")
    daily.ingest_feed(wh, [page.as_uri()], "sellers", "2025-08-23")
    missing = (tmp_path / "gone.csv").as_uri()
    with pytest.raises(Exception):
        daily.ingest_feed(wh, [missing], "sellers", "2025-08-23")
    assert [r["seller_id"] for r in wh.table(wh.feeds_db, "sellers").collect()] == ["s1"]
    archived = spark.read.text(wh.archive_path("sellers", "2025-08-23")).collect()
    assert any("s1,1,a,SP" in r["value"] for r in archived)


def test_snapshot_rewrite_touches_only_its_date(spark):
    wh = Warehouse.create(spark)
    rows = frame(spark, E.ORDERS, [dict(order_id="o1", updated_at_timestamp=ts("2025-08-22 10:00:00"))])
    wh.write_snapshot(rows, "shop_orders", "2025-08-23")
    wh.write_snapshot(rows, "shop_orders", "2025-08-24")
    wh.write_snapshot(rows.limit(0), "shop_orders", "2025-08-23")
    back = wh.read_snapshots("shop_orders", E.ORDERS.schema).collect()
    assert [(r["order_id"], r["dt"]) for r in back] == [("o1", _dt.date(2025, 8, 24))]
    assert wh.read_snapshots("shop_orders", E.ORDERS.schema, "2025-08-23", "2025-08-23").count() == 0


def test_ensure_landing_never_alters_an_existing_table(spark):
    wh = Warehouse.create(spark)
    products = frame(spark, E.PRODUCTS, [dict(product_id="p1", product_photos_qty=2.0)])
    wh.write_snapshot(products, "products", "2025-08-23")
    stage = wh.load_stage("products", "2025-08-23")
    assert wh.ensure_landing("products", stage) is True
    assert wh.landing("products").count() == 0
    assert wh.landing("products").schema == stage.schema
    wh.upsert("products", stage, E.PRODUCTS.keys, E.PRODUCTS.merge_columns)
    assert wh.ensure_landing("products", stage.drop("product_photos_qty")) is False
    assert wh.landing("products").columns == E.PRODUCTS.columns
    assert wh.landing("products").count() == 1


def test_failed_merge_leaves_landing_unchanged(spark):
    wh = Warehouse.create(spark)
    first = frame(spark, E.SELLERS, [dict(seller_id="s1", seller_city="a")] * 2)
    result = daily.load_table(wh, "sellers", first, "2025-08-23")
    assert not result.merge_failed and result.landing_rows == 2
    before = wh.location(wh.landing_db, "sellers")
    with pytest.raises(MergeConflictError):
        wh.upsert("sellers", first, E.SELLERS.keys, E.SELLERS.merge_columns)
    assert wh.location(wh.landing_db, "sellers") == before
    assert wh.landing("sellers").count() == 2


def test_ingest_reports_each_table_and_isolates_failures(spark):
    wh = Warehouse.create(spark)
    sources = {
        "sellers": frame(spark, E.SELLERS, [dict(seller_id="s1")] * 2),
        "products": frame(spark, E.PRODUCTS, [dict(product_id="p1"), dict(product_id=None)]),
    }
    first = {r["table_name"]: tuple(r) for r in daily.ingest_tables(wh, sources, "2025-08-23").collect()}
    assert first == {"sellers": ("sellers", False, 2, 2), "products": ("products", False, 2, 2)}
    again = {r["table_name"]: tuple(r) for r in daily.ingest_tables(wh, sources, "2025-08-23").collect()}
    assert again == {"sellers": ("sellers", True, 2, 2), "products": ("products", False, 2, 3)}


def test_windowed_ingest_lands_only_the_day_and_survives_an_empty_day(spark):
    wh = Warehouse.create(spark)
    orders = frame(spark, E.ORDERS, [
        dict(order_id="a", updated_at_timestamp=ts("2025-08-22 09:00:00")),
        dict(order_id="b", updated_at_timestamp=ts("2025-08-23 00:00:00")),
        dict(order_id="c"),
    ])
    got = daily.ingest_tables(wh, {"shop_orders": orders}, "2025-08-23",
                                  ts_column="updated_at_timestamp").collect()
    assert [tuple(r) for r in got] == [("shop_orders", False, 1, 1)]
    assert [r["order_id"] for r in wh.landing("shop_orders").collect()] == ["a"]
    quiet = daily.ingest_tables(wh, {"shop_orders": orders}, "2025-08-30",
                                    ts_column="updated_at_timestamp").collect()
    assert [tuple(r) for r in quiet] == [("shop_orders", False, 0, 1)]


def test_partitioned_extract_asks_the_database_for_its_range(spark):
    url = f"jdbc:derby:memory:p{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": DERBY}
    start = _dt.datetime(2025, 8, 1)
    rows = [(f"o{i}", start + _dt.timedelta(hours=5 * i)) for i in range(200)] + [("none", None)]
    spark.createDataFrame(rows, "order_id string, updated_at timestamp").write.jdbc(
        url, "ORDERS_SRC", properties=props)
    df = extract_partitioned(spark, url, "ORDERS_SRC", "updated_at", 6, props)
    assert df.rdd.getNumPartitions() == 6
    assert sorted(r["order_id"] for r in df.collect()) == sorted(r[0] for r in rows)
    spark.createDataFrame([], "order_id string, updated_at timestamp").write.jdbc(
        url, "EMPTY_SRC", properties=props)
    assert extract_partitioned(spark, url, "EMPTY_SRC", "updated_at", 6, props).count() == 0


def test_a_table_that_cannot_be_read_does_not_stop_the_others(spark, tmp_path):
    wh = Warehouse.create(spark)
    from pyspark.sql import functions as F

    # A made-up source that fails when it is read, as a lost database connection would.
    broken = frame(spark, E.PRODUCTS, [dict(product_id="p1")]).withColumn(
        "product_category_name", F.raise_error(F.lit("source unavailable")).cast("string"))
    sources = {"sellers": frame(spark, E.SELLERS, [dict(seller_id="s1")]), "products": broken}
    got = {r["table_name"]: tuple(r) for r in daily.ingest_tables(wh, sources, "2025-08-23").collect()}
    assert got["sellers"] == ("sellers", False, 1, 1)
    assert got["products"][1] is True


def test_replacing_a_table_with_new_columns_takes_the_new_schema(spark):
    wh = Warehouse.create(spark)
    wh.replace_table(wh.marts_db, "t", spark.createDataFrame([(1, "a")], "k bigint, v string"))
    wh.replace_table(wh.marts_db, "t", spark.createDataFrame([(2, "b")], "k bigint, v string"))
    assert [tuple(r) for r in wh.table(wh.marts_db, "t").collect()] == [(2, "b")]
    wider = spark.createDataFrame([(3, "c", 1.5)], "k bigint, v string, w double")
    assert wh.replace_table(wh.marts_db, "t", wider).columns == ["k", "v", "w"]
    assert [tuple(r) for r in wh.table(wh.marts_db, "t").collect()] == [(3, "c", 1.5)]


def test_views_follow_their_tables_and_old_versions_expire(spark):
    wh = Warehouse.create(spark)
    wh.save_mart("numbers", spark.range(3))
    wh.register_view("v_numbers", lambda: wh.table(wh.marts_db, "numbers").selectExpr("count(*) as n"))
    for n in (4, 5, 6):
        wh.save_mart("numbers", spark.range(n))
    assert spark.table("v_numbers").first()["n"] == 6
    assert wh.expire_versions(wh.marts_db, "numbers", keep=2) == 2
    assert wh.expire_versions(wh.marts_db, "numbers", keep=1) == 1
    assert spark.table("v_numbers").first()["n"] == 6


def test_a_feed_with_reordered_columns_fails_and_changes_nothing(spark):
    from martlake.plans import daily

    wh = Warehouse.create(spark)
    header, row = "seller_id,seller_zip_code_prefix,seller_city,seller_state", "s1,01037,santos,SP"
    turned = "seller_id,seller_city,seller_zip_code_prefix,seller_state", "s1,santos,01037,SP"
    for ds, lines in (("2025-08-23", (header, row)), ("2025-08-24", turned)):
        spark.createDataFrame([(x,) for x in ["\n".join(lines)]], "line string").coalesce(1).write.text(
            wh.archive_path("sellers", ds))
    daily.load_feed_from_archive(wh, "sellers", "2025-08-23")
    with pytest.raises(Exception):
        daily.load_feed_from_archive(wh, "sellers", "2025-08-24")
    assert wh.table(wh.feeds_db, "sellers").first()["seller_zip_code_prefix"] == "01037"
