"""Streams: run-by-run upserts apply each run once; monthly counts survive restarts."""

from __future__ import annotations

import datetime as _dt

from martlake import entities as E
from martlake.plans.reports import business as R
from martlake.plans.models.star import fact_orders, int_orders_enriched
from martlake.sources.warehouse import Warehouse
from martlake.streaming.monthly_trend import RESULT_TABLE, start_monthly_orders_trend
from martlake.streaming.order_runs import applied_run, apply_runs, start_run_upserts
from tests.frames import frame, ts


def _run(spark, rows):
    return frame(spark, E.ORDERS, rows)


def test_runs_apply_once_across_restarts_and_replays(spark):
    wh = Warehouse.create(spark)
    wh.put_landing("shop_orders", _run(spark, [
        dict(order_id="o1", order_status="created", updated_at_timestamp=ts("2025-08-20 10:00:00")),
    ]))
    incoming = f"{wh.root}/incoming"
    runs = {
        "2025-08-23": [dict(order_id="o1", order_status="approved"),
                       dict(order_id="n1", order_status="created"),
                       dict(order_id="n1", order_status="created")],
        "2025-08-24": [dict(order_id="n1", order_status="shipped")],
        "2025-08-25": [dict(order_id="o1", order_status="delivered")],
    }
    days = sorted(runs)
    _run(spark, runs[days[0]]).write.parquet(f"{incoming}/dt={days[0]}")
    start_run_upserts(wh, "shop_orders", incoming, f"{wh.root}/ckpt-a").awaitTermination()
    assert applied_run(wh, "shop_orders") == _dt.date(2025, 8, 23)
    for day in days[1:]:
        _run(spark, runs[day]).write.parquet(f"{incoming}/dt={day}")
    start_run_upserts(wh, "shop_orders", incoming, f"{wh.root}/ckpt-a").awaitTermination()
    final = sorted((r["order_id"], r["order_status"], r["updated_at_timestamp"])
                   for r in wh.landing("shop_orders").collect())
    assert final == [("n1", "shipped", None), ("n1", "shipped", None),
                     ("o1", "delivered", _dt.datetime(2025, 8, 20, 10))]
    # A late file of an applied date and a run of an earlier one are merged when they arrive.
    _run(spark, [dict(order_id="late", order_status="created")]).write.mode("append").parquet(f"{incoming}/dt={days[1]}")
    _run(spark, [dict(order_id="early", order_status="created")]).write.parquet(f"{incoming}/dt=2025-08-20")
    start_run_upserts(wh, "shop_orders", incoming, f"{wh.root}/ckpt-a").awaitTermination()
    assert sorted(r["order_id"] for r in wh.landing("shop_orders").collect()) == ["early", "late", "n1", "n1", "o1"]


def test_a_replayed_batch_changes_nothing(spark):
    wh = Warehouse.create(spark)
    wh.put_landing("shop_orders", _run(spark, [dict(order_id="o1", order_status="created")]))
    batch = _run(spark, [dict(order_id=None, order_status="x")]).selectExpr("*", "date'2025-08-23' as dt")
    apply = apply_runs(wh, "shop_orders", E.ORDERS, "s")
    for batch_id, rows in [(4, 2), (4, 2), (5, 3)]:
        apply(batch, batch_id)
        assert wh.landing("shop_orders").count() == rows


def test_monthly_counts_survive_restart_and_late_rows(spark):
    wh = Warehouse.create(spark)
    incoming = f"{wh.root}/orders"
    ckpt = f"{wh.root}/ckpt"
    first = [dict(order_id="a", order_purchase_timestamp=ts("2025-01-05 10:00:00")),
             dict(order_id="b", order_purchase_timestamp=ts("2025-02-05 10:00:00")),
             dict(order_id=None, order_purchase_timestamp=ts("2025-03-01 00:00:00"))]
    late = [dict(order_id="a", order_purchase_timestamp=ts("2025-01-05 10:00:00")),
            dict(order_id="c", order_purchase_timestamp=ts("2025-01-20 10:00:00")),
            dict(order_id="d")]
    frame(spark, E.ORDERS, first).write.mode("append").parquet(incoming)
    start_monthly_orders_trend(wh, incoming, E.ORDERS.schema, ckpt).awaitTermination()
    frame(spark, E.ORDERS, late).write.mode("append").parquet(incoming)
    start_monthly_orders_trend(wh, incoming, E.ORDERS.schema, ckpt).awaitTermination()
    got = sorted(map(tuple, wh.table(wh.marts_db, RESULT_TABLE).collect()), key=repr)
    batch = R.monthly_orders_trend(fact_orders(int_orders_enriched(
        frame(spark, E.ORDERS, first + late))))
    assert got == sorted(map(tuple, batch.collect()), key=repr)
    assert dict(got)["2025-01"] == 2 and dict(got)["2025-03"] == 0


def test_the_stream_goes_on_after_a_conflicting_run(spark):
    wh = Warehouse.create(spark)
    wh.put_landing("shop_orders", _run(spark, [dict(order_id="o1", order_status="created")]))
    incoming = f"{wh.root}/incoming"
    runs = {
        "2025-08-23": [dict(order_id="o1", order_status="approved")],
        "2025-08-24": [dict(order_id="o1", order_status="shipped"), dict(order_id="o1", order_status="canceled"),
                       dict(order_id="o2", order_status="created")],
        "2025-08-25": [dict(order_id="o3", order_status="created")],
    }
    assert wh.failed_runs("shop_orders").count() == 0
    for day, rows in runs.items():
        _run(spark, rows).write.parquet(f"{incoming}/dt={day}")
    landed = [("o1", "approved"), ("o3", "created")]
    for _ in range(2):  # a restart doesn't apply the failed run either
        start_run_upserts(wh, "shop_orders", incoming, f"{wh.root}/ckpt").awaitTermination()
        assert sorted((r["order_id"], r["order_status"]) for r in wh.landing("shop_orders").collect()) == landed
        assert [str(r["dt"]) for r in wh.failed_runs("shop_orders").collect()] == ["2025-08-24"]
    assert applied_run(wh, "shop_orders") == _dt.date(2025, 8, 25)


def test_a_replayed_failure_is_reported_once(spark):
    wh = Warehouse.create(spark)
    wh.put_landing("shop_orders", _run(spark, [dict(order_id="o1", order_status="created")]))
    batch = _run(spark, [dict(order_id="o1", order_status="x"), dict(order_id="o1", order_status="y")]).selectExpr(
        "*", "date'2025-08-23' as dt")
    for _ in range(2):
        apply_runs(wh, "shop_orders", E.ORDERS, "s")(batch, 4)
    assert wh.failed_runs("shop_orders").count() == 1
    assert [r["order_status"] for r in wh.landing("shop_orders").collect()] == ["created"]
