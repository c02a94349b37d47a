"""Loads that go on past rows and runs that can't be merged, and the history of states."""

from __future__ import annotations

import datetime as _dt

from martlake import entities as E
from martlake.operators.history import change_history
from martlake.plans import daily
from martlake.sources.warehouse import Warehouse
from tests.frames import frame, ts


def test_changes_of_several_days_go_on_after_a_failed_merge(spark):
    wh = Warehouse.create(spark)
    seller = lambda i, state, day: dict(seller_id=i, seller_state=state, updated_at_timestamp=ts(f"2025-08-{day:02} 12:00:00"))
    wh.put_landing("sellers", frame(spark, E.SELLERS, [seller("a", "SP", 1), seller("b", "SP", 1)]))
    wh.put_landing("leads_closed", frame(spark, E.LEADS_CLOSED, []))
    sources = {
        "sellers": frame(spark, E.SELLERS, [
            seller("a", "RJ", 22), seller("b", "X", 23), seller("b", "Y", 23), seller("c", "MG", 24), seller("z", "MG", 26)]),
        "leads_closed": frame(spark, E.LEADS_CLOSED, [dict(mql_id="m")]),  # has no time column and loads in full
    }
    days = ["2025-08-25", "2025-08-23", "2025-08-24"]
    got = {(r["table_name"], r["dt"].day): tuple(r)[2:] for r in daily.ingest_changes(wh, sources, days).collect()}
    assert got == {
        ("sellers", 23): (False, 1, 2), ("sellers", 24): (True, 2, 2), ("sellers", 25): (False, 1, 3),
        ("leads_closed", 23): (False, 1, 1), ("leads_closed", 24): (False, 1, 1), ("leads_closed", 25): (False, 1, 1)}
    assert sorted((r["seller_id"], r["seller_state"]) for r in wh.landing("sellers").collect()) == [
        ("a", "RJ"), ("b", "SP"), ("c", "MG")]
    assert spark.read.parquet(wh.snapshot_path("sellers", "2025-08-24")).count() == 2


def test_rows_without_a_usable_key_are_set_aside(spark):
    wh = Warehouse.create(spark)
    row = lambda i, city=None: dict(seller_id=i, seller_city=city)
    full = frame(spark, E.SELLERS, [row("a"), row("a"), row("b", "x"), row("b", "y"), row("b", "y"), row("B"), row(None), row(None)])
    expected = ("sellers", 8, 3, 3, 2)
    for day in ("2025-08-23", "2025-08-24", "2025-08-24"):
        assert [tuple(r) for r in daily.ingest_with_quarantine(wh, {"sellers": full}, day).collect()] == [expected]
        aside = spark.read.parquet(wh.quarantine_path("sellers", day))
        assert aside.columns == E.SELLERS.columns
        assert sorted((r["seller_id"] or "", r["seller_city"] or "") for r in aside.collect()) == [("", ""), ("b", "x"), ("b", "y")]
        assert sorted(r["seller_id"] for r in wh.landing("sellers").collect()) == ["B", "a"]
    # a rerun without bad rows empties the quarantine of its date alone
    assert daily.ingest_with_quarantine(wh, {"sellers": full.where("seller_id = 'a'")}, "2025-08-24").first()[3] == 0
    assert spark.read.parquet(wh.quarantine_path("sellers", "2025-08-23")).count() == 3
    empty = daily.ingest_with_quarantine(wh, {"products": frame(spark, E.PRODUCTS, [])}, "2025-08-24").first()
    assert tuple(empty) == ("products", 0, 0, 0, 0)


def test_periods_don_t_depend_on_the_order_of_arrival(spark):
    at = lambda day: _dt.datetime(2025, 8, day)
    run = lambda day: day and _dt.date(2025, 8, day)
    versions = [  # id, state, note, changed, run
        ("a", "new", None, at(1), None), ("a", "new", None, at(3), run(4)),  # unchanged until b arrives between them
        ("a", "sent", None, at(2), run(9)), ("a", "lost", "x", at(5), run(6)), ("a", "done", None, at(5), run(7)),
        ("a", "done", "y", at(5), run(7)), ("b", "new", None, at(1), None), ("b", "new", None, at(2), run(3)),
        (None, "new", None, at(1), None), ("c", "new", None, None, None)]
    schema = "id string, state string, note string, changed timestamp_ntz, dt date"
    expected = [
        ("a", "new", None, at(1), at(2)), ("a", "sent", None, at(2), at(3)), ("a", "new", None, at(3), at(5)),
        ("a", "done", "y", at(5), None), ("b", "new", None, at(1), None)]
    for rows in (versions, versions[::-1]):
        got = change_history(spark.createDataFrame(rows, schema), ["id"], ["state", "note"], "changed")
        assert got.columns == ["id", "state", "note", "valid_from", "valid_to"]
        assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[3])) == expected


def test_large_orders_are_paired_in_parts(spark, monkeypatch):
    from itertools import combinations

    from martlake.plans.reports import connections

    orders = {"big": range(30), "small": (1, 2), "single": (3,), "none": ()}
    rows = [(o, f"p{p:02}") for o, ps in orders.items() for p in ps] + [("small", "p01"), ("none", None)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    monkeypatch.setattr(connections, "BASKET_PART", 7)
    got = {(r[0], r[1]): tuple(r)[2:] for r in connections.products_bought_together(items).collect()}
    assert set(got) == set(combinations([f"p{p:02}" for p in range(30)], 2))
    assert got["p01", "p02"] == (2, 1.0, 1.0, 1.5) and got["p02", "p03"] == (1, 0.5, 0.5, 0.75)
