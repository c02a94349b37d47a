"""Approximate reports stay within their error bounds; the segment report matches a brute force."""

from __future__ import annotations

import math

import pytest

from martlake.plans import jobs
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_orders_by_state_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = dict(duck(root).sql(
        "SELECT c.customer_state, count(DISTINCT o.order_id) FROM shop_orders o "
        "JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1").fetchall())
    approx = dict(map(tuple, jobs.approx_orders_by_state(spark, root).collect()))
    assert set(approx) == set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n, (state, approx[state], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_delivery_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pairs = duck(root).sql(
        "SELECT coalesce(p.product_category_name, 'unknown'), "
        "date_diff('day', CAST(o.order_purchase_timestamp AS DATE), "
        "CAST(o.order_delivered_customer_date AS DATE)) AS d "
        "FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id "
        "JOIN products p ON i.product_id = p.product_id").fetchall()
    values: dict[str, list[int]] = {}
    for cat, d in pairs:
        if d is not None:
            values.setdefault(cat, []).append(d)
    got = dict(map(tuple, jobs.approx_median_delivery_by_category(spark, root).collect()))
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        target = math.ceil(n / 2)
        ranks = [r for r in range(1, n + 1) if vs[r - 1] == got[cat]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ltv_segments_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    people = duck(root).sql("""
        WITH rows AS (
            SELECT c.customer_unique_id AS person, c.customer_state AS state, o.order_id,
                   o.order_purchase_timestamp AS ts,
                   coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS line
            FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
            JOIN customers c ON o.customer_id = c.customer_id)
        SELECT person, sum(line), count(DISTINCT order_id) FROM rows GROUP BY person
    """).fetchall()
    got = jobs.ltv_by_customer_segment(spark, root).collect()
    assert sum(r["customers"] for r in got) == len(people)
    assert float(sum(r["total_ltv"] for r in got)) == pytest.approx(float(sum(p[1] for p in people)))
    repeat = sum(1 for p in people if p[2] > 1)
    assert sum(r["customers"] for r in got if r["frequency_segment"] == "repeat") == repeat
