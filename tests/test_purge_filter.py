"""A purge joins only the rows that may hold a deleted id."""

from __future__ import annotations

from martlake.plans.retention import _without


def test_rows_are_filtered_before_the_joins(spark):
    rows = spark.createDataFrame([("a", "1"), ("b", "2"), (None, "3"), ("c", None), (None, None), ("a", "4")], "customer_id string, order_id string")
    ids = {"customer_id": spark.createDataFrame([("a",)], "customer_id string"), "order_id": spark.createDataFrame([("3",)], "order_id string")}
    kept = _without(rows, ids)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([("b", "2"), ("c", None), (None, None)], key=str)
    assert "__filter_bits" in kept._jdf.queryExecution().optimizedPlan().toString()
