"""The key filter keeps every row that a join needs and sets most others aside."""

from __future__ import annotations

from martlake.operators.key_filter import mark_likely
from martlake.operators.upsert import upsert


def test_only_rows_without_a_partner_are_set_aside(spark):
    rows = spark.range(20_000).selectExpr("nullif(cast(id as string), '7') as k", "id as v")
    wanted = spark.range(0, 20_000, 100).selectExpr("cast(id as string) as k")
    marked = mark_likely(rows, wanted, ["k"], "likely")
    assert marked.columns == ["k", "v", "likely"] and marked.count() == 20_000
    likely = {r["v"] for r in marked.where("likely").collect()}
    assert set(range(0, 20_000, 100)) <= likely and len(likely) < 300
    assert mark_likely(rows, wanted.limit(0), ["k"], "likely").where("likely").count() == 0


def test_merge_shuffles_few_target_rows_for_a_small_change(spark):
    target = spark.range(20_000).selectExpr("id as k", "'x' as v", "'t' as u")
    source = spark.range(19_990, 20_010).selectExpr("id as k", "'y' as v", "'s' as u")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = upsert(target, source, ["k"], ["v"])
        assert {(r["v"], r["u"]): r["count"] for r in merged.groupBy("v", "u").count().collect()} == {
            ("x", "t"): 19_990, ("y", "t"): 10, ("y", None): 10}
        plan = merged._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "__filter_bits" in plan, "target rows should be filtered before the shuffle"
