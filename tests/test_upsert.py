"""The keyed upsert keeps the six merge rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from martlake import entities as E
from martlake.operators.upsert import CONFLICT_MESSAGE, latest_per_key, upsert
from tests.frames import frame

SCHEMA = T.StructType([
    T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
    T.StructField("u", T.StringType()),
])


def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_rules(spark):
    target = df(spark, [(1, "a", "t0"), (2, "b", "t0"), (2, "b2", "t0"), (3, "c", "t0"),
                        (None, "n", "t0")])
    source = df(spark, [(1, None, "t1"), (2, "B", "t1"), (4, "d", "t1"), (4, "d2", "t1"),
                        (None, "m", "t1")])
    result = upsert(target, source, ["k"], ["v"])
    assert result.columns == ["k", "v", "u"]
    got = sorted(map(tuple, result.collect()), key=repr)
    expected = sorted([
        (1, None, "t0"),                    # a match overwrites even with NULL; u is kept
        (2, "B", "t0"), (2, "B", "t0"),     # repeated target rows are all updated
        (3, "c", "t0"),                     # rows absent from the source stay
        (4, "d", None), (4, "d2", None),    # repeated new keys are all inserted, u NULL
        (None, "n", "t0"), (None, "m", None),  # a NULL key never matches
    ], key=repr)
    assert got == expected
    with pytest.raises(Exception, match=CONFLICT_MESSAGE):
        upsert(result, source, ["k"], ["v"]).collect()


def test_upsert_of_same_unique_source_is_idempotent(spark):
    rows = [(i, f"v{i}", "t") for i in range(50)]
    once = upsert(df(spark, []), df(spark, rows), ["k"], ["v", "u"])
    twice = upsert(once, df(spark, rows), ["k"], ["v", "u"])
    assert sorted(map(tuple, twice.collect())) == sorted(rows)


def test_two_key_columns_and_key_set_is_union(spark):
    schema = "a string, b bigint, v string"
    target = spark.createDataFrame([("x", 1, "old"), ("y", 1, "keep")], schema)
    source = spark.createDataFrame([("x", 1, "new"), ("x", 2, "ins"), ("x", None, "nul")], schema)
    got = sorted(map(tuple, upsert(target, source, ["a", "b"], ["v"]).collect()), key=repr)
    assert got == sorted([("x", 1, "new"), ("y", 1, "keep"), ("x", 2, "ins"), ("x", None, "nul")],
                         key=repr)


def test_latest_per_key_takes_greatest_date_and_keeps_null_keys(spark):
    schema = "k string, v string, dt string"
    snaps = spark.createDataFrame([
        ("a", "1", "2025-08-23"), ("a", "2", "2025-08-25"), ("a", "1", "2025-08-24"),
        ("b", "x", "2025-08-23"), ("b", "x", "2025-08-23"),
        (None, "n1", "2025-08-23"), (None, "n2", "2025-08-24"),
    ], schema).selectExpr("k", "v", "cast(dt as date) dt")
    got = sorted(((r["k"], r["v"]) for r in latest_per_key(snaps, ["k"]).collect()), key=repr)
    assert got == sorted([("a", "2"), ("b", "x"), (None, "n1"), (None, "n2")], key=repr)


def test_large_source_plan_buffers_no_key_group(spark):
    target = spark.range(100).selectExpr("id as k", "'x' as v", "'t' as u")
    source = spark.range(50, 150).selectExpr("id as k", "'y' as v", "'s' as u")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = upsert(target, source, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "FullOuter" not in plan and "Window" not in plan
    assert "LeftOuter" in plan and plan.count("Window") == 0
    assert "ReusedExchange" in plan, "the tagged source rows should be shuffled once"


def test_heavily_repeated_new_key_is_inserted_whole(spark):
    target = spark.range(10).selectExpr("id as k", "'x' as v", "'t' as u")
    hot = spark.range(5000).selectExpr("100L as k", "cast(id as string) as v", "'s' as u")
    rest = spark.range(20, 30).selectExpr("id as k", "'y' as v", "'s' as u")
    merged = upsert(target, hot.unionByName(rest), ["k"], ["v"])
    counts = {r["k"]: r["c"] for r in merged.groupBy("k").agg({"*": "count"})
              .withColumnRenamed("count(1)", "c").collect()}
    assert counts[100] == 5000 and sum(counts.values()) == 10 + 5000 + 10


def test_small_source_is_broadcast_by_its_size(spark, tmp_path):
    target = spark.range(1000).selectExpr("id as k", "'x' as v", "'t' as u")
    spark.range(990, 1010).selectExpr("id as k", "'y' as v", "'s' as u").write.parquet(str(tmp_path / "s"))
    merged = upsert(target, spark.read.parquet(str(tmp_path / "s")), ["k"], ["v"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin [k" not in plan
    assert merged.count() == 1010


def test_null_key_target_rows_skip_the_joins(spark):
    target = spark.range(1000).selectExpr("nullif(id % 2, 0) as k", "cast(id as string) as v", "'t' as u")
    merged = upsert(target, df(spark, [(5, "n", "s")]), ["k"], ["v"])
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join"):plan.index("Union", 10) if "Union" in plan[10:] else None]
    assert "isnotnull" in joined
    assert merged.where("k is null").count() == 500 and merged.count() == 1001


@pytest.mark.parametrize("ent", E.ALL, ids=lambda e: e.name)
def test_every_entity_merges_its_listed_columns(spark, ent):
    value = {"string": "{}", "bigint": 0, "double": 0.5, "boolean": True, "date": dt.date(2025, 1, 1),
             "timestamp_ntz": dt.datetime(2025, 1, 1), "decimal(18,2)": Decimal("1.00")}

    def row(key: int, version: int) -> dict:
        out = {}
        for f in ent.schema.fields:
            v, n = value[f.dataType.simpleString()], key if f.name in ent.keys else version
            out[f.name] = (f"{f.name}{n}" if isinstance(v, str) else n % 2 == 0 if isinstance(v, bool)
                           else v + dt.timedelta(days=n) if isinstance(v, dt.date) else v + n)
        return out

    landing, stage = frame(spark, ent, [row(1, 1), row(2, 1)]), frame(spark, ent, [row(2, 2), row(3, 2)])
    got = {tuple(r[k] for k in ent.keys): r.asDict() for r in upsert(landing, stage, ent.keys, ent.merge_columns).collect()}
    kept = {c: row(2, 1)[c] for c in ent.columns if c == E.UPDATED_AT}
    added = {c: None for c in kept}
    expected = [row(1, 1), row(2, 2) | kept, row(3, 2) | added]
    assert got == {tuple(r[k] for k in ent.keys): r for r in expected}


def test_insert_all_equals_upsert_into_empty_target(spark):
    from martlake.operators.upsert import insert_all

    empty = df(spark, [])
    source = df(spark, [(1, "a", "s"), (1, "b", "s"), (None, "n", "s")])
    assert _rows(insert_all(empty, source, ["k"], ["v"])) == _rows(upsert(empty, source, ["k"], ["v"]))


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)
