"""Keyed upsert with warehouse MERGE semantics, as one distributed plan.

Rules kept:

1. A matched target row takes every listed column from the source, NULLs
   included, with no recency test.
2. Target rows the source does not mention stay; nothing is deleted.
3. Keys compare with plain equality, so a source row with a NULL key matches
   nothing and is inserted again on every run.
4. Unlisted columns keep their value on update and are NULL on insert.
5. The source is not deduplicated: repeated new keys are all inserted, but a
   target row matched by two or more source rows is an error.
6. Repeated target rows matched by one source row are all updated.

One plan serves every size. A small filter of the source's keys first sets aside the target rows that the
source doesn't mention, and they stay where they are. Of a matched target row only the key and the unlisted
columns are needed, as the rest comes from the source, so whole target rows are shuffled only where the filter
may be wrong. Spark broadcasts the source when its measured size allows; otherwise the joins shuffle by key and
adaptive execution can split a key that repeats in either. The target keys that the source mentions are
joined back to the source, to tell inserts from updates and to find conflicts.

Rows with a NULL key component match nothing on either side, so they skip the
joins and are appended. The conflict test of rule 5 is a branch of the result
that returns no rows but calls ``raise_error`` on the executors; a failed
merge never reaches the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import all_not_null
from martlake.operators.key_filter import mark_likely

CONFLICT_MESSAGE = "upsert conflict: a target row matches more than one source row"

_S = "__src_"
_IN_T = "__in_target"
_LIKELY = "__likely"
_N = "__source_rows"


def insert_all(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The upsert of ``source`` into an empty ``target``: every source row, unlisted columns NULL.

    With no target row to match there is nothing to join or to conflict with,
    so the rows are only reshaped; no shuffle is needed.
    """
    keys, columns = list(keys), list(columns)
    src = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in keys + columns])
    return src.select(*_as_insert(target, keys, columns, ""))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``, overwriting ``columns``; returns the new target.

    The result has the target's columns in the target's order. Evaluating it
    fails with ``CONFLICT_MESSAGE`` when a target row matches two or more
    source rows.
    """
    keys = list(keys)
    columns = list(columns)
    missing = [c for c in keys + columns if c not in target.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the target")
    src = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in keys + columns])
    skeys = [_S + k for k in keys]

    complete = all_not_null(keys)
    matchable = target.where(complete)
    named = src.where(complete).select(*[F.col(c).alias(_S + c) for c in keys + columns])
    mentions = named.select(*skeys)
    marked = mark_likely(matchable, src.where(complete).select(*keys), keys, _LIKELY)
    near = marked.where(_LIKELY).drop(_LIKELY)
    own = [f.name for f in target.schema.fields if f.name not in columns]
    updated = near.select(*own).join(named, [near[k] == named[_S + k] for k in keys]).select(*[
        F.col(_S + f.name if f.name in columns else f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields
    ])
    near_keys = near.select(*[F.col(k).alias(_S + k) for k in keys])
    missed = near_keys.join(mentions, skeys, "left_anti").select(*[F.col(_S + k).alias(k) for k in keys])
    unmentioned = (
        mark_likely(near, missed, keys, _LIKELY).where(_LIKELY).drop(_LIKELY)
        .join(mentions, [F.col(k) == F.col(_S + k) for k in keys], "left_anti")
    )
    mentioned = near_keys.join(mentions, skeys, "left_semi").distinct().withColumn(_IN_T, F.lit(True))
    placed = named.join(mentioned, skeys, "left")
    inserts = placed.where(F.col(_IN_T).isNull()).select(*_as_insert(target, keys, columns, _S))
    conflicts = (
        placed.where(F.col(_IN_T).isNotNull()).groupBy(*skeys).agg(F.count(F.lit(1)).alias(_N))
        .where(F.when(F.col(_N) > 1, F.raise_error(F.lit(CONFLICT_MESSAGE)).cast("boolean")).otherwise(F.lit(False)))
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    )
    never_match = src.where(~complete).select(*_as_insert(target, keys, columns, ""))
    return (
        updated.unionByName(unmentioned).unionByName(marked.where(~F.col(_LIKELY)).drop(_LIKELY))
        .unionByName(target.where(~complete)).unionByName(inserts)
        .unionByName(never_match).unionByName(conflicts)
    )


def _as_insert(target: DataFrame, keys, columns, prefix: str):
    """Target-shaped columns for a source row: unlisted columns NULL."""
    return [
        (F.col(prefix + f.name) if f.name in keys or f.name in columns else F.lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in target.schema.fields
    ]


def latest_per_key(snapshots: DataFrame, keys: Sequence[str], order_column: str = "dt") -> DataFrame:
    """One row per complete key: the row with the greatest ``order_column``; NULL-key rows all kept.

    The maximum of a struct led by ``order_column`` is an aggregate with a
    map-side partial phase, so a key repeated across many snapshots is
    reduced before the shuffle. When the latest value holds several
    different rows, the struct's remaining fields break the tie, so reruns
    pick the same row.
    """
    keys = list(keys)
    rest = [c for c in snapshots.columns if c not in keys and c != order_column]
    complete = all_not_null(keys)
    latest = (
        snapshots.where(complete)
        .groupBy(*keys)
        .agg(F.max(F.struct(order_column, *rest)).alias("__row"))
        .select(*keys, *[F.col("__row." + c).alias(c) for c in [order_column] + rest])
    )
    return latest.unionByName(snapshots.where(~complete)).select(*snapshots.columns)
