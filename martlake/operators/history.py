"""Periods of validity from versions of rows that may arrive late and in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import all_not_null


def change_history(
    versions: DataFrame, keys: Sequence[str], state: Sequence[str], changed_at: str, run: str = "dt"
) -> DataFrame:
    """Every state that a key has had: the keys, the ``state`` columns, ``valid_from`` and ``valid_to``.

    Versions are ordered by ``changed_at``, whichever run brought them. Where several share key and
    time, the one of the latest ``run`` counts (a NULL run is the earliest), then the greatest by its
    columns in order, NULL lowest. A version that equals the one before it is no change. Periods of
    a key neither overlap nor leave gaps; the last one is open. Versions without a key or time are left out.
    """
    standing = (
        versions.where(all_not_null([*keys, changed_at]))
        .groupBy(*keys, changed_at).agg(F.max(F.struct(run, *state)).alias("version"))
        .select(*keys, F.col(changed_at).alias("valid_from"), F.struct(*(F.col("version")[c].alias(c) for c in state)).alias("state"))
    )
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    changes = standing.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(*keys, "state.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
