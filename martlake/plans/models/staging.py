"""Staging views: fixed column lists over the landing tables.

No filter, cast, rename or deduplication happens here; each list ends with
``updated_at_timestamp``. A landing column that is missing is an error and
a new one is ignored. The products view also accepts the ``_length``
spelling of its two length columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.entities import ALL, UPDATED_AT

STAGING_COLUMNS = {e.name: e.columns for e in ALL if UPDATED_AT in e.columns}


def stage(landing: DataFrame, entity_name: str) -> DataFrame:
    """The staging view of one landing table."""
    present = set(landing.columns)
    cols = []
    for c in STAGING_COLUMNS[entity_name]:
        alt = c.replace("_lenght", "_length")
        if c not in present and alt != c and alt in present:
            cols.append(F.col(alt).alias(c))
        else:
            cols.append(F.col(c))
    return landing.select(*cols)
