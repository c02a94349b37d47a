"""Incremental extracts of the orders source and their lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def late_order_updates(order_updates: DataFrame) -> DataFrame:
    """Rows of the daily extracts whose update time is before their run's window ``[dt - 1, dt)``.

    A windowed extract by update time would have missed exactly these rows.
    ``days_late`` is the calendar days from the update date to ``dt``, minus 1.
    """
    days = F.datediff(F.col("dt"), F.to_date("updated_at_timestamp")).cast("long") - 1
    return order_updates.select(
        "order_id", "dt", "updated_at_timestamp", "order_status", days.alias("days_late")
    ).where(F.col("days_late") >= 1)
