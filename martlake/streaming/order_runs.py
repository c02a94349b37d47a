"""Apply daily change extracts to a landing table as a stream of runs.

Runs arrive as ``dt=YYYY-MM-DD`` folders. Each micro-batch applies its runs in
date order with the keyed upsert, writing the landing table after every run.
Files that arrive later, for a date already applied or an earlier one, are a
run of their own and are merged when they arrive.

A run that fails to merge, because some landing row matches several of its rows, changes nothing. It is recorded
in ``Warehouse.failed_runs``, and the stream goes on with the next run.

The landing version written for a run is tagged with the stream, the batch and
the date. When a batch is replayed after a stop, because its landing table was
written but the stream's progress was not, the runs up to the tagged one are
skipped. So each run is applied exactly once. A failed run that is replayed meets the same landing table and fails again.
"""

from __future__ import annotations

import datetime as _dt
import logging
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlake.entities import ORDERS, Entity
from martlake.sources.warehouse import MergeConflictError, Warehouse

log = logging.getLogger(__name__)


def _tag(wh: Warehouse, table: str) -> list[str]:
    """(stream, batch, date) of the last applied run, or an empty list."""
    tag = wh.version_tag(wh.landing_db, table) or ""
    return tag[len("run="):].split("_") if tag.startswith("run=") else []


def applied_run(wh: Warehouse, table: str) -> _dt.date | None:
    """The date of the last run applied to the landing table, if any."""
    tag = _tag(wh, table)
    return _dt.date.fromisoformat(tag[2]) if tag else None


def apply_runs(wh: Warehouse, table: str, ent: Entity, stream: str, after_run: Callable[[_dt.date], object] | None = None):
    """The function that merges one micro-batch; ``stream`` tells streams with the same batch numbers apart.

    ``after_run`` is called with the date of each applied run. It must bear being repeated: a replay calls it again
    for the last run applied, after which it may have been stopped.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(wh, table)
        done = tag[2] if tag[:2] == [stream, str(batch_id)] else ""
        batch = batch.persist()
        try:
            days = [r["dt"] for r in batch.select("dt").distinct().orderBy("dt").collect()]
            for day in days:
                if day.isoformat() == done and after_run:
                    after_run(day)
                if day.isoformat() > done:
                    run = batch.where(F.col("dt") == F.lit(day)).drop("dt")
                    name = f"{stream}_{batch_id}_{day.isoformat()}"
                    try:
                        wh.upsert(table, run, ent.keys, ent.merge_columns, tag=f"run={name}")
                    except MergeConflictError as exc:
                        log.warning("run %s of %s failed: %s", day, table, exc)
                        wh.report_failed_run(table, name, day, str(exc))
                    else:
                        if after_run:
                            after_run(day)
        finally:
            batch.unpersist()

    return apply


def start_run_upserts(
    wh: Warehouse,
    table: str,
    runs_path: str,
    checkpoint_location: str,
    ent: Entity = ORDERS,
    available_now: bool = True,
    after_run: Callable[[_dt.date], object] | None = None,
) -> StreamingQuery:
    """Start the stream that merges each run found under ``runs_path`` into ``table``'s landing.

    ``after_run`` can bring other tables up to date after each run; see :func:`apply_runs`.
    """
    schema = T.StructType(list(ent.schema.fields) + [T.StructField("dt", T.DateType(), True)])
    runs = wh.spark.readStream.schema(schema).parquet(runs_path)
    writer = (
        runs.writeStream.foreachBatch(apply_runs(wh, table, ent, f"{zlib.crc32(checkpoint_location.encode()):08x}", after_run))
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"runs_into_{table}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
