"""Keep the monthly distinct order counts current while order rows stream in.

Order rows may arrive in any order and split any way. The stream keeps one
state entry per (month, order id) to count each order once, with no
watermark, so rows of old months that arrive late are still counted. The
counts, one row per month, are republished as a table after every batch;
the state and the progress live in the checkpoint, so a restart resumes
without counting a row twice. On a cluster, point
``spark.sql.streaming.stateStore.providerClass`` at the RocksDB provider so
the per-order state stays off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlake.functions import month_label
from martlake.sources.warehouse import Warehouse

RESULT_TABLE = "monthly_orders_trend_live"


def _publish(wh: Warehouse, table: str):
    def publish(counts: DataFrame, batch_id: int) -> None:
        wh.replace_table(wh.marts_db, table, counts.orderBy(F.asc_nulls_first("month")))

    return publish


def start_monthly_orders_trend(
    wh: Warehouse,
    orders_path: str,
    schema: T.StructType,
    checkpoint_location: str,
    table: str = RESULT_TABLE,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over order files under ``orders_path``; results go to ``marts.<table>``."""
    orders = wh.spark.readStream.schema(schema).parquet(orders_path)
    firsts = orders.select(
        month_label("order_purchase_timestamp").alias("month"), "order_id"
    ).dropDuplicates(["month", "order_id"])
    counts = firsts.groupBy("month").agg(F.count("order_id").alias("total_orders"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_publish(wh, table))
        .option("checkpointLocation", checkpoint_location)
        .queryName("monthly_orders_trend")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
