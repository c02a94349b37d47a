"""Delete the data of people who stopped buying from every stored copy in a warehouse.

Rows are found by id in landing, mart and feed tables, dated snapshots (and with them stage tables), quarantined
rows and archived feeds. The ids to delete are written first, under the warehouse root, and are removed when
everything is done. After a stop they are still there, and :func:`delete_ids` can be called with them again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.key_filter import mark_likely
from martlake.plans.daily import FEED_SCHEMAS, read_feed_csv
from martlake.sources.warehouse import Warehouse

IDS = ("customer_unique_id", "customer_id", "order_id")
COUNTS = "place string, table_name string, deleted_rows bigint, kept_rows bigint"


def inactive_ids(customers: DataFrame, orders: DataFrame, cutoff: str) -> dict[str, DataFrame]:
    """The ids, by column, of people whose latest known purchase was before ``cutoff``, and of their customer rows and orders.

    ``orders`` holds every known version of every order. People without a known purchase are not among them.
    """
    last = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("last"))
    people = customers.join(last, "customer_id").groupBy("customer_unique_id").agg(F.max("last").alias("last")).where(
        F.col("last") < F.lit(cutoff).cast("timestamp_ntz")).select("customer_unique_id")
    accounts = customers.join(people, "customer_unique_id", "left_semi").select("customer_id")
    bought = orders.where("order_id is not null").join(accounts, "customer_id", "left_semi").select("order_id").distinct()
    return dict(zip(IDS, (people, accounts, bought)))


def _without(rows: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """The rows that hold none of the ids. NULL ids match nothing.

    Rows that a small filter of the ids clears stay where they are; only the others are shuffled and joined.
    """
    columns = [c for c in ids if c in rows.columns]
    marks = {c: f"__{c}_gone" for c in columns}
    marked = rows
    for column, mark in marks.items():
        marked = mark_likely(marked, ids[column], [column], mark)
    likely = reduce(lambda a, b: a | b, [F.col(m) for m in marks.values()])
    kept = marked.where(likely)
    for column in columns:
        kept = kept.join(ids[column], column, "left_anti")
    return kept.select(*rows.columns).unionByName(marked.where(~likely).select(*rows.columns))


def delete_ids(wh: Warehouse, ids_path: str) -> DataFrame:
    """Delete all rows with one of the ids stored under ``ids_path``: a row of ``COUNTS`` per table and place.

    Of each table, only the new version stays of those that ``wh`` wrote. Tables without such ids are left alone.
    """
    spark = wh.spark
    ids = {c: spark.read.parquet(f"{ids_path}/{c}") for c in IDS}
    counts = []

    for place in ("snapshots", "quarantine"):
        for table in wh.stored_names(place):
            before = after = 0
            for day in wh.stored_names(f"{place}/{table}"):
                path, aside = f"{wh.root}/{place}/{table}/{day}", f"{ids_path}/kept/{place}/{table}/{day}"
                rows = spark.read.parquet(path)
                if not set(IDS) & set(rows.columns):
                    break
                before += rows.count()
                _without(rows, ids).write.mode("overwrite").parquet(aside)  # a folder can't be read while it is replaced
                kept = spark.read.parquet(aside)
                after += kept.count()
                kept.write.mode("overwrite").parquet(path)
            else:
                counts.append((place, table, before - after, after))
            if spark.catalog.tableExists(f"{wh.stage_db}.{table}"):
                spark.catalog.refreshTable(f"{wh.stage_db}.{table}")

    for feed in wh.stored_names("archive"):
        if "order_id" not in FEED_SCHEMAS[feed].names:
            continue
        for day in wh.stored_names(f"archive/{feed}"):
            path, aside = f"{wh.root}/archive/{feed}/{day}", f"{ids_path}/kept/archive/{feed}/{day}"
            _without(read_feed_csv(spark, path, FEED_SCHEMAS[feed]), ids).write.mode("overwrite").parquet(aside)
            spark.read.parquet(aside).write.mode("overwrite").csv(
                path, header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)

    for db in (wh.marts_db, wh.feeds_db, wh.landing_db):
        for table in wh.stored_names(f"tables/{db}"):
            rows = wh.table(db, table)
            if set(IDS) & set(rows.columns):
                before = rows.count()
                after = wh.replace_table(db, table, _without(rows, ids)).count()
                wh.expire_versions(db, table, keep=1)
                counts.append((db.removeprefix(f"{wh.namespace}_"), table, before - after, after))
    return spark.createDataFrame(counts, COUNTS)


def purge_inactive_customers(wh: Warehouse, orders: DataFrame, cutoff: str) -> DataFrame:
    """Delete everyone who bought before ``cutoff`` only from the whole warehouse; returns what :func:`delete_ids` does.

    ``orders`` holds every known version of every order: the landing table's rows and those of the daily extracts.
    """
    path = f"{wh.root}/purge-{uuid.uuid4().hex[:12]}"
    for column, gone in inactive_ids(wh.landing("customers"), orders, cutoff).items():
        gone.write.parquet(f"{path}/{column}")
    counts = delete_ids(wh, path)
    folder = wh.spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(wh.spark._jsc.hadoopConfiguration()).delete(folder, True)
    return counts
