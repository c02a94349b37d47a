"""Daily runs: table ingestion, feed ingestion, the mart build and backfills.

Each function runs Spark jobs against a ``Warehouse``. Tables of one
database load independently and concurrently: a merge that fails leaves its
landing table as it was and does not stop the others.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.entities import UPDATED_AT, Entity, entity
from martlake.functions import all_not_null
from martlake.operators.upsert import latest_per_key
from martlake.plans.checks.model_checks import run_checks
from martlake.plans.models import Models, dim_calendar
from martlake.plans.models.staging import STAGING_COLUMNS, stage
from martlake.plans.reports import business as R
from martlake.sources.http_feed import read_feed_lines
from martlake.sources.jdbc import extract_full, extract_partitioned, extract_window
from martlake.sources.tables import conform
from martlake.sources.warehouse import MergeConflictError, Warehouse, scratch_root

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoad:
    table_name: str
    merge_failed: bool
    snapshot_rows: int
    landing_rows: int
    error: str | None = None


LOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("merge_failed", T.BooleanType(), True),
    T.StructField("snapshot_rows", T.LongType(), True),
    T.StructField("landing_rows", T.LongType(), True),
])


def load_table(wh: Warehouse, table: str, source: DataFrame, ds: str | _dt.date,
               ent: Entity | None = None) -> TableLoad:
    """Snapshot, stage, ensure the landing table and merge one source for run date ``ds``."""
    ent = ent or entity(table)
    wh.write_snapshot(source, table, ds)
    stage = wh.load_stage(table, ds)
    created = wh.ensure_landing(table, stage)
    failed, error = False, None
    rows = wh.spark.read.parquet(wh.snapshot_path(table, ds)).count()
    try:
        if rows:
            wh.upsert(table, stage, ent.keys, ent.merge_columns, target_empty=True if created else None)
    except MergeConflictError as exc:
        failed, error = True, str(exc)
    return TableLoad(
        table,
        failed,
        rows,
        wh.landing(table).count(),
        error,
    )


def extract_database(
    spark: SparkSession,
    url: str,
    entities: Sequence[Entity],
    properties: Mapping[str, str] | None = None,
    table_names: Mapping[str, str] | None = None,
    partitioning: Mapping[str, tuple[str, int]] | None = None,
) -> dict[str, DataFrame]:
    """Full extracts of one operational database, conformed to the entity schemas.

    Keys of the result are the tables' landing names. Database tables are
    looked up by entity name (``orders``, ``order_items``, ...) unless
    ``table_names`` maps an entity name to another table. ``partitioning``
    maps an entity name to ``(column, partitions)`` so that a large table is
    read by that many executors in ranges of a numeric, date or timestamp
    column; other tables are read by one task each.
    """
    names = dict(table_names or {})
    props = dict(properties or {})
    splits = dict(partitioning or {})
    out = {}
    for e in entities:
        table = names.get(e.name, e.name)
        if e.name in splits:
            column, n = splits[e.name]
            df = extract_partitioned(spark, url, table, column, n, props)
        else:
            df = extract_full(spark, url, table, props)
        out[e.source] = conform(df, e)
    return out


def ingest_tables(
    wh: Warehouse,
    sources: Mapping[str, DataFrame],
    ds: str | _dt.date,
    ts_column: str | None = None,
    max_parallel: int = 8,
) -> DataFrame:
    """Load every source for run date ``ds``: ``table_name, merge_failed, snapshot_rows, landing_rows``.

    ``sources`` maps a table name (an entity's source or landing name) to its
    extract. With ``ts_column`` each extract is first cut to the day before
    ``ds`` by that column, a filter the source scan receives; a table without
    the column is loaded in full. Tables load concurrently on the shared cluster. A table whose load fails for any
    reason is reported with ``merge_failed`` set (and NULL counts where
    nothing could be read); the other tables still load.
    """
    wh.ensure_database(wh.stage_db)
    wh.ensure_database(wh.landing_db)
    names = list(sources)
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(names)))) as pool:
        loads = list(pool.map(lambda n: _load_isolated(wh, n, sources[n], ds, ts_column), names))
    rows = [(x.table_name, x.merge_failed, x.snapshot_rows, x.landing_rows) for x in loads]
    return wh.spark.createDataFrame(rows, LOAD_SCHEMA)


def _count_or_none(frame_of) -> int | None:
    try:
        return frame_of().count()
    except Exception:
        return None


def _load_isolated(wh: Warehouse, table: str, source: DataFrame, ds, ts_column: str | None = None) -> TableLoad:
    """``load_table`` that reports any failure in its row instead of stopping the other tables."""
    try:
        if ts_column is not None and ts_column in source.columns:
            source = extract_window(source, ts_column, ds)
        return load_table(wh, table, source, ds)
    except Exception as exc:
        log.warning("loading %s for %s failed: %s", table, ds, exc)
        return TableLoad(
            table,
            True,
            _count_or_none(lambda: wh.spark.read.parquet(wh.snapshot_path(table, ds))),
            _count_or_none(lambda: wh.landing(table)),
            str(exc),
        )


CHANGES_SCHEMA = T.StructType([T.StructField("dt", T.DateType(), True), *LOAD_SCHEMA.fields])


def ingest_changes(
    wh: Warehouse,
    sources: Mapping[str, DataFrame],
    days: Sequence[str | _dt.date],
    ts_column: str = UPDATED_AT,
    max_parallel: int = 8,
) -> DataFrame:
    """Catch up over several run dates: ``dt`` and the columns of :func:`ingest_tables`, a row per table and date.

    Each run takes the rows changed in the day before it; tables without ``ts_column`` load in full. A table
    goes through its dates in order and doesn't wait for the others. A merge that fails leaves the landing table as
    it was, is reported with its date, and the table's next run goes on from there.
    """
    wh.ensure_database(wh.stage_db)
    wh.ensure_database(wh.landing_db)
    dates = sorted(_dt.date.fromisoformat(str(d)) for d in days)

    def runs(table: str) -> list[tuple]:
        loads = [(d, _load_isolated(wh, table, sources[table], d, ts_column)) for d in dates]
        return [(d, x.table_name, x.merge_failed, x.snapshot_rows, x.landing_rows) for d, x in loads]

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(sources)))) as pool:
        rows = [row for table in pool.map(runs, sources) for row in table]
    return wh.spark.createDataFrame(rows, CHANGES_SCHEMA)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    *(T.StructField(c, T.LongType(), True) for c in ("source_rows", "repeats_dropped", "quarantined_rows", "landing_rows")),
])


def load_mergeable(wh: Warehouse, table: str, source: DataFrame, ds: str | _dt.date, ent: Entity | None = None) -> tuple:
    """Load what can be merged by key and set the rest aside; returns a row of ``QUARANTINE_SCHEMA``.

    Rows repeated exactly become one. Those without a complete key, and all rows of a key that several different ones
    share, are written to the quarantine of ``ds``, which a rerun replaces. No row is left that could make the
    merge fail. The snapshot holds the extract as it came.
    """
    ent = ent or entity(table)
    keys = list(ent.keys)
    wh.write_snapshot(source, table, ds)
    extract = wh.load_stage(table, ds)
    created = wh.ensure_landing(table, extract)
    scratch = scratch_root(wh.spark)  # the doubtful rows are written once, as several steps read them
    complete, key = all_not_null(keys), F.xxhash64(*keys)
    # Most keys occur once. Their hashes tell, so that only the other rows are compared as a whole.
    repeated = extract.where(complete).groupBy(key.alias("__key")).agg(F.count("*").alias("__n")).where("__n > 1").select("__key").persist()
    try:
        repeated.count()  # now Spark knows how small it is
        keyed = extract.where(complete)
        once = keyed.join(repeated, key == F.col("__key"), "left_anti")
        doubtful = extract.where(~complete).unionByName(keyed.join(repeated, key == F.col("__key"), "left_semi"))
        rows = doubtful.groupBy(*extract.columns).agg((F.count("*") - 1).alias("__repeats")).checkpoint()
        whole = rows.where(complete).drop("__repeats")
        shared = whole.groupBy(*keys).agg(F.count("*").alias("__n")).where("__n > 1").select(*keys)
        bad = rows.where(~complete).drop("__repeats").unionByName(whole.join(shared, keys, "left_semi"))
        path = wh.quarantine_path(table, ds)
        bad.select(*extract.columns).write.mode("overwrite").parquet(path)
        good = once.unionByName(whole.join(shared, keys, "left_anti"))
        if not created:  # a merge reads its source several times, and Spark shares the shuffles of a plain scan
            chosen = f"{scratch}/mergeable-{uuid.uuid4().hex}"
            good.write.parquet(chosen)
            good = wh.spark.read.parquet(chosen)
        wh.upsert(table, good, keys, ent.merge_columns, target_empty=True if created else None)
    finally:
        repeated.unpersist()
    dropped = rows.agg(F.coalesce(F.sum("__repeats"), F.lit(0))).first()[0]
    return table, extract.count(), dropped, wh.spark.read.parquet(path).count(), wh.landing(table).count()


def ingest_with_quarantine(
    wh: Warehouse, sources: Mapping[str, DataFrame], ds: str | _dt.date, max_parallel: int = 8
) -> DataFrame:
    """:func:`load_mergeable` for every source, concurrently: a row of ``QUARANTINE_SCHEMA`` per table."""
    wh.ensure_database(wh.stage_db)
    wh.ensure_database(wh.landing_db)
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(sources)))) as pool:
        rows = list(pool.map(lambda n: load_mergeable(wh, n, sources[n], ds), sources))
    return wh.spark.createDataFrame(rows, QUARANTINE_SCHEMA)


def backfill(
    wh: Warehouse,
    table: str,
    start: str | _dt.date,
    end: str | _dt.date,
    ent: Entity | None = None,
) -> DataFrame:
    """Catch a landing table up over the snapshots dated ``start``..``end``; the latest date wins per key.

    Only the snapshot folders in the range are listed and read. Equal to
    merging the days one by one when no day repeats a key.
    """
    ent = ent or entity(table)
    snaps = wh.read_snapshots(table, ent.schema, start, end)
    scratch_root(wh.spark)  # the chosen rows are written once, as the merge reads them several times
    chosen = latest_per_key(snaps, ent.keys, "dt").drop("dt").checkpoint()
    return wh.upsert(table, chosen, ent.keys, ent.merge_columns)


# -- feeds -------------------------------------------------------------------

FEED_SCHEMAS = {
    "sellers": T.StructType([
        T.StructField("seller_id", T.StringType(), True),
        T.StructField("seller_zip_code_prefix", T.StringType(), True),
        T.StructField("seller_city", T.StringType(), True),
        T.StructField("seller_state", T.StringType(), True),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", T.StringType(), True),
        T.StructField("payment_sequential", T.LongType(), True),
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("payment_installments", T.LongType(), True),
        T.StructField("payment_value", T.DecimalType(18, 2), True),
    ]),
}


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parse archived feed CSV: one header row per file, doubled quotes, quoted line breaks.

    A header whose names or order differ from the schema fails the read.

    Without a schema the column types are inferred, which costs an extra pass
    and reads a zip prefix such as ``01037`` as the number 1037; pass a schema
    wherever the columns are known.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", True)
    return (
        reader
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def ingest_feed(
    wh: Warehouse,
    urls: Sequence[str],
    feed: str,
    ds: str | _dt.date,
    schema: T.StructType | None = None,
    timeout: float = 60.0,
) -> DataFrame:
    """Fetch a CSV feed once, archive the day's pages, and replace the feed table from the archive.

    The fetch is checkpointed before anything is written, so an HTTP error
    fails the job with the table and the archive as they were, and later
    steps never call the endpoint again.
    """
    lines = read_feed_lines(wh.spark, urls, timeout).checkpoint(eager=True)
    lines.select("line").write.mode("overwrite").text(wh.archive_path(feed, ds))
    return load_feed_from_archive(wh, feed, ds, schema)


def load_feed_from_archive(
    wh: Warehouse, feed: str, ds: str | _dt.date, schema: T.StructType | None = None
) -> DataFrame:
    """Replace the feed table with the archived CSV of ``ds``; no request is made."""
    rows = read_feed_csv(wh.spark, wh.archive_path(feed, ds), schema or FEED_SCHEMAS.get(feed))
    return wh.replace_table(wh.feeds_db, feed, rows)


# -- marts ---------------------------------------------------------------------

STAGING_VIEWS = {
    "stg_category_translation" if name.startswith("product_category") else f"stg_{name}": name
    for name in STAGING_COLUMNS
}

REPORT_VIEWS = {
    "v_top_customers": lambda m: R.top_customers(m["fact_orders"], m["fact_order_items"]),
    "v_avg_orders_per_customer": lambda m: R.avg_orders_per_customer(m["fact_orders"]),
    "v_highest_ltv_customer": lambda m: R.highest_ltv_customer(
        m["fact_order_items"], m["fact_orders"], m["dim_customers"]),
    "v_top_products_by_qty": lambda m: R.top_products_by_qty(m["fact_order_items"], m["dim_products"]),
    "v_revenue_by_category": lambda m: R.revenue_by_category(m["fact_order_items"], m["dim_products"]),
    "v_avg_delivery_by_category": lambda m: R.avg_delivery_by_category(
        m["fact_orders"], m["fact_order_items"], m["dim_products"]),
    "v_monthly_orders_trend": lambda m: R.monthly_orders_trend(m["fact_orders"]),
    "v_on_time_vs_delayed": lambda m: R.on_time_vs_delayed(m["fact_orders"]),
    "v_orders_by_region": lambda m: R.orders_by_region(m["fact_orders"], m["dim_customers"]),
    "v_payment_methods_distribution": lambda m: R.payment_methods_distribution(m["fact_payments"]),
    "v_revenue_by_payment_method": lambda m: R.revenue_by_payment_method(m["fact_payments"]),
    "v_monthly_revenue_trend": lambda m: R.monthly_revenue_trend(m["fact_orders"], m["fact_order_items"]),
    "v_top_sellers_by_order_volume": lambda m: R.top_sellers_by_item_volume(
        m["fact_order_items"], m["dim_sellers"]),
    "v_avg_product_review_by_category": lambda m: R.avg_review_by_category(
        m["dim_products"], m["fact_order_items"], m["fact_orders"], m["stg_order_reviews"]),
    "v_avg_seller_rating": lambda m: R.avg_seller_rating(m["fact_order_items"], m["stg_order_reviews"]),
    "v_payment_type_counts": lambda m: R.payment_type_counts(m["fact_payments"]),
    "v_ltv_by_customer_segment": lambda m: R.ltv_by_customer_segment(
        m["fact_order_items"], m["fact_orders"], m["stg_customers"]),
}


# The fourteen standing business questions: name and view.
STANDING_REPORTS = {
    "top_customers_by_spend": "v_top_customers",
    "avg_orders_per_customer": "v_avg_orders_per_customer",
    "highest_ltv_customer": "v_highest_ltv_customer",
    "top_products_by_qty": "v_top_products_by_qty",
    "revenue_by_category": "v_revenue_by_category",
    "avg_delivery_by_category": "v_avg_delivery_by_category",
    "monthly_orders_trend": "v_monthly_orders_trend",
    "on_time_vs_delayed": "v_on_time_vs_delayed",
    "orders_by_region": "v_orders_by_region",
    "payment_methods_distribution": "v_payment_methods_distribution",
    "revenue_by_payment_method": "v_revenue_by_payment_method",
    "monthly_revenue_trend": "v_monthly_revenue_trend",
    "top_sellers_by_item_volume": "v_top_sellers_by_order_volume",
    "avg_review_by_category": "v_avg_product_review_by_category",
}


def report_values(wh: Warehouse) -> DataFrame:
    """(report, label, value): all rows of the standing reports over the stored warehouse.

    ``label`` is a row's first column if that is text. ``value`` is its last, or the lifetime value of the best customer.
    """
    register_views(wh)
    parts = []
    for name, view in STANDING_REPORTS.items():
        df = wh.spark.table(view)
        first = df.schema.fields[0]
        label = F.col(first.name) if isinstance(first.dataType, T.StringType) and len(df.columns) > 1 else F.lit(None).cast("string")
        value = "ltv" if "ltv" in df.columns else df.columns[-1]
        parts.append(df.select(F.lit(name).alias("report"), label.alias("label"), F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)


class _Tables:
    """Marts and staging views by name, always in their current version."""

    def __init__(self, wh: Warehouse, models: Models | None):
        self.wh, self.models = wh, models

    def __getitem__(self, name: str) -> DataFrame:
        if not name.startswith("stg_"):
            return self.wh.table(self.wh.marts_db, name)
        ent = entity(STAGING_VIEWS[name])
        if self.wh.exists(self.wh.landing_db, ent.source):
            return stage(self.wh.landing(ent.source), ent.name)
        if self.models is None:
            raise LookupError(f"no landing table for {name}")
        return getattr(self.models, name)


def register_views(wh: Warehouse, models: Models | None = None) -> None:
    """Register the staging views and the reports over the stored tables.

    Staging views read the landing tables, or ``models`` where there is none; a table that neither has
    gets no view. A new session can call this on an existing warehouse to query its reports.
    """
    tables = _Tables(wh, models)
    for name in STAGING_VIEWS:
        try:
            wh.register_view(name, lambda name=name: tables[name])
        except LookupError as exc:
            log.info("no view %s: %s", name, exc)
    for name, make in REPORT_VIEWS.items():
        wh.register_view(name, lambda make=make: make(tables))


def build_marts(
    wh: Warehouse,
    models: Models,
    as_of: str | _dt.date | None = None,
    max_parallel: int = 4,
) -> DataFrame:
    """Store the dimensions and facts, register the report views, then run the eleven checks.

    Models are written concurrently; reports are views over the stored
    tables. The check results are stored as ``data_checks`` beside the marts
    and returned: ``model, column_name, check_name, failures``.
    """
    spark = wh.spark
    built = {
        "fact_orders": models.fact_orders,
        "fact_order_items": models.fact_order_items,
        "fact_payments": models.fact_payments,
        "dim_customers": models.dim_customers,
        "dim_products": models.dim_products,
        "dim_sellers": models.dim_sellers,
        "dim_calendar": dim_calendar(spark, as_of=as_of),
    }
    wh.ensure_database(wh.marts_db)
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        stored = dict(zip(built, pool.map(lambda n: wh.save_mart(n, built[n]), built)))
    register_views(wh, models)
    return wh.replace_table(wh.marts_db, "data_checks", run_checks(stored))
