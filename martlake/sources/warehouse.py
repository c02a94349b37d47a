"""The warehouse: dated snapshots, stage and landing tables, marts and feeds.

Layout under one root folder::

    snapshots/<table>/dt=YYYY-MM-DD/   one Parquet folder per run date
    archive/<feed>/dt=YYYY-MM-DD/      the raw CSV bodies of a feed
    quarantine/<table>/dt=YYYY-MM-DD/  rows of a run date that no merge can take
    failed_runs/<table>/run=.../       the date and error of a run that failed to merge
    tables/<database>/<table>/v-...    versions of catalog tables
    partitioned/<database>/<table>/    tables whose partitions are replaced one by one

Stage tables point at the day's snapshot folder, so replacing a stage copies
nothing. Landing, mart and feed tables are catalog tables over Parquet; a
rebuild or an upsert writes a new version folder and then points the table
at it. A job that fails while writing leaves the table as it was, and a
table is never overwritten while a query reads it. Snapshots and versions are
compressed with ``COMPRESSION``, as each is written once and rows are mostly long ids. A session whose catalog
does not know a table finds its newest complete version under the root.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlake.operators.upsert import CONFLICT_MESSAGE, insert_all, upsert


# Parquet's default leaves ids in hexadecimal digits at their full length; this takes about half of it.
COMPRESSION = "zstd"


class MergeConflictError(RuntimeError):
    """A landing row matched more than one source row; the landing table is unchanged."""


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    Sessions without a local context (Spark Connect) are read from their conf.
    Where it is unset, a session on one machine gets a temporary folder; on a
    cluster that is an error, because executors would not share it.
    """
    try:
        context = spark.sparkContext
        path = context.getCheckpointDir()
    except Exception:
        context = path = None
    path = path or spark.conf.get("spark.checkpoint.dir", None)
    if not path and context is not None and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="martlake-"))
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    """Column names and types, ignoring nullability, which files do not keep reliably."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _day(ds: str | _dt.date) -> str:
    return (_dt.date.fromisoformat(ds) if isinstance(ds, str) else ds).isoformat()


class Warehouse:
    """Catalog databases ``<namespace>_stage``, ``_landing``, ``_marts`` and ``_feeds`` over ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "market"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.stage_db = f"{namespace}_stage"
        self.landing_db = f"{namespace}_landing"
        self.marts_db = f"{namespace}_marts"
        self.feeds_db = f"{namespace}_feeds"
        self._views: dict[str, tuple[Callable[[], DataFrame], set[tuple[str, str]]]] = {}
        self._written: dict[tuple[str, str], list[str]] = {}
        self._reads = threading.local()

    @classmethod
    def create(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """A new, empty warehouse in a fresh folder under the session's checkpoint folder."""
        run = uuid.uuid4().hex[:12]
        return cls(spark, f"{scratch_root(spark)}/warehouse-{run}", namespace or f"wh_{run}")

    # -- names and paths --------------------------------------------------

    def ensure_database(self, db: str) -> None:
        """Create the namespace if it is absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/db/{db}'")

    def table_name(self, db: str, table: str) -> str:
        return f"`{db}`.`{table}`"

    def snapshot_root(self, table: str) -> str:
        return f"{self.root}/snapshots/{table}"

    def snapshot_path(self, table: str, ds: str | _dt.date) -> str:
        return f"{self.snapshot_root(table)}/dt={_day(ds)}"

    def archive_path(self, feed: str, ds: str | _dt.date) -> str:
        return f"{self.root}/archive/{feed}/dt={_day(ds)}"

    def quarantine_path(self, table: str, ds: str | _dt.date) -> str:
        return f"{self.root}/quarantine/{table}/dt={_day(ds)}"

    def _version_path(self, db: str, table: str, tag: str | None) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        label = f"{tag}-" if tag else ""
        return f"{self.root}/tables/{db}/{table}/v-{label}{stamp}-{uuid.uuid4().hex[:8]}"

    # -- snapshots and stage ----------------------------------------------

    def write_snapshot(self, df: DataFrame, table: str, ds: str | _dt.date) -> str:
        """Write ``df`` as the snapshot of ``ds``; a rerun replaces that date's folder only."""
        path = self.snapshot_path(table, ds)
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return path

    def read_snapshots(
        self,
        table: str,
        schema: T.StructType,
        start: str | _dt.date | None = None,
        end: str | _dt.date | None = None,
    ) -> DataFrame:
        """All snapshots of ``table`` with their ``dt``; only dates in ``[start, end]`` are listed and read."""
        from pyspark.sql import functions as F

        full = T.StructType(list(schema.fields) + [T.StructField("dt", T.DateType(), True)])
        df = self.spark.read.schema(full).parquet(self.snapshot_root(table))
        if start is not None:
            df = df.where(F.col("dt") >= F.lit(_day(start)).cast("date"))
        if end is not None:
            df = df.where(F.col("dt") <= F.lit(_day(end)).cast("date"))
        return df

    def load_stage(self, table: str, ds: str | _dt.date) -> DataFrame:
        """Point the stage table at the snapshot of ``ds`` (no copy) and return it."""
        self.ensure_database(self.stage_db)
        name = self.table_name(self.stage_db, table)
        path = self.snapshot_path(table, ds)
        schema = self.spark.read.parquet(path).schema
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(
            f"{self.stage_db}.{table}", path=path, source="parquet", schema=schema
        )
        return self.spark.table(name)

    # -- catalog tables -----------------------------------------------------

    def exists(self, db: str, table: str) -> bool:
        """Whether the table is in the catalog, or was stored by an earlier session and now is again."""
        return self.spark.catalog.tableExists(f"{db}.{table}") or self._restore(db, table)

    def _folder(self, name: str):
        """(file system, path, whether it exists) of a folder under the root."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, path, fs.exists(path)

    def stored_names(self, name: str) -> list[str]:
        """The names of the folders in a folder under the root, in order; none if it doesn't exist."""
        fs, path, found = self._folder(name)
        return sorted(f.getPath().getName() for f in fs.listStatus(path) if f.isDirectory()) if found else []

    def _restore(self, db: str, table: str) -> bool:
        fs, path, found = self._folder(f"tables/{db}/{table}")
        if not found:
            return False
        versions = [v.getPath() for v in fs.listStatus(path) if v.getPath().getName().startswith("v-")]
        whole = [v for v in versions if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS"))]
        if not whole:
            return False
        newest = max(whole, key=lambda v: v.getName().split("-")[-2]).toString()
        self.ensure_database(db)
        self.spark.catalog.createTable(
            f"{db}.{table}", path=newest, source="parquet", schema=self.spark.read.parquet(newest).schema)
        return True

    def table(self, db: str, table: str) -> DataFrame:
        if not self.exists(db, table):
            raise LookupError(f"{db}.{table} is not in the catalog, and {self.root} holds no version of it")
        if getattr(self._reads, "tables", None) is not None:
            self._reads.tables.add((db, table))
        return self.spark.table(self.table_name(db, table))

    def replace_table(self, db: str, table: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``db.table`` and point the table at it.

        A table whose columns change is registered again with the new schema.
        Views that read the table are registered again, so they show its new rows.
        """
        self.ensure_database(db)
        path = self._version_path(db, table, tag)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._written.setdefault((db, table), []).append(path)
        self._point(db, table, path, df)
        for view, (make, tables) in list(self._views.items()):
            if (db, table) in tables:
                self.register_view(view, make)
        return self.table(db, table)

    def _point(self, db: str, table: str, path: str, df: DataFrame) -> None:
        name = self.table_name(db, table)
        same_shape = self.exists(db, table) and _shape(self.table(db, table).schema) == _shape(df.schema)
        if same_shape:
            try:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            except AnalysisException:
                pass
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(f"{db}.{table}", path=path, source="parquet", schema=df.schema)

    def partitioned_table(self, db: str, table: str, schema: str, partition: str) -> str:
        """The name of a table whose partitions are replaced one by one, created if absent.

        An insert with ``overwrite`` replaces only the partitions that it writes. What an earlier session stored is found again.
        """
        name, folder = self.table_name(db, table), f"partitioned/{db}/{table}"
        if not self.spark.catalog.tableExists(f"{db}.{table}"):
            self.ensure_database(db)
            self.spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({partition}) LOCATION '{self.root}/{folder}'")
            if self._folder(folder)[2]:
                self.spark.sql(f"MSCK REPAIR TABLE {name}")
        return name

    def expire_versions(self, db: str, table: str, keep: int = 2) -> int:
        """Remove all but the newest ``keep`` versions that this object wrote; returns how many went.

        The current version always stays, and so do versions of earlier runs. Results
        that still read a removed version fail.
        """
        written = self._written.get((db, table), [])
        current = self.location(db, table).rstrip("/").rsplit("/", 1)[-1]
        old = [v for v in written[:-max(1, keep)] if not v.endswith(current)]
        for version in old:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(version)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            written.remove(version)
        return len(old)

    def location(self, db: str, table: str) -> str:
        """The folder of the table's current version; empty if there is no such table."""
        if not self.exists(db, table):
            return ""
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(db, table)}")
            .where("col_name = 'Location'")
            .collect()
        )
        return rows[0]["data_type"] if rows else ""

    def version_tag(self, db: str, table: str) -> str | None:
        """The tag the current version of a table was written with, if any."""
        leaf = self.location(db, table).rstrip("/").rsplit("/", 1)[-1]
        if not leaf.startswith("v-"):
            return None
        parts = leaf[2:].split("-")
        return "-".join(parts[:-2]) or None

    # -- landing ------------------------------------------------------------

    def landing(self, table: str) -> DataFrame:
        return self.table(self.landing_db, table)

    def ensure_landing(self, table: str, stage: DataFrame) -> bool:
        """Create the landing table as an empty copy of the stage schema if it is absent.

        Returns True when it was created. An existing landing table is never
        altered or emptied.
        """
        self.ensure_database(self.landing_db)
        if self.exists(self.landing_db, table):
            return False
        path = self._version_path(self.landing_db, table, None)
        stage.limit(0).write.mode("ignore").option("path", path).saveAsTable(
            f"{self.landing_db}.{table}"
        )
        return True

    def put_landing(self, table: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the landing table's rows with ``df`` (an initial load or a restore)."""
        return self.replace_table(self.landing_db, table, df, tag)

    def upsert(
        self,
        table: str,
        source: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        tag: str | None = None,
        target_empty: bool | None = None,
    ) -> DataFrame:
        """Merge ``source`` into the landing table; on a key conflict the table is unchanged.

        An empty landing table (a first load) takes every source row without
        a join. ``target_empty`` skips the look for callers that know the
        answer, such as a load that has just created the landing table.
        """
        target = self.landing(table)
        if target_empty is None:
            target_empty = target.isEmpty()
        merge = insert_all if target_empty else upsert
        try:
            return self.replace_table(self.landing_db, table, merge(target, source, keys, columns), tag)
        except Exception as exc:
            if CONFLICT_MESSAGE in str(exc):
                raise MergeConflictError(f"{table}: {CONFLICT_MESSAGE}") from exc
            raise

    def report_failed_run(self, table: str, run: str, ds: str | _dt.date, error: str) -> None:
        """Record that a run of a date failed to merge; reporting the same ``run`` again changes nothing."""
        row = self.spark.createDataFrame([(_dt.date.fromisoformat(_day(ds)), error)], "dt date, error string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/failed_runs/{table}/run={run}")

    def failed_runs(self, table: str) -> DataFrame:
        """(dt, error, run) of the runs that failed to merge into the landing table."""
        schema = "dt date, error string, run string"
        if not self._folder(f"failed_runs/{table}")[2]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/failed_runs/{table}")

    # -- marts and views ----------------------------------------------------

    def save_mart(self, table: str, df: DataFrame) -> DataFrame:
        """Store a dimension or fact, replacing the previous build."""
        return self.replace_table(self.marts_db, table, df)

    def register_view(self, name: str, make: Callable[[], DataFrame]) -> None:
        """Expose what ``make`` builds from this warehouse's tables as a session view.

        The view follows its tables: it is built again whenever one is replaced.
        """
        self._reads.tables = set()
        try:
            make().createOrReplaceTempView(name)
            self._views[name] = make, self._reads.tables
        finally:
            self._reads.tables = None
