"""The warehouse: tables kept as Parquet folders that many jobs can write at once, and the audit log.

Tables are grouped in layers (detail `ds`, marts `dm`, audit `logs`).  Every write goes to a new folder
inside the table's own, `write=<time>-<kind>-<id>`, and counts from the moment Spark marks it complete:

* `replace_all` takes the place of everything before it;
* `replace_slices` takes the place of the slices (days, periods, files) that it names or has rows for;
* `append` adds rows.

Each slice has a folder of its own, which is empty where the table lets slices share files.

So jobs never meet in one folder, a failed write changes nothing, and a job may read the table that it
replaces, as may others that have started to read.  Earlier folders are kept for the operator to remove.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import random
import re
import time
import uuid
from collections import defaultdict
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwerk.schemas import ETL_LOGS, VIOLATIONS, TableSpec
from ledgerwerk.session import ensure_checkpoint_dir


def _sql_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stored_type(given: T.DataType | None, declared: T.DataType) -> T.DataType:
    """The declared type, or that of `given` decimals with no more digits on either side, which reading widens again."""
    if isinstance(given, T.DecimalType) and isinstance(declared, T.DecimalType) and given.scale <= declared.scale and (
            given.precision - given.scale <= declared.precision - declared.scale):
        return given
    return declared


_KNOWN_SLICES: dict[str, set[str]] = {}


class Warehouse:
    """A set of layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "ledger"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = re.sub(r"[^0-9a-zA-Z_]", "_", namespace)
        ensure_checkpoint_dir(spark, f"{self.root}/_checkpoints")

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The warehouse that holds tables built from one data folder.

        It lives under the session's `spark.sql.warehouse.dir`, in a folder
        named after the data folder and a hash of its full path, so tables
        built from different inputs never mix.
        """
        base = spark.conf.get("spark.sql.warehouse.dir")
        path = data_dir.rstrip("/")
        tag = re.sub(r"[^0-9a-zA-Z_]", "_", path.split("/")[-1]) + "_" + hashlib.sha256(path.encode()).hexdigest()[:12]
        return cls(spark, f"{base}/ledgerwerk_{tag}", namespace=f"lw_{tag}")

    # -- naming -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def name(self, spec: TableSpec) -> str:
        return f"{self.database(spec.layer)}.{spec.name}"

    def folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    # -- DDL ------------------------------------------------------------------
    def ensure(self, spec: TableSpec) -> str:
        """Declare the table in the catalog if absent: typed columns, comments, partitioning.  `table` reads its rows."""
        cols = ", ".join(
            f"`{c.name}` {_sql_type(c.dtype)}" + (f" COMMENT {_literal(c.comment)}" if c.comment else "")
            for c in spec.columns)
        parts = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        comment = f" COMMENT {_literal(spec.comment)}" if spec.comment else ""
        if not self.spark.catalog.tableExists(self.name(spec)):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(spec.layer)}")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec)} ({cols}) USING parquet{parts}{comment} "
                           f"LOCATION '{self.folder(spec)}'")
        return self.name(spec)

    # -- reads ----------------------------------------------------------------
    def _paths(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().toString() for f in found or ()]

    def _slices(self, write: str, column: str) -> set[str]:
        """The slices in the folder of a complete write, which never change."""
        if write not in _KNOWN_SLICES:
            _KNOWN_SLICES[write] = {unquote(p.rsplit("/", 1)[1].split("=", 1)[1]) for p in self._paths(f"{write}/{column}=*")}
        return _KNOWN_SLICES[write]

    def _current(self, spec: TableSpec) -> dict[str, list[str] | None]:
        """The writes that hold the table's present rows, each with those of its slices that still count, or None for all."""
        done = sorted(p.split("/")[-2].removeprefix("write=") for p in self._paths(f"{self.folder(spec)}/write=*/_SUCCESS"))
        whole = [i for i, w in enumerate(done) if "-all-" in w]
        done = done[whole[-1]:] if whole else done
        if not spec.partition_by or all("-all-" in w or "-rows-" in w for w in done):
            return dict.fromkeys(done)
        held = {w: self._slices(f"{self.folder(spec)}/write={w}", spec.partition_by[0]) for w in done}
        latest: dict[str, list[str]] = defaultdict(list)
        for write in done:
            for value in held[write]:
                latest[value] = latest[value] + [write] if "-rows-" in write else [write]
        live = defaultdict(list)
        for value, writes in latest.items():
            for write in writes:
                live[write].append(value)
        return {w: None if len(values) == len(held[w]) else sorted(values) for w, values in live.items()}

    def table(self, spec: TableSpec) -> DataFrame:
        """The table's present rows; later writes don't change what is read."""
        current = self._current(spec)
        types = {c.name: c.dtype for c in spec.columns}
        order = [c for c in types if c not in spec.partition_by] + list(spec.partition_by)
        schema = T.StructType([T.StructField(c, types[c]) for c in order])
        if not current:
            return self.spark.createDataFrame([], schema)
        base = self.folder(spec)
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("write", T.StringType())])).option(
            "basePath", base).parquet(*[f"{base}/write={w}" for w in sorted(current)])
        if any(current.values()):
            column = spec.partition_by[0]
            rows = rows.where(reduce(lambda a, b: a | b, [
                (F.col("write") == w) & (self._among(column, types[column], v) if v else F.lit(True)) for w, v in sorted(current.items())]))
        return rows.select(*order)

    @staticmethod
    def _among(column: str, dtype: T.DataType, values: list[str]) -> Column:
        """Whether a row is in one of the slices, which are known by their text."""
        return F.col(column).isin([dt.date.fromisoformat(v) for v in values]) if isinstance(dtype, T.DateType) and (
            all(re.fullmatch(r"\d{4}-\d\d-\d\d", v) for v in values)) else F.col(column).cast("string").isin(values)

    # -- writes ---------------------------------------------------------------
    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise rows in the checkpoint folder, cutting their lineage."""
        return df.checkpoint(eager=True)

    def _write(self, spec: TableSpec, df: DataFrame, kind: str, slices=(), arranged: bool = False) -> int:
        """Write `df` to a folder of its own; `slices` without rows are empty from then on.  Returns rows written."""
        self.ensure(spec)
        folder = f"{self.folder(spec)}/write={time.time_ns():020d}-{kind}-{uuid.uuid4().hex[:8]}"
        if spec.shared_by and not slices:
            slices = [r[0] for r in df.select(*spec.partition_by).distinct().collect()]
        for value in slices:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{spec.partition_by[0]}={quote(str(value))}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(path)
        counted = Observation()
        given = {f.name: f.dataType for f in df.schema}
        rows = df.select(*[(F.col(c.name) if c.name in given else F.lit(None)).cast(_stored_type(given.get(c.name), c.dtype)).alias(c.name)
                           for c in spec.columns]).observe(counted, F.count(F.lit(1)).alias("rows"))
        if kind == "slices" and not arranged:
            # A slice's rows meet in as few tasks as their size allows: small slices
            # share a writer, and adaptive execution splits a large one over several.
            rows = rows.hint("rebalance", *spec.partition_by)
        if spec.shared_by:
            rows = rows if arranged else rows.sortWithinPartitions(*spec.shared_by)
        elif spec.partition_by:
            # Spark sorts by slice in any case; like keys side by side take less space.
            rows = rows.sortWithinPartitions(*spec.partition_by, *[c.name for c in spec.columns if c.name == "account_rk"])
        folders = () if spec.shared_by else spec.partition_by
        rows.write.mode("append").option("compression", "zstd").partitionBy(*folders).parquet(folder)
        return counted.get["rows"]

    def replace_all(self, spec: TableSpec, df: DataFrame) -> int:
        """Replace the whole contents of a table in one step; returns rows written.

        `df` may read the table itself.  Columns that `df` lacks become null.
        """
        return self._write(spec, df, "all")

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        return self._write(spec, df, "rows")

    def replace_slices(self, spec: TableSpec, df: DataFrame, slices=None, arranged: bool = False) -> int:
        """Replace the slices that `df` has rows for; empty each of `slices` that it lacks.

        Rows are dealt to tasks by slice, unless the caller has `arranged` that each task holds few slices, or, where
        slices share files, that rows are sorted.  There `slices`, if given, names all that `df` has rows for.
        """
        return self._write(spec, df, "slices", slices or (), arranged)

    def truncate(self, spec: TableSpec) -> None:
        """Empty a table."""
        self.replace_all(spec, self.spark.createDataFrame([], spec.schema))

    # -- audit ------------------------------------------------------------------
    def keep_violations(self, process_name: str, error: BaseException | None) -> int:
        """Store every row that `error` stopped a job for, once however many jobs it passes; returns rows stored."""
        found = getattr(error, "violations", None)
        if found is None:
            return 0
        error.violations = None
        return self.append(VIOLATIONS, found.select(
            F.lit(process_name).alias("process_name"), F.lit(dt.datetime.now()).alias("found_at"),
            F.lit(error.rule).alias("rule"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("violation")))

    def audit(self) -> "AuditLog":
        return AuditLog(self)


#: Tells apart entries of one microsecond.  Each process starts at a number of its own.
_LOGGED = itertools.count(random.SystemRandom().randrange(4096))


class AuditLog:
    """Append-only log of job runs (logs.etl_logs)."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def rows(self) -> DataFrame:
        return self.wh.table(ETL_LOGS)

    def record(self, process_name: str, start: dt.datetime, end: dt.datetime | None, status: str,
               rows_processed: int | None = None, error_message: str | None = None) -> int:
        return self.record_all([(process_name, start, end, status, rows_processed, error_message)])[0]

    def record_all(self, runs: list[tuple]) -> list[int]:
        """Log several runs in one write; returns their ids, which follow the clock."""
        if not runs:
            return []
        ids = [(time.time_ns() // 1000 << 12) + next(_LOGGED) % 4096 for _ in runs]
        self.wh.append(ETL_LOGS, self.wh.spark.createDataFrame([(i, *r) for i, r in zip(ids, runs)], ETL_LOGS.schema))
        return ids


class Run:
    """Context manager that logs a job as COMPLETED (with its row count) or FAILED.

    Set `error` for a run that ends in order without having done its work.
    """

    def __init__(self, warehouse: Warehouse, process_name: str, log_start: bool = False):
        self.warehouse, self.log = warehouse, warehouse.audit()
        self.process_name = process_name
        self.log_start = log_start
        self.rows: int | None = None
        self.error: str | None = None

    def __enter__(self) -> "Run":
        self.start = dt.datetime.now()
        if self.log_start:
            self.log.record(self.process_name, self.start, self.start, "STARTED")
        return self

    def __exit__(self, exc_type, exc, tb) -> bool:
        end = dt.datetime.now()
        if exc is None and self.error is None:
            self.log.record(self.process_name, self.start, end, "COMPLETED", self.rows)
        else:
            self.log.record(self.process_name, self.start, end, "FAILED", self.rows, self.error or str(exc))
            self.warehouse.keep_violations(self.process_name, exc)
        return False
