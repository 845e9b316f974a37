"""Typed reads of the raw tables and the storage layouts jobs write.

Two layouts cover every job:

``PartitionedTable``
    one directory per load and period (``load_id=.../current_year=1999``).
    A small load log beside the data records which load holds each period, so
    rewriting a period replaces exactly that period, and an interrupted run
    finds the last complete one.
``VersionedTable``
    a whole table per version, each in its own folder. An upsert reads the current
    version and writes the next one, so the data being read is never the
    data being overwritten and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.sources.schemas import RAW_TABLES


LOAD = "load_id"  # folder level that keeps loads of a partitioned table apart


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet source by column name into a declared schema.

    Columns are matched by name, not position, and cast to the declared
    type; columns the schema does not declare are dropped at the scan.
    """
    df = spark.read.parquet(path)
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    return df.select([
        (F.col(f"`{f.name}`") if present[f.name] == f.dataType
         else F.col(f"`{f.name}`").cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed read of one of the raw source tables in ``data_dir``."""
    return read_typed(spark, table_path(data_dir, name), RAW_TABLES[name])


def read_log(spark: SparkSession, path: str,
             schema: T.StructType | None = None) -> DataFrame | None:
    """A table's log, or None where nothing was recorded yet. A log that exists
    but cannot be read stops the job: loads must not go on as if it were empty.
    A given schema saves the job that would infer it."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class PartitionedTable:
    """A Parquet table partitioned by one period column, with a load log.

    Every load writes below a folder of its own, and the log names the load
    that holds each period. Readers follow the log, so a period changes all at
    once when its load is recorded, a load that stopped is never seen, and no
    write removes stored files.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str, schema: T.StructType,
                 split_by: list[str] | None = None):
        """``split_by`` names columns that split each period's folder further, so
        that filters on them skip files."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.schema = schema
        self.columns = schema.fieldNames()
        self.split_by = split_by or []
        self.log_path = f"{self.path}_loads"
        self.log_schema = T.StructType([
            T.StructField("period", schema[partition_col].dataType),
            T.StructField("load", T.StringType()),
            T.StructField("stored", T.BooleanType()),
            T.StructField("committed_at", T.TimestampNTZType())])

    def write(self, df: DataFrame, periods: list | None = None,
              rebalance: bool = True) -> DataFrame:
        """Write ``df``, replacing the periods it covers; returns what was stored.

        ``periods`` names the periods this write is responsible for, besides
        those ``df`` has rows for. A named period without rows is recorded as
        empty, so an earlier load of it does not survive. A row without a period
        stops the write. With ``rebalance`` AQE merges small periods and splits
        large ones, at the price of a shuffle of all rows. Leave it out where
        every task holds enough rows of each period for a file of sound size.
        """
        load, by = uuid.uuid4().hex, self.partition_col
        data = df.withColumn(by, F.coalesce(by, F.raise_error(F.lit(f"a row has no {by}"))))
        if rebalance:
            data = data.hint("rebalance", by, *self.split_by)
        folder = f"{self.path}/{LOAD}={load}"
        data.write.partitionBy(by, *self.split_by).parquet(folder)
        stored = self.spark.read.schema(self.schema).parquet(folder).select(by).distinct()
        written = {row[0] for row in stored.collect()}
        return self._commit({p: p in written for p in written | set(periods or [])}, load)

    def write_period(self, df: DataFrame, period) -> DataFrame:
        """Write one period's rows, replacing an earlier load of that period,
        also when there are none; returns what was stored."""
        load = uuid.uuid4().hex
        rows = df.where(F.col(self.partition_col) == F.lit(period)).drop(self.partition_col)
        writer = rows.write.partitionBy(*self.split_by) if self.split_by else rows.write
        writer.parquet(self._folder(period, load))
        return self._commit({period: True}, load)

    def _folder(self, period, load: str) -> str:
        return f"{self.path}/{LOAD}={load}/{self.partition_col}={period}"

    def _commit(self, periods: dict, load: str) -> DataFrame:
        """Record a load; ``periods`` says of each period whether it has a folder."""
        if periods:
            entries = json.dumps([{"period": p, "load": load, "stored": stored}
                                  for p, stored in sorted(periods.items())], default=str)
            of = T.ArrayType(T.StructType(self.log_schema.fields[:3]))
            log = self.spark.range(1).select(F.inline(F.from_json(F.lit(entries), of))) \
                      .withColumn("committed_at", F.localtimestamp())
            log.coalesce(1).write.mode("append").parquet(self.log_path)
        return self._read({p: (load, stored) for p, stored in periods.items()})

    def _entries(self) -> dict:
        """The latest recorded load of every period, and whether it has a folder."""
        log = read_log(self.spark, self.log_path, self.log_schema)
        rows = log.collect() if log else []
        return {r["period"]: (r["load"], r["stored"])
                for r in sorted(rows, key=lambda r: r["committed_at"])}

    def _read(self, entries: dict) -> DataFrame:
        folders = [self._folder(p, load) for p, (load, stored) in sorted(entries.items()) if stored]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.option("basePath", self.path).schema(self.schema) \
                   .parquet(*folders).select(*self.columns)

    def _recorded(self, entries: dict) -> DataFrame:
        if not entries:
            raise FileNotFoundError(f"no such period is recorded for {self.path}")
        return self._read(entries)

    def read(self) -> DataFrame:
        return self._recorded(self._entries())

    def read_period(self, period) -> DataFrame:
        """Rows of one period, read from that period's folder alone (no
        listing of the other partitions)."""
        return self._recorded({p: e for p, e in self._entries().items() if p == period})

    def read_periods(self, periods) -> DataFrame:
        """Rows of those of ``periods`` that are recorded; none of them gives no rows."""
        wanted = set(periods)
        return self._read({p: e for p, e in self._entries().items() if p in wanted})

    def loads(self) -> dict:
        """The latest recorded load of every period."""
        return {p: load for p, (load, _) in self._entries().items()}

    def loaded_periods(self) -> list:
        """Periods whose write completed, in ascending order."""
        return sorted(self._entries())

    def last_loaded(self):
        return max(self._entries(), default=None)


class VersionedTable:
    """A table stored as whole versions; readers pick the latest committed one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_versions"

    def _folders(self) -> dict[int, str]:
        log = read_log(self.spark, self.log_path)
        return {r["version"]: r["folder"] for r in log.collect()} if log else {}

    def versions(self) -> list[int]:
        return sorted(self._folders())

    def current_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        folders = self._folders()
        if not folders:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(
            f"{self.path}/{folders[max(folders) if version is None else version]}")

    def commit(self, df: DataFrame, partition_by: list[str] | None = None,
               cluster_by: list[str] | None = None, check=None) -> int:
        """Write ``df`` as the next version and record it; returns the version.

        ``cluster_by`` hash-distributes rows by those keys and sorts each
        file by them, so a key lives in one file and Parquet min/max
        statistics let lookups by key skip the other files. ``check`` is
        called with the written data before the version is recorded; if it
        raises, the version is never recorded and readers keep the previous.
        Every attempt writes into a folder of its own, so one that failed or
        was stopped does not stand in the way of the next.
        """
        version = (self.current_version() or 0) + 1
        folder = f"v{version:05d}-{uuid.uuid4().hex[:12]}"
        if cluster_by:
            df = df.repartition(*cluster_by).sortWithinPartitions(*cluster_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{folder}")
        if check is not None:
            check(self.spark.read.parquet(f"{self.path}/{folder}"))
        self.spark.range(1).select(
            F.lit(version).alias("version"), F.lit(folder).alias("folder"),
            F.localtimestamp().alias("committed_at")) \
            .coalesce(1).write.mode("append").parquet(self.log_path)
        return version
