"""Versioned tables on plain Parquet in a shared folder.

A ``VersionedTable`` keeps every write as a ``_table_version=N`` partition and a commit log beside it.
Rows carry the id of the write that made them and readers keep only ids found in the log, so
files of a write that failed before its log line are never read, even if a later write reuses
the version number.
An overwrite starts a new base; an append adds rows on top of the current version. Reading
version ``v`` prunes to the partitions from the last overwrite up to ``v``, so old versions stay
readable and never change. Only versions present in the log are visible; one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.sources.schemas import VERSION_LOG


def read_if_exists(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


VERSION_COLUMN = "_table_version"
COMMIT_COLUMN = "_commit"


def logged_rows(data: DataFrame, log: DataFrame) -> DataFrame:
    """Rows whose write id is in the log.

    The log has one line per write operation, so its size follows the number of writes, not the
    data; its distinct ids are broadcast to a semi join.
    """
    ids = log.select(F.col("commit_id").alias(COMMIT_COLUMN)).distinct()
    return data.join(F.broadcast(ids), COMMIT_COLUMN, "left_semi").drop(COMMIT_COLUMN)


class VersionedTable:
    """A table whose every overwrite or append is a new, readable version."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.fmt = fmt
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.log_path = f"{self.path}/_log"

    def history(self) -> DataFrame:
        """The commit log, newest version first."""
        log = read_if_exists(self.spark, self.log_path, VERSION_LOG)
        if log is None:
            log = self.spark.createDataFrame([], VERSION_LOG)
        return log.orderBy(F.desc("version"))

    def latest_version(self) -> int | None:
        log = read_if_exists(self.spark, self.log_path, VERSION_LOG)
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def _schema_at(self, v: int):
        """The stored schema of a version (with the write id and version columns), or None."""
        if self.fmt == "parquet":
            return None
        row = self.history().where(F.col("version") == v).first()
        if row is None or row["schema"] is None:
            return None
        base = T.StructType.fromJson(json.loads(row["schema"]))
        return T.StructType([*base.fields, T.StructField(COMMIT_COLUMN, T.StringType()),
                             T.StructField(VERSION_COLUMN, T.LongType())])

    def _base_of(self, version: int) -> int:
        log = self.history().where(F.col("version") <= version)
        row = log.where(F.col("operation") == "overwrite").agg(F.max("version")).first()
        return row[0] if row[0] is not None else 0

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of a version (default the latest); an unknown version raises."""
        latest = self.latest_version()
        if latest is None:
            raise ValueError(f"no versions written at {self.path}")
        v = latest if version is None else int(version)
        if v < 0 or v > latest:
            raise ValueError(f"version {v} does not exist at {self.path} (latest is {latest})")
        base = self._base_of(v)
        data = read_if_exists(self.spark, self.data_path, self._schema_at(v), fmt=self.fmt)
        if data is None:
            schema_json = self.history().where(F.col("version") == v).first()["schema"]
            return self.spark.createDataFrame([], T.StructType.fromJson(json.loads(schema_json)))
        vc = F.col(VERSION_COLUMN)
        log = self.history().where((F.col("version") >= base) & (F.col("version") <= v))
        return logged_rows(data.where((vc >= base) & (vc <= v)), log).drop(VERSION_COLUMN)

    def _commit(self, df: DataFrame, operation: str) -> int:
        latest = self.latest_version()
        v = 0 if latest is None else latest + 1
        commit = uuid.uuid4().hex
        df.withColumn(COMMIT_COLUMN, F.lit(commit)).withColumn(VERSION_COLUMN, F.lit(v).cast("bigint")).write.mode(
            "append"
        ).partitionBy(VERSION_COLUMN).format(self.fmt).save(self.data_path)
        schema = T.StructType([*df.schema.fields, T.StructField(COMMIT_COLUMN, T.StringType()),
                               T.StructField(VERSION_COLUMN, T.LongType())])
        stored = read_if_exists(self.spark, self.data_path, schema, fmt=self.fmt)
        written = 0 if stored is None else stored.where(
            (F.col(VERSION_COLUMN) == v) & (F.col(COMMIT_COLUMN) == commit)).count()
        if operation == "append" and latest is not None:
            prev = self.history().where(F.col("version") == latest).first()["row_count"]
            written += prev
        log_row = self.spark.createDataFrame(
            [(v, operation, int(written), now_utc(), df.schema.json(), commit)], VERSION_LOG
        )
        log_row.coalesce(1).write.mode("append").parquet(self.log_path)
        return v

    def overwrite(self, df: DataFrame) -> int:
        """Replace the table's content; earlier versions stay readable. Returns the new version."""
        return self._commit(df, "overwrite")

    def append(self, df: DataFrame) -> int:
        """Add rows on top of the latest version. Returns the new version."""
        if self.latest_version() is None:
            return self._commit(df, "overwrite")
        return self._commit(df, "append")
