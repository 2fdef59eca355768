"""Scans: a table by path and format, by catalog name, or by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the workload's tables with its declared schema (a type mismatch fails the scan)."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table by path and format; filters and projections push down to the scan."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog by name."""
    return spark.table(name)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows, repeated rows included."""
    parts = [df.select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union matched by exact column name; a column absent from a side is null for its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create a catalog schema (database) if absent and describe it."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`{where}")
    return spark.sql(f"DESCRIBE SCHEMA EXTENDED `{name}`")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def save_as_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                  path: str | None = None) -> None:
    """Save a frame as a named catalog table (external when a path is given)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Give source columns usable names; names not in the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
