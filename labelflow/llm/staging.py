"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelflow.config import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes a result once and reads it back.

    Later steps then neither repeat its work nor inherit its partitioning, so Spark can split the
    skewed partitions of their joins. The files survive a lost executor; they stay in their own
    fresh folder under ``spark.checkpoint.dir`` until the owner of that folder clears it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
