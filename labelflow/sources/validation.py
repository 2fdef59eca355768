"""Validating loads: every row gets the first rule it breaks (or null); failures go to a quarantine.

Values are never changed. The rules are column expressions, so validation is a projection on the
scan; writing the valid rows and the quarantine is one pass each over the annotated frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import MEASURES, valid_uuid


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else null."""
    out = F.lit(None).cast("string")
    for name, bad in reversed(rules):
        out = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def raw_rules() -> list[tuple[str, Column]]:
    bad_measure = F.lit(False)
    for m in MEASURES:
        bad_measure = bad_measure | F.coalesce(F.isnan(F.col(m)) | (F.col(m) <= 0), F.lit(False))
    return [
        ("bad_id", ~valid_uuid("Id")),
        ("null_period", F.col("date").isNull() | F.col("hour").isNull()),
        ("bad_hour", (F.col("hour") < 0) | (F.col("hour") > 23)),
        ("bad_measure", bad_measure),
    ]


def label_rules() -> list[tuple[str, Column]]:
    return [
        ("bad_id", ~valid_uuid("Id")),
        ("bad_hour", F.col("hour").isNull() | (F.col("hour") < 0) | (F.col("hour") > 23)),
        ("bad_target", F.col("target").isNull() | ~F.col("target").isin(0, 1, 2)),
    ]


def annotate(df: DataFrame, rules: list[tuple[str, Column]], name: str = "reason") -> DataFrame:
    return df.withColumn(name, first_failure(rules))


def write_split(annotated: DataFrame, valid_path: str, quarantine_path: str, name: str = "reason") -> DataFrame:
    """Write valid rows and the quarantine (with reasons) as new versions; return counts per reason.

    Each load is a new version of both tables, so earlier loads stay readable and nothing is
    deleted.
    """
    from labelflow.sources.versioned import VersionedTable

    spark = annotated.sparkSession
    VersionedTable(spark, valid_path).overwrite(annotated.where(F.col(name).isNull()).drop(name))
    VersionedTable(spark, quarantine_path).overwrite(annotated.where(F.col(name).isNotNull()))
    return annotated.groupBy(name).agg(F.count(F.lit(1)).alias("rows"))
