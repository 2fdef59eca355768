"""Data-quality queries over the raw measurement log."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.config import new_work_dir
from labelflow.functions.columns import CLASSES, FEATURES, MEASURES
from labelflow.operators import models
from labelflow.operators.features import feature_lookup
from labelflow.operators.inspection import held_out_opinions
from labelflow.operators.log_repair import repaired_log
from labelflow.plans import specimen


def _positive(c: str):
    col = F.col(c)
    return F.when(col.isNotNull() & ~F.isnan(col) & (col > 0), col)


def unit_anomalies(raw: DataFrame, measures=MEASURES, low: float = 5.0, high: float = 20.0,
                   accuracy: int = 10_000) -> DataFrame:
    """Per batch: the ratio of each measure's median to the whole log's median, and a verdict.

    A batch whose medians are ``low``..``high`` times the log's on most measures was recorded in
    the wrong unit (millimetres instead of centimetres). Medians are quantile sketches built with
    partial aggregation, so a batch holding a large share of the rows never sits in one task.
    """
    overall = raw.agg(F.struct(*[F.percentile_approx(_positive(m), 0.5, accuracy).alias(m) for m in measures]).alias("o"))
    medians = overall.select("o").scalar()
    per_batch = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.percentile_approx(_positive(m), 0.5, accuracy).alias(f"_med_{m}") for m in measures],
    )
    ratios = [F.try_divide(F.col(f"_med_{m}"), medians.getField(m)).alias(f"ratio_{m}") for m in measures]
    out = per_batch.select("batch_id", F.col("n_rows").cast("bigint"), *ratios)
    in_range = sum(
        (F.coalesce((F.col(f"ratio_{m}") >= low) & (F.col(f"ratio_{m}") <= high), F.lit(False))).cast("int")
        for m in measures
    )
    return out.withColumn("n_scaled", in_range.cast("int")).withColumn(
        "millimetres", F.col("n_scaled") > F.lit(len(measures) // 2)
    )


def batch_unit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of the raw log that look recorded in millimetres, one row per batch."""
    return unit_anomalies(specimen.raw(spark, data_dir))


def unit_scales(raw: DataFrame, measures=MEASURES) -> DataFrame:
    """Per batch, how many times larger than the log's its measurements are; ``suspect`` if that is nearer to ten.

    Ratios compare exact medians of positive values; ``scale`` is their geometric mean. A batch that was appended
    twice counts once.
    """
    rows = raw.dropDuplicates(["Id", "batch_id"]).select("batch_id", *[_positive(m).alias(m) for m in measures])
    medians = [F.percentile(m, F.lit(0.5)).alias(m) for m in measures]
    usual = rows.agg(F.struct(*medians).alias("usual")).select("usual").scalar()
    batches = rows.groupBy("batch_id").agg(F.count("*").alias("n_rows"), *medians)
    names = [f"{m}_ratio" for m in measures]
    out = batches.select("batch_id", "n_rows", *[(F.col(m) / usual.getField(m)).alias(name) for m, name in zip(measures, names)])
    logs = reduce(add, [F.coalesce(F.log(name), F.lit(0.0)) for name in names])
    known = reduce(add, [F.isnotnull(name).cast("int") for name in names])
    out = out.withColumn("scale", F.exp(F.try_divide(logs, known)))
    return out.withColumn("suspect", F.coalesce((F.col("scale") >= 10**0.5) & (F.col("scale") < 10**1.5), F.lit(False)))


def unit_anomalies_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest batches whose measurements look ten times too large."""
    return unit_scales(specimen.raw(spark, data_dir))


def job_repair_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Writes a repaired copy of the measurement log to a table of its own and returns it; the log stays as it is."""
    raw = specimen.raw(spark, data_dir)
    repaired = repaired_log(raw, unit_scales(raw))
    path = path or new_work_dir(spark, "repaired_log")
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


def job_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with the opinion of a forest that never saw their specimen; ``suspect`` ones are for people to check."""
    labels = specimen.labels(spark, data_dir).where(F.col("target").isin(CLASSES)).dropDuplicates(["Id", "hour", "labelled_at"])
    known = feature_lookup(labels.select("Id", "hour", "labelled_at", "target"), specimen.features(spark, data_dir))
    judged = held_out_opinions(known.where(models.complete(FEATURES)), FEATURES, "target", "Id")
    return judged.select("Id", "hour", "labelled_at", "target", "prediction", "p_target",
                         (F.col("prediction") != F.col("target")).alias("suspect"))
