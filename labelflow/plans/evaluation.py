"""Metric queries: labelled rows scored by a fixed rule on petal length, which stands in for a model.

S = rows of J with a known class (0, 1, 2) and a petal length that is neither null nor NaN; the
prediction is 0 below 2.5, 1 below 4.8, else 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.columns import CLASSES, is_number, threshold_rule
from labelflow.operators import metrics
from labelflow.operators import observations as obs
from labelflow.operators.models import rule_udf
from labelflow.operators.splits import random_split as _random_split
from labelflow.plans import specimen


def rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    j = specimen.labelled(spark, data_dir)
    s = j.where(F.col("target").isin(CLASSES) & is_number("petal_length"))
    return s.withColumn("prediction", threshold_rule("petal_length"))


def rule_scored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """S as counts: (target, prediction, w) per key, both sides reduced per key before the join."""
    raw = specimen.raw(spark, data_dir).where(is_number("petal_length"))
    predicted = raw.groupBy("Id", "hour", threshold_rule("petal_length").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n_r"))
    labelled = specimen.label_counts(spark, data_dir, by_target=True, classes_only=True)
    return predicted.join(labelled, ["Id", "hour"]).select(
        "target", "prediction", (F.col("n_r") * F.col("n_lab")).alias("w"))


def _cells(spark, data_dir) -> DataFrame:
    return metrics.confusion_cells(rule_scored_counts(spark, data_dir), "target", "prediction", weight="w")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(rule_scored_counts(spark, data_dir), "target", "prediction", weight="w")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_cells(spark, data_dir))


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_normalized(_cells(spark, data_dir))


def confusion_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_pivot(_cells(spark, data_dir))


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_metrics(_cells(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class of the training history: n_c and weight n / (k * n_c)."""
    rows = specimen.weighted_labelled(spark, data_dir, by_target=True, classes_only=True)
    hist = obs.history_slice(rows, latest=specimen.latest_date(spark, data_dir))
    return metrics.balanced_class_weights(hist, "target", weight="n_lab")


def random_split(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Seeded 70/30 split of labelled rows by a hash of (Id, hour)."""
    j = specimen.labelled(spark, data_dir)
    return _random_split(j, ("Id", "hour"), seed).select("Id", "hour", "batch_id", "target", "h", "split")


def model_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule applied as a batched model function on the executors; null for null or NaN input."""
    raw = specimen.raw(spark, data_dir)
    fn = rule_udf()
    pred = F.when(is_number("petal_length"), fn(F.col("petal_length")))
    return raw.select("Id", "batch_id", "petal_length", pred.cast("double").alias("prediction"))
