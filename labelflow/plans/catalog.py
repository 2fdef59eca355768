"""Queries over the curated specimen catalogue: counts, model input, splits, folds, mixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.columns import MEASURES
from labelflow.operators import metrics, mixtures, splits
from labelflow.plans import specimen


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_counts(specimen.catalog(spark, data_dir), "label")


def select_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and label as doubles, bound by name; species dropped."""
    cat = specimen.catalog(spark, data_dir)
    return cat.select("specimen_id", *[F.col(c).cast("double").alias(c) for c in [*MEASURES, "label"]])


def filter_class(spark: SparkSession, data_dir: str, c: int = 1) -> DataFrame:
    return specimen.catalog(spark, data_dir).where(F.col("label") == F.lit(float(c)))


def shuffle_rows(spark: SparkSession, data_dir: str, seed: str = "123") -> DataFrame:
    return splits.shuffle_rows(specimen.catalog(spark, data_dir), "specimen_id", seed)


def _kept(spark, data_dir) -> DataFrame:
    return splits.keep_classes(specimen.catalog(spark, data_dir), "label")


def stratified_split(spark: SparkSession, data_dir: str, seed: str = "123") -> DataFrame:
    out = splits.stratified_split(_kept(spark, data_dir), "label", "specimen_id", seed)
    return out.select("specimen_id", "label", "split")


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.train_val_test_split(_kept(spark, data_dir)).select("specimen_id", "label", "split")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return splits.kfold_assign(_kept(spark, data_dir), "label", "specimen_id", k).select("specimen_id", "label", "fold")


def class_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, a ten-component full-covariance Gaussian mixture of the four measurements."""
    return mixtures.fit_class_mixtures(_kept(spark, data_dir), "label", MEASURES)


def mixture_sample(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 7) -> DataFrame:
    """n synthetic vectors per label drawn from the fitted mixtures."""
    mixture = class_mixture_fit(spark, data_dir)
    return mixtures.sample_mixtures(spark, mixture, n, seed)


def synthesize_labeled(spark: SparkSession, data_dir: str, target_class="all", n: int = 50, seed: int = 7) -> DataFrame:
    """A synthetic labelled batch resembling the catalogue: n rows per class."""
    return mixtures.synthesize(spark, specimen.catalog(spark, data_dir), target_class, n, seed)
