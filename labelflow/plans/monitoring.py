"""Drift and monitoring queries over the specimen tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.columns import FEATURES, MEASURES
from labelflow.operators import drift, incidents
from labelflow.operators.group_drift import drift_by_group
from labelflow.plans import specimen


def latest_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Has the latest day drifted from the history a model would train on? One row per feature."""
    hist, day = specimen.own_feature_sides(spark, data_dir)
    stats = drift.drift_statistics(hist, day, FEATURES, weight="w")
    verdict = drift.summarize(stats).select("feature", "drifted")
    return stats.join(verdict, "feature").orderBy("_pos").select(
        "feature", "n_ref", "n_cur", "ks_statistic", "ks_p_value", "wasserstein_normed", "drifted"
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS statistic and p-value per feature, training rows against the scored day."""
    ref, cur = specimen.drift_sides(spark, data_dir)
    stats = drift.drift_statistics(ref, cur, FEATURES, weight="w")
    return stats.orderBy("_pos").select(
        "feature", "n_ref", "n_cur", F.col("ks_statistic").alias("statistic"), F.col("ks_p_value").alias("p_value")
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasserstein distance per feature, raw and normed by the training side's standard deviation."""
    ref, cur = specimen.drift_sides(spark, data_dir)
    stats = drift.drift_statistics(ref, cur, FEATURES, weight="w")
    return stats.orderBy("_pos").select(
        "feature", F.col("wasserstein").alias("distance"), F.col("wasserstein_normed").alias("normed")
    )


def drift_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Jensen-Shannon distance for the few-valued columns target and hour."""
    ref, cur = specimen.drift_sides(spark, data_dir)
    stats = drift.drift_statistics(ref, cur, ["target", "hour"], weight="w")
    return stats.orderBy("_pos").select("feature", "chi_square", F.col("chi_df").alias("df"), "js_distance")


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin distribution per feature and side over shared edges."""
    ref, cur = specimen.drift_sides(spark, data_dir)
    return drift.histograms(ref, cur, FEATURES, weight="w")


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per feature, share drifted and the table verdict."""
    ref, cur = specimen.drift_sides(spark, data_dir)
    return drift.summarize(drift.drift_statistics(ref, cur, FEATURES, weight="w"))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift summary stored as one nested row, replacing the previous report."""
    from labelflow.config import new_work_dir
    from labelflow.sources.versioned import VersionedTable

    report = drift.report_row(drift_summary(spark, data_dir))
    store = VersionedTable(spark, new_work_dir(spark, "drift_report"))
    return store.read(store.overwrite(report))


def drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each ingest batch by itself against the training rows, to catch a single bad batch early."""
    reference, _ = specimen.drift_sides(spark, data_dir)
    batches = specimen.raw(spark, data_dir).dropDuplicates(["Id", "batch_id"])
    own = batches.select("batch_id", *[(F.col(m) * 2.0).alias(f) for m, f in zip(MEASURES, FEATURES)])
    return drift_by_group(reference, own, FEATURES, "batch_id", weight="w").withColumnRenamed("group_drifted", "batch_drifted")


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate KS per feature (history against the latest day) from quantile sketches."""
    hist, day = specimen.own_feature_sides(spark, data_dir, weighted=False)
    return drift.ks_from_sketches(hist, day, FEATURES)


def daily_drift_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled day after the first, KS of each feature against all earlier days."""
    j = specimen.weighted_labelled(spark, data_dir)
    feats = j.select("date", "n_lab", *[(F.col(m) * 2.0).alias(f) for m, f in zip(
        ["sepal_length", "sepal_width", "petal_length", "petal_width"], FEATURES)])
    return drift.daily_ks(feats, FEATURES, weight="n_lab")


def monitoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day: stored reports, readable ones, ones flagging drift, mean share drifted."""
    from labelflow.sources import documents
    from labelflow.sources.tables import read_table

    return documents.monitoring_history(read_table(spark, data_dir, "profile_reports"))


def drift_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored drift reports as incidents: one row for each lasting drift of a model."""
    from labelflow.sources.tables import read_table

    return incidents.drift_incidents(read_table(spark, data_dir, "profile_reports"))


def profile_reports_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per stored report and feature."""
    from labelflow.sources import documents
    from labelflow.sources.tables import read_table

    return documents.report_feature_rows(read_table(spark, data_dir, "profile_reports"))


def drift_section_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data_drift member of each stored report, serialised alone, with its table verdict."""
    from labelflow.sources import documents
    from labelflow.sources.tables import read_table

    return documents.drift_section(read_table(spark, data_dir, "profile_reports"))
