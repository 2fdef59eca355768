"""Queries over the run log (run_events), the model registry export (model_versions) and job configs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.config import new_work_dir
from labelflow.operators import registry
from labelflow.plans import jobs
from labelflow.sources.tables import read_table
from labelflow.sources.versioned import VersionedTable


def _events(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def _versions(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def _store(spark, data_dir, name) -> jobs.Store:
    return jobs.Store(spark, new_work_dir(spark, name)).seed_from(data_dir)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with its latest metrics, params and tags, from a run log that takes in the exported events."""
    log = VersionedTable(spark, new_work_dir(spark, "run_log"))
    log.append(_events(spark, data_dir))
    return registry.run_table(log.read())


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.run_lineage(_versions(spark, data_dir), _events(spark, data_dir))


def register_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.register_runs(_store(spark, data_dir, "register_version"))


def list_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.list_models(_versions(spark, data_dir))


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.latest_version(_versions(spark, data_dir))


def latest_version_in_stage(spark: SparkSession, data_dir: str, stage: str = "Staging") -> DataFrame:
    return registry.latest_version(_versions(spark, data_dir), stage).select(
        "name", "version", "current_stage", "run_id", "source"
    )


def validation_gate(spark: SparkSession, data_dir: str, key: str = "accuracy_TEST", threshold: float = 0.8) -> DataFrame:
    return jobs.gate_versions(_store(spark, data_dir, "validation_gate"), key, threshold)


def promote_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.promote_versions(_store(spark, data_dir, "promote_version"))


def best_run(spark: SparkSession, data_dir: str, key: str = "accuracy_TEST") -> DataFrame:
    return registry.best_run(_events(spark, data_dir), key)


def compare_runs(spark: SparkSession, data_dir: str, tolerance: float = 0.02) -> DataFrame:
    return registry.compare_runs(_events(spark, data_dir), tolerance)


def job_train_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training runs over time, to audit retraining."""
    return registry.train_history(_events(spark, data_dir), _versions(spark, data_dir))
