"""Every query with reference SQL gives the same rows as the SQL, on the small and medium data."""

from __future__ import annotations

import pytest

from labelflow.plans import catalog, evaluation, features, jobs, monitoring, observations, quality, registry
from labelflow.plans.sql import oracle_statements
from tests.compare import assert_same, duck

QUERIES = {
    "max_period": observations.max_period,
    "row_count": observations.row_count,
    "class_counts": catalog.class_counts,
    "feature_ranges": observations.feature_ranges,
    "accuracy": evaluation.accuracy,
    "confusion_matrix": evaluation.confusion_matrix,
    "confusion_normalized": evaluation.confusion_normalized,
    "confusion_pivot": evaluation.confusion_pivot,
    "training_metrics": evaluation.training_metrics,
    "balanced_class_weights": evaluation.balanced_class_weights,
    "join_labels": observations.join_labels,
    "flag_latest_period": observations.flag_latest_period,
    "history_slice": observations.history_slice,
    "latest_slice": observations.latest_slice,
    "latest_hour_slice": observations.latest_hour_slice,
    "split_raw_labels": observations.split_raw_labels,
    "preview": observations.preview,
    "stamp_period": observations.stamp_period,
    "decode_labels": observations.decode_labels,
    "union_batches": observations.union_batches,
    "scaled_features": observations.scaled_features,
    "minmax_features": observations.minmax_features,
    "select_features_label": catalog.select_features_label,
    "filter_class": catalog.filter_class,
    "random_split": evaluation.random_split,
    "feature_table_upsert": features.feature_table_upsert,
    "incremental_ingest": jobs.incremental_ingest,
    "job_ingest": jobs.job_ingest,
    "feature_table_as_of": features.feature_table_as_of,
    "unit_anomalies": quality.unit_anomalies_by_scale,
    "job_train_history": registry.job_train_history,
    "feature_table_diff": features.feature_table_diff,
    "label_mismatches": observations.label_mismatches,
    "drift_by_batch": monitoring.drift_by_batch,
    "drift_incidents": monitoring.drift_incidents,
    "point_in_time_features": features.point_in_time_features,
    "job_repair_log": quality.job_repair_log,
    "feature_latest_version": features.feature_latest_version,
    "feature_table_create": features.feature_table_create,
    "feature_lookup": features.feature_lookup,
    "training_set": features.training_set,
    "raw_observation_load": observations.raw_observation_load,
    "label_load": observations.label_load,
    "profile_reports_to_rows": monitoring.profile_reports_to_rows,
    "monitoring_history": monitoring.monitoring_history,
    "list_models": registry.list_models,
    "latest_model_version": registry.latest_model_version,
    "latest_version_in_stage": registry.latest_version_in_stage,
    "validation_gate": registry.validation_gate,
    "promote_version": registry.promote_version,
    "register_version": registry.register_version,
    "run_lineage": registry.run_lineage,
    "best_run": registry.best_run,
    "compare_runs": registry.compare_runs,
    "stratified_split": catalog.stratified_split,
    "train_val_test_split": catalog.train_val_test_split,
    "kfold_assign": catalog.kfold_assign,
    "shuffle_rows": catalog.shuffle_rows,
    "job_data_prep": jobs.job_data_prep,
    "model_udf": evaluation.model_udf,
    "drift_ks": monitoring.drift_ks,
    "drift_wasserstein": monitoring.drift_wasserstein,
    "drift_discrete": monitoring.drift_discrete,
    "drift_summary": monitoring.drift_summary,
    "drift_histograms": monitoring.drift_histograms,
    "latest_day_drift": monitoring.latest_day_drift,
    "daily_drift_scan": monitoring.daily_drift_scan,
}

SQL = oracle_statements()


def test_every_statement_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(SQL))
def test_small(spark, small_dir, name):
    assert_same(QUERIES[name](spark, small_dir), duck(small_dir), SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_medium(spark, medium_dir, name):
    assert_same(QUERIES[name](spark, medium_dir), duck(medium_dir), SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), duck(odd_dir), SQL[name])
