"""Registry jobs leave their decisions in the version table and the run log."""

from __future__ import annotations

import pytest

from labelflow.config import new_work_dir
from labelflow.plans import jobs, registry
from labelflow.sources.schemas import MODEL_VERSIONS, RUN_EVENTS


@pytest.fixture
def store(spark):
    def version(name, number, stage, run):
        return (name, number, stage, run, None, "READY", None, None, None)

    def event(run, seq, key, metric):
        return (run, "/models/a_experiment", seq, "metric", key, metric, None, None)

    store = jobs.Store(spark, new_work_dir(spark, "registry-test"))
    store.registry.overwrite(spark.createDataFrame([
        version("a", "9", "none", "r9"), version("a", "10", "None", "r10"), version("a", "8", "Staging", "r8"),
        version("a", "8", "Staging", "r8"), version("b", "1", "None", "r1"), version("b", "2", None, None)], MODEL_VERSIONS))
    store.runs.overwrite(spark.createDataFrame([
        event("r10", 1, "accuracy_TEST", 0.5), event("r10", 2, "accuracy_TEST", 0.8), event("new", 1, "accuracy_TEST", 0.1)], RUN_EVENTS))
    return store


def stages(store):
    return {(r.name, r.version): r.current_stage for r in store.versions().collect()}


def test_gate_tags_runs_and_stages_what_passed(store):
    verdicts = {r.name: r.validation for r in jobs.gate_versions(store).collect()}
    assert verdicts == {"a": "passed", "b": "failed"}
    assert stages(store) == {("a", "9"): "none", ("a", "10"): "Staging", ("a", "8"): "Staging", ("b", "1"): "None", ("b", "2"): None}
    tags = {(r.run_id, r.seq, r.tag) for r in store.events().where("kind = 'tag' and key = 'validation'").collect()}
    assert tags == {("r10", 3, "passed"), ("r1", 1, "failed")}
    assert store.events().count() == 5


def test_promotion_is_written(store):
    jobs.gate_versions(store)
    jobs.promote_versions(store)
    assert stages(store) == {("a", "9"): "none", ("a", "10"): "Production", ("a", "8"): "Staging", ("b", "1"): "None", ("b", "2"): None}


def test_new_runs_are_appended_once(store):
    assert [(r.name, r.version, r.run_id) for r in jobs.register_runs(store).collect()] == [("a", 11, "new")]
    assert stages(store)["a", "11"] == "None" and store.versions().count() == 7
    assert jobs.register_runs(store).count() == 0
