"""Jobs that find their model by name and version: validation, scoring, streaming, shadow runs and a whole release."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelflow.functions.columns import FEATURES, MEASURES
from labelflow.operators import models, registry
from labelflow.plans import jobs, observations, scoring
from labelflow.sources.schemas import RAW_OBSERVATIONS
from labelflow.streaming.incremental import read_scored, score_stream

ONE_SETTING = {"max_depth": [3], "num_trees": [5], "impurity": ["gini"]}


@pytest.fixture
def store(spark, medium_dir, tmp_path):
    return jobs.Store(spark, str(tmp_path / "store")).seed_from(medium_dir)


def test_versions_get_the_forests_that_their_runs_logged(store, medium_dir):
    name = jobs.DEFAULT_MODEL
    events = store.events().where("kind = 'param'").collect()
    logged = {}
    for e in sorted(events, key=lambda e: e.seq):
        logged.setdefault(e.run_id, {})[e.key] = e.tag
    known = scoring.RegisteredModels(store, medium_dir)
    rows = known.described(registry.registered_versions(store.versions()).where(F.col("name") == name)).collect()
    for row in rows:
        want = {**registry.FOREST_SETTINGS, **logged.get(row.run_id, {})}
        assert {key: str(row[key]) for key in registry.FOREST_SETTINGS} == {key: str(want[key]) for key in registry.FOREST_SETTINGS}
    shallow = next(r for r in rows if r.max_depth == 3)
    deep = next(r for r in rows if r.max_depth == 10)
    forests = [known.load(r).model.stages[-1] for r in (shallow, deep, shallow)]
    assert forests[0] is forests[2] and forests[0] is not forests[1]
    assert max(t.depth for t in forests[0].trees) == 3 < max(t.depth for t in forests[1].trees)
    assert len(forests[0].trees) == shallow.n_estimators


def test_rebuilt_forests_learn_from_one_table(store, medium_dir, monkeypatch):
    made, make = [], models.learning_table
    monkeypatch.setattr(models, "learning_table", lambda *args: made.append(args) or make(*args))
    known = scoring.RegisteredModels(store, medium_dir)
    rows = known.described(registry.registered_versions(store.versions())).dropDuplicates(["forest"]).limit(2).collect()
    assert len({known.load(row).model.uid for row in rows}) == 2 and len(made) == 1


def test_validation_scores_each_candidate_with_its_own_model(store, medium_dir):
    before = store.versions().count()
    out = {r.name: r for r in scoring.validate_and_promote(store, medium_dir).collect()}
    assert set(out) == {r.name for r in registry.latest_version(store.registry.read(0), "None").collect()}
    for r in out.values():
        assert r.validation == ("passed" if r.accuracy_test >= 0.8 else "failed")
        if r.validation == "failed":
            assert r.stage_after == "None"
        elif r.promoted_version == r.candidate_version:
            assert r.stage_after == "Production"
        else:
            assert r.stage_after == "Staging" and r.promoted_version > r.candidate_version
    known = scoring.RegisteredModels(store, medium_dir)
    forests = {r.forest for r in known.described(registry.latest_version(store.registry.read(0), "None")).collect()}
    assert len({r.accuracy_test for r in out.values()}) == len(forests) > 1
    logged = store.events().where("key = 'validation'").count() - store.runs.read(0).where("key = 'validation'").count()
    assert logged == len(out)
    assert store.versions().count() == registry.registered_versions(store.registry.read(0)).count() <= before


def test_scoring_keeps_the_registry_and_shadows_swap(store, medium_dir):
    spark = store.spark
    day = observations.latest_slice(spark, medium_dir).count()
    scored = scoring.score_and_monitor(store, medium_dir)
    assert scored.count() == day
    assert scored.where(F.col("prediction").isNotNull() & ~F.col("prediction").isin(0.0, 1.0, 2.0)).count() == 0
    assert store.dataset("data_monitoring").read().first().n_features == 4

    one = scoring.shadow_score(store, medium_dir)
    live, shadow = one.select("live_version", "shadow_version").first()
    other = scoring.shadow_score(store, medium_dir, live=shadow, shadow=live)
    keys = ["Id", "hour", "batch_id", "target"]
    swapped = other.select(*keys, F.col("shadow_prediction").alias("live_prediction"), F.col("live_prediction").alias("shadow_prediction"))
    same = one.select(*swapped.columns)
    assert one.count() == day and same.exceptAll(swapped).count() == 0
    nothing = scoring.shadow_score(store, medium_dir, "unknown").agg(F.count("*"), F.count("live_version"), F.count("shadow_prediction"))
    assert tuple(nothing.first()) == (day, 0, 0)
    assert store.registry.latest_version() == 0


def test_batch_score_keeps_rows(spark, medium_dir):
    out = scoring.score_batch(spark, medium_dir)
    raw = spark.read.parquet(f"{medium_dir}/raw_observations.parquet")
    newest = raw.where(F.col("batch_id") == raw.agg(F.max("batch_id")).first()[0])
    assert out.select(*newest.columns).exceptAll(newest).count() == 0 and out.count() == newest.count()
    assert out.where(F.col("sl_norm").isNull() & F.col("prediction").isNotNull()).count() == 0
    assert out.where(F.col("prediction").isNotNull()).count() > 0


def test_stream_scores_each_row_once(store, medium_dir, tmp_path):
    spark, known = store.spark, scoring.RegisteredModels(store, medium_dir)

    def current_model():
        loaded = known.load(known.find(jobs.DEFAULT_MODEL))
        return loaded.model, loaded.features

    def run():
        score_stream(spark, src, RAW_OBSERVATIONS, str(tmp_path / "out"), str(tmp_path / "ck"), current_model).awaitTermination()

    empty = tmp_path / "empty"
    empty.mkdir()
    spark.createDataFrame([], RAW_OBSERVATIONS).coalesce(1).write.parquet(str(empty / "log"))
    score_stream(spark, str(empty / "log"), RAW_OBSERVATIONS, str(tmp_path / "none"), str(tmp_path / "none-ck"), current_model).awaitTermination()
    assert read_scored(spark, str(tmp_path / "none")).count() == 0

    src = f"{medium_dir}/raw_observations.parquet"
    # what an interrupted attempt at the first batch leaves: some rows, no log entry, a temporary folder
    rows = spark.read.parquet(src).limit(1).selectExpr("Id", "hour")
    rows.write.parquet(str(tmp_path / "out/rows/attempt=0-interrupted"))
    (tmp_path / "out/log/_temporary/0").mkdir(parents=True)
    run()
    run()  # a restart from the checkpoint finds nothing new and repeats nothing
    got = read_scored(spark, str(tmp_path / "out"))
    raw = spark.read.parquet(src).select("Id", "hour", "date", "batch_id", *[(F.col(m) * 2).alias(f) for m, f in zip(MEASURES, FEATURES)])
    assert got.count() == raw.count() and got.drop("prediction").exceptAll(raw).count() == 0


def test_release_uses_what_it_trained(store, medium_dir):
    top = registry.latest_version(store.versions().where(F.col("name") == jobs.DEFAULT_MODEL)).first().version
    out = scoring.release(store, medium_dir, grid=ONE_SETTING).first()
    assert out.version == top + 1 and out.validation == ("passed" if out.accuracy_test >= 0.8 else "failed")
    assert out.validation == "failed" or out.promoted_version == out.version
    assert out.scored_rows == observations.latest_slice(store.spark, medium_dir).count()
    current = registry.latest_version(store.versions(), "Production").where(F.col("name") == out.name).first()
    assert current.version == out.promoted_version
