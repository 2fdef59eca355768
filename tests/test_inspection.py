"""Features as of a label's time, incidents, what a forest relies on, and the labels that it contradicts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from labelflow.operators import models
from labelflow.operators.as_of import newest_known
from labelflow.operators.inspection import held_out_opinions, permutation_importance
from labelflow.plans import quality


def test_newest_known_fact_of_a_hot_key(spark):
    rng = random.Random(5)
    facts = [("hot" if rng.random() < 0.7 else f"k{rng.randrange(9)}", rng.choice([None, *range(60)]), i, float(i)) for i in range(400)]
    rows = [(i, "hot" if i % 2 else f"k{i % 11}", rng.randrange(-2, 62)) for i in range(300)]
    got = newest_known(spark.createDataFrame(rows, "row int, k string, at bigint"),
                       spark.createDataFrame(facts, "k string, known bigint, version bigint, x double"), ["k"], "at", "known", "version", ["x"])
    want = {}
    for row, key, at in rows:
        known = [version for k, since, version, _ in facts if k == key and since is not None and since <= at]
        want[row] = max(known, default=None)
    assert {r.row: r.version for r in got.collect()} == want
    assert all(r.x == r.version for r in got.collect())


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(7)
    rows = [(f"s{i % 150}", i, i % 3, i % 3 + rng.choice([0.0, 0.25]), 4.0, rng.random()) for i in range(600)]
    return spark.createDataFrame(rows, "specimen string, id int, target int, useful double, constant double, noise double")


def test_importance_of_useful_constant_and_random_features(spark, points):
    features = ["useful", "constant", "noise"]
    model = models.fit_forest(points, features, num_trees=10, subset="all")
    rows = {r.feature: r for r in permutation_importance(model, points, features, "target", F.col("id")).collect()}
    assert {r.n_rows for r in rows.values()} == {600} and {r.accuracy for r in rows.values()} == {1.0}
    assert rows["constant"].importance == 0 and rows["useful"].importance > 0.5 > abs(rows["noise"].importance)
    again = permutation_importance(model, points.repartition(5), features, "target", F.col("id"))
    assert {r.feature: r for r in again.collect()} == rows
    assert permutation_importance(model, points.limit(0), features, "target", F.col("id")).count() == 0
    alone = permutation_importance(model, points.where("id = 4"), features, "target", F.col("id")).collect()
    assert [r.importance for r in alone] == [0, 0, 0]


def test_planted_wrong_labels_are_contradicted(points):
    wrong = F.col("id") % 50 == 7
    planted = points.withColumn("target", F.when(wrong, (F.col("target") + 1) % 3).otherwise(F.col("target")))
    judged = held_out_opinions(planted, ["useful", "constant"], "target", "specimen", num_trees=10, subset="all").collect()
    assert len(judged) == 600 and all(0 <= r.p_target <= 1 for r in judged)
    assert {r.id for r in judged if r.prediction != r.target} == {i for i in range(600) if i % 50 == 7}


def test_rows_are_summed_up_once_for_all_folds(points, monkeypatch):
    summed, learnt = [], []
    make, grow = models.examples, models.forest
    monkeypatch.setattr(models, "examples", lambda *args, **more: summed.append(make(*args, **more)) or summed[-1])
    monkeypatch.setattr(models, "forest", lambda **more: learnt.append(more) or grow(**more))
    judged = held_out_opinions(points, ["useful"], "target", "specimen", folds=3, num_trees=3, subset="all")
    assert judged.count() == 600 and len(summed) == 1 and len(learnt) == 3
    # each row is in the forests of the two folds that don't judge it
    weights = summed[0].agg(*[F.sum(f"_others{fold}") for fold in range(3)]).first()
    assert abs(sum(weights) - 2 * 600) < 1e-6 and max(weights) < 600


def test_opinions_without_other_specimens_or_classes(points):
    alone = held_out_opinions(points.where("specimen = 's3'"), ["useful"], "target", "specimen").collect()
    assert len(alone) == 4 and all(r.prediction is None and r.p_target is None for r in alone)
    one_class = held_out_opinions(points.where("target = 2"), ["useful"], "target", "specimen").collect()
    assert len(one_class) == 200 and all((r.prediction, r.p_target) == (2, 1.0) for r in one_class)


def test_repaired_log_leaves_the_log_alone_and_can_be_read_again(spark, small_dir, tmp_path):
    path = str(tmp_path / "repaired")
    rows = quality.job_repair_log(spark, small_dir, path)
    assert rows.count() == spark.read.parquet(path).count() == rows.select("Id", "hour").distinct().count()
    assert rows.where("sepal_width <= 0 OR isnan(sepal_width) OR Id != lower(trim(Id))").count() == 0
    assert {name for r in rows.select("repairs").distinct().collect() for name in r.repairs} == {"id", "period", "measure", "unit"}
    assert rows.agg(F.max("date")).first()[0] >= dt.date(2026, 3, 1)
