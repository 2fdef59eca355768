"""Forests learn from bins and weights instead of single rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelflow.operators import models


@pytest.fixture(scope="module")
def points(spark):
    # made up for the test: the class follows x, and y is rarely other than 0
    x = F.pmod(F.xxhash64("id"), F.lit(1_000)) / 100.0
    return spark.range(6_000).select("id", x.alias("x"), F.when(F.col("id") % 500 == 0, 1.0).otherwise(0.0).alias("y"),
                                     F.when(x < 3, 0).when(x < 7, 1).otherwise(2).alias("target"))


def test_examples_hold_all_rows_in_a_bounded_table(points, monkeypatch):
    bins = models.feature_bins(points, ["x", "y"])
    x, y = bins.getSplitsArray()
    assert len(x) == models.BINS + 1 and y[1:-1] == [0.5]
    keys = [*bins.getOutputCols(), "target"]
    binned = bins.transform(points)
    assert models.examples(binned, keys).count() == 6_000
    monkeypatch.setattr(models, "EXAMPLES", 100)
    few = models.examples(binned, keys)
    cells = binned.select(*keys).distinct().count()
    n, weight, heaviest = few.agg(F.count("*"), F.sum(models.WEIGHT), F.max(models.WEIGHT)).first()
    assert n <= 100 + cells and abs(weight - 6_000) < 1e-6 and heaviest <= 60


def test_search_and_bags_on_summed_rows(points, monkeypatch):
    monkeypatch.setattr(models, "EXAMPLES", 100)
    grid = {"max_depth": [1, 5], "num_trees": [5], "impurity": ["gini"]}
    results, model, best = models.grid_search(points, ["x", "y"], "target", F.col("id"), grid)
    assert best == (5, 5, "gini") and results.where("is_best").first().cv_accuracy > 0.9
    scored = models.predict(model, points, ["x", "y"])
    assert scored.where("prediction = target").count() > 0.9 * 6_000
    bags = models.oob_accuracy(points, ["x", "y"], "target", F.col("id"), num_trees=6, max_depth=5).first()
    # a Poisson(1) bag leaves a row out with probability 1/e: about 6 % of the rows are in all six bags
    assert 5_400 < bags.n_scored < 5_850 and bags.oob_accuracy > 0.9


def test_search_grows_each_tree_of_a_fold_once(points, monkeypatch):
    grown, make = [], models.forest
    monkeypatch.setattr(models, "forest", lambda *args: grown.append(args[:3]) or make(*args))
    grid = {"max_depth": [1, 4], "num_trees": [5, 3], "impurity": ["gini"]}
    results, model, best = models.grid_search(points, ["x", "y"], "target", F.col("id"), grid, folds=2)
    rows = results.collect()
    assert [(r.max_depth, r.num_trees) for r in rows] == [(1, 5), (1, 3), (4, 5), (4, 3)]
    assert all(r.cv_accuracy > 0.9 for r in rows if r.max_depth == 4) and all(r.cv_accuracy < 0.9 for r in rows if r.max_depth == 1)
    assert best[0] == 4 and len(model.stages[-1].trees) == best[1]
    # five trees for each depth and fold, not eight, and the refitted best forest
    assert sum(trees for _, trees, _ in grown) == 2 * 2 * 5 + best[1]


def test_trees_split_bins_in_their_order(points):
    model = models.fit_forest(points, ["x"], max_depth=2, num_trees=3)
    assert all("not in" not in tree.toDebugString and "<=" in tree.toDebugString for tree in model.stages[-1].trees)


def test_folds_are_dealt_evenly_within_each_class(points):
    bins = models.feature_bins(points, ["x", "y"])
    rows = models.in_bins(points.withColumn(models.LABEL, F.col("target").cast("double")), bins)
    keys = [*bins.getOutputCols(), models.LABEL]
    held = [f"_held{fold}" for fold in range(5)]
    dealt = models.examples(rows, keys, folds=5)
    assert dealt.where(F.abs(sum(F.col(h) for h in held) - F.col(models.WEIGHT)) > 1e-9).count() == 0
    for row in dealt.groupBy(models.LABEL).agg(*[F.sum(h).alias(h) for h in held]).collect():
        sizes = [round(row[h], 6) for h in held]
        assert max(sizes) - min(sizes) <= 1


def test_votes_are_the_same_in_any_number_of_blocks(points, monkeypatch):
    def score():
        return models.oob_accuracy(points, ["x", "y"], "target", F.col("id"), num_trees=6, max_depth=3).first()

    whole = score()
    monkeypatch.setattr(models, "BLOCK", 4)
    assert score() == whole
