"""What a forest relies on, and which labels it contradicts."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.config import materialize
from labelflow.functions.hashing import seeded_hash
from labelflow.functions.prefix import running_totals
from labelflow.operators import models


def permutation_importance(model: PipelineModel, rows: DataFrame, features: Sequence[str], label: str, row_id: Column,
                           seed="importance") -> DataFrame:
    """Per feature, the accuracy that the model loses when only this feature's values are shuffled among the rows.

    The rows stand in a ring, in the order of a seeded hash of ``row_id``, and each row takes the value of the one before
    it. So every value is used as often as before, and one join serves all features. Rows with a null or NaN feature are
    left out; without rows the result is empty.
    """
    keyed = rows.where(models.complete(features)).select(
        F.col(label).alias("_label"), *features, seeded_hash(seed, row_id).alias("_hash"), row_id.alias("_id"), F.lit(1).alias("_one"))
    ring = materialize(running_totals(keyed, [], ["_hash", "_id"], ["_one"]).select("_label", *features, F.col("cum__one").alias("_place")))
    size = ring.count()
    if not size:
        return ring.sparkSession.createDataFrame(
            [], "feature string, n_rows bigint, accuracy double, permuted_accuracy double, importance double")
    before = ring.select((F.col("_place") % size + 1).alias("_place"), F.struct(*features).alias("_other"))
    variants = [
        F.struct(F.lit(shuffled).alias("shuffled"), *[F.col(f"_other.{f}" if f == shuffled else f).alias(f) for f in features])
        for shuffled in ("", *features)
    ]
    tried = ring.join(before, "_place").select("_label", F.inline(F.array(*variants)))
    right = (F.col("prediction") == F.col("_label")).cast("bigint")
    hits = materialize(models.predict(model, tried, features).groupBy("shuffled").agg(F.sum(right).alias("hits")))
    usual = F.lit(hits.where("shuffled = ''").first().hits / size)
    permuted = F.col("hits") / F.lit(size)
    return hits.where("shuffled != ''").select(
        F.col("shuffled").alias("feature"), F.lit(size).cast("bigint").alias("n_rows"), usual.alias("accuracy"),
        permuted.alias("permuted_accuracy"), (usual - permuted).alias("importance"))


def held_out_opinions(rows: DataFrame, features: Sequence[str], label: str, group: str, folds: int = 5, seed="audit",
                      parallelism: int = 5, **forest) -> DataFrame:
    """Adds ``prediction`` and ``p_target``, the probability of the row's own label, by a forest that never saw its group.

    Groups are dealt to folds by a seeded hash, and each fold is judged by a forest fitted on the others. Where those hold one
    class only, that class is the prediction; where they hold no rows, both columns are null. Features must be complete.
    The rows are summed up once for all folds: an example weighs as much in a fold's forest as its rows of the other folds. Only
    the cuts between bins, which know no labels, come from all rows.
    """
    dealt = materialize(rows.withColumn("_fold", F.pmod(seeded_hash(seed, group), F.lit(folds))))
    present = dealt.groupBy("_fold").agg(F.min(label).alias("low"), F.max(label).alias("top")).collect()
    classes = [{c for r in present if r["_fold"] != fold for c in (r.low, r.top)} for fold in range(folds)]

    def opinions(scored: DataFrame, prediction: Column, p_target: Column) -> DataFrame:
        return scored.select(*rows.columns, prediction.cast("int").alias("prediction"), p_target.cast("double").alias("p_target"))

    if any(len(known) > 1 for known in classes):
        data = models.fit_rows(dealt, features, label)
        bins = models.feature_bins(data, features)
        others = {f"_others{fold}": (F.col("_fold") != fold).cast("double") for fold in range(folds)}
        vectors = models.assembler(bins)
        examples = vectors.transform(models.examples(models.in_bins(data, bins), [*bins.getOutputCols(), models.LABEL], others))

    def judged(fold: int) -> DataFrame:
        own = dealt.where(F.col("_fold") == fold)
        if len(classes[fold]) < 2:
            guess = F.lit(next(iter(classes[fold]), None)).cast("int")
            return opinions(own, guess, guess == F.col(label))
        train = examples.withColumn(models.WEIGHT, F.col(f"_others{fold}")).where(F.col(models.WEIGHT) > 0)
        model = PipelineModel([bins, vectors, models.forest(**forest).fit(train)])
        chances = F.get(vector_to_array("probability"), F.col(label))
        return opinions(model.transform(own), F.col("prediction"), F.coalesce(chances, F.lit(0.0)))

    with ThreadPoolExecutor(parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(judged, range(folds)))
