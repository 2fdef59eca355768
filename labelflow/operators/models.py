"""Forests on MLlib: fit, cross-validated grid search, out-of-bag accuracy, scoring and packaging.

Training data never leaves Spark: features are assembled into a vector column, MLlib grows the
trees with distributed statistics, and cross-validation runs several settings in parallel on folds
that are balanced within each class and independent of partitioning.
Trees split between bins of a feature. All rows are therefore put into bins and summed up once before
any tree grows, so a fit's passes read a table whose size hardly grows with the rows.
Rows whose features are null or NaN cannot be fitted and are left out of the fit; at scoring time a
null feature gives a null prediction.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.config import materialize
from labelflow.functions.columns import CLASSES, is_number
from labelflow.functions.hashing import hash_poisson1
from labelflow.functions.prefix import running_totals
from labelflow.functions.summaries import bounded_broadcast

VECTOR = "_features"
LABEL = "_label"
WEIGHT = "_weight"

#: Bins of a feature, as many as MLlib's trees tell apart.
BINS = 32
#: Up to this many rows, each is an example of its own; of more, equal ones are taken together.
EXAMPLES = 500_000
#: Examples in one partition of a fit. Each partition sends statistics for every node of every tree, which for deep trees
#: is far more than its examples, so few partitions are the cheapest.
PARTITION = 131_072
#: Trees whose votes fit into one number.
BLOCK = 62

# The search grid: depth, trees and impurity; features per split fixed at sqrt.
DEFAULT_GRID = {"max_depth": [3, 10], "num_trees": [30, 50], "impurity": ["gini", "entropy"]}


def complete(features: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & is_number(f)
    return cond


def any_null(features: Sequence[str]) -> Column:
    cond = F.lit(False)
    for f in features:
        cond = cond | F.col(f).isNull()
    return cond


def fit_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows usable for fitting (complete features), with a double label column for MLlib."""
    return df.where(complete(features)).withColumn(LABEL, F.col(label).cast("double"))


def feature_bins(rows: DataFrame, features: Sequence[str]) -> Bucketizer:
    """Cuts each feature into at most ``BINS`` bins: between its values if they are few, else at quantiles of all rows."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[
        F.struct(F.histogram_numeric(F.col(f).cast("double"), F.lit(BINS + 1)), F.percentile_approx(F.col(f).cast("double"), shares))
        for f in features]).first()
    splits = []
    for values, cuts in found:
        known = sorted({v.x for v in values or []})
        if 0 < len(known) <= BINS:  # then these are the values themselves
            cuts = [low + (high - low) / 2 for low, high in zip(known, known[1:])]
        inner = sorted({cut for cut in cuts or [] if math.isfinite(cut)})
        splits.append([-math.inf, *(inner or [0.0]), math.inf])
    return Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=[f"_bin_{f}" for f in features], handleInvalid="keep")


def in_bins(rows: DataFrame, bins: Bucketizer) -> DataFrame:
    """Adds the bins as plain numbers: as they come, they are marked as categories, and trees would ignore their order."""
    return bins.transform(rows).withColumns({name: F.col(name) + 0.0 for name in bins.getOutputCols()})


def deal_folds(cells: DataFrame, keys: Sequence[str], folds: int) -> DataFrame:
    """Adds ``_held0``, ``_held1`` and so on: how many of a cell's ``_n`` rows each fold holds out.

    A class's rows are numbered cell by cell, with the cells in a random but repeatable order, and dealt round-robin. Which
    rows of a cell a fold gets makes no difference to a tree, so only cells are sorted, never the rows.
    """
    mixed = cells.withColumn("_order", F.xxhash64(*keys))
    numbered = running_totals(mixed, [LABEL], ["_order", *[key for key in keys if key != LABEL]], ["_n"])

    def dealt(rows: Column, fold: int) -> Column:
        return F.floor((rows + (folds - 1 - fold)) / folds)

    held = {f"_held{fold}": (dealt(F.col("cum__n"), fold) - dealt(F.col("cum__n") - F.col("_n"), fold)).cast("double") for fold in range(folds)}
    return numbered.withColumns(held).drop("_order", "cum__n")


def examples(binned: DataFrame, keys: Sequence[str], weights: dict[str, Column] | None = None, folds: int = 0) -> DataFrame:
    """What a forest learns from: ``keys`` (bins and label) and the summed ``weights`` of the rows that share them.

    A tree can't tell such rows apart. Bags draw examples, so rows are only taken together as far as their number
    demands: no example stands for more than 1 / ``EXAMPLES`` of all rows, or for one row if there are fewer.
    With ``folds``, the columns of ``deal_folds`` tell how much of an example each fold holds out.
    """
    weights = weights or {WEIGHT: F.lit(1.0)}
    cells = materialize(binned.groupBy(*keys).agg(F.count("*").alias("_n"), *[F.sum(w).alias(name) for name, w in weights.items()]))
    n_cells, n_rows = cells.agg(F.count("*"), F.coalesce(F.sum("_n"), F.lit(0))).first()
    pieces = F.ceil(F.col("_n") / max(1, math.ceil(n_rows / EXAMPLES))).cast("int")
    if folds:
        cells = deal_folds(cells, keys, folds)
    split = cells.select(*keys, *[(F.col(name) / pieces).alias(name) for name in [*weights, *[f"_held{fold}" for fold in range(folds)]]],
                         F.explode(F.sequence(F.lit(1), pieces)).alias("_piece"))
    # placed by content: a seed then draws the same bags on any cluster
    partitions = math.ceil(min(n_rows, EXAMPLES + n_cells) / PARTITION) or 1
    return materialize(split.repartition(partitions, *keys, "_piece").sortWithinPartitions(*keys, "_piece").drop("_piece"))


def assembler(bins: Bucketizer) -> VectorAssembler:
    return VectorAssembler(inputCols=bins.getOutputCols(), outputCol=VECTOR, handleInvalid="keep")


def forest(max_depth: int = 10, num_trees: int = 30, impurity: str = "gini", seed: int = 21,
           subset: str = "sqrt") -> RandomForestClassifier:
    # cached node ids and a larger statistics buffer let deep trees take fewer passes over the data
    return RandomForestClassifier(
        featuresCol=VECTOR, labelCol=LABEL, weightCol=WEIGHT, maxDepth=max_depth, numTrees=num_trees, maxBins=BINS,
        impurity=impurity, featureSubsetStrategy=subset, seed=seed, cacheNodeIds=True, maxMemoryInMB=1024,
    )


def learning_table(train: DataFrame, features: Sequence[str], label: str = "target",
                   balanced: bool = False) -> tuple[list, DataFrame]:
    """The complete rows of ``train`` as examples, and the stages that prepare rows for a forest grown on them.

    Several forests can learn from one such table; the rows are then read once.
    """
    from labelflow.operators.metrics import with_class_weights

    data = fit_rows(train, features, label)
    bins = feature_bins(data, features)
    if balanced:
        data = with_class_weights(data, LABEL, WEIGHT)
    rows = examples(in_bins(data, bins), [*bins.getOutputCols(), LABEL], {WEIGHT: F.col(WEIGHT)} if balanced else None)
    vectors = assembler(bins)
    return [bins, vectors], vectors.transform(rows)


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "target", max_depth: int = 10,
               num_trees: int = 30, impurity: str = "gini", seed: int = 21,
               balanced: bool = False, subset: str = "sqrt") -> PipelineModel:
    """Fit a multiclass random forest on the complete rows of ``train``.

    ``balanced`` weights each row by n / (k * n_class), so every class carries equal total weight.
    """
    stages, rows = learning_table(train, features, label, balanced)
    return PipelineModel([*stages, forest(max_depth, num_trees, impurity, seed, subset).fit(rows)])


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str], name: str = "prediction") -> DataFrame:
    """Add a prediction (DOUBLE); null when a feature is null. Input columns are kept."""
    scored = model.transform(df)
    keep = [c for c in df.columns]
    pred = F.when(~any_null(features), F.col("prediction"))
    return scored.select(*keep, pred.cast("double").alias(name))


def grid_settings(grid: dict | None = None) -> list[tuple[int, int, str]]:
    """Settings in the order given: depth outermost, then trees, then impurity."""
    grid = grid or DEFAULT_GRID
    return [(d, n, i) for d in grid["max_depth"] for n in grid["num_trees"] for i in grid["impurity"]]


def grid_search(train: DataFrame, features: Sequence[str], label: str, row_id: Column, grid: dict | None = None,
                folds: int = 5, seed: int = 21, parallelism: int = 8):
    """Cross-validated accuracy per setting, the best marked (ties to the earlier), best refitted.

    Folds are dealt among equal rows, so the result doesn't depend on ``row_id``. Forests that differ only in their number of
    trees share trees: the larger one is the smaller one with more trees, and the votes of both parts add up.
    Returns (results DataFrame, best PipelineModel, best setting).
    """
    spark = train.sparkSession
    rows = fit_rows(train, features, label)
    bins = feature_bins(rows, features)
    vectors = assembler(bins)
    data = vectors.transform(examples(in_bins(rows, bins), [*bins.getOutputCols(), LABEL], folds=folds))
    held = [f"_held{fold}" for fold in range(folds)]
    settings = grid_settings(grid)
    sizes = sorted({trees for _, trees, _ in settings})
    shapes = list(dict.fromkeys((depth, impurity) for depth, _, impurity in settings))

    def accuracies(task: tuple) -> Row:
        (depth, impurity), out = task  # an example's rows of the fold are held out of its weight
        train = data.withColumn(WEIGHT, F.col(WEIGHT) - F.col(out)).where(F.col(WEIGHT) > 0)
        scored, votes, right = data.where(F.col(out) > 0), F.lit(None), []
        for block, (fewer, trees) in enumerate(zip([0, *sizes], sizes)):
            grown = forest(depth, trees - fewer, impurity, seed + block).fit(train)
            scored = grown.setRawPredictionCol(f"_votes{block}").setProbabilityCol("").setPredictionCol("").transform(scored)
            more = vector_to_array(f"_votes{block}")
            votes = F.zip_with(votes, more, lambda a, b: a + b) if block else more
            # the class with most votes, the lower one of equals
            hit = F.array_position(votes, F.array_max(votes)) - 1 == F.col(LABEL)
            right.append((F.sum(F.when(hit, F.col(out)).otherwise(0.0)) / F.sum(out)).alias(str(trees)))
        return scored.agg(*right).first()

    with ThreadPoolExecutor(parallelism) as pool:
        tasks = [(shape, out) for out in held for shape in shapes]
        found = list(zip(tasks, pool.map(accuracies, tasks)))
    # with fewer rows than folds, some folds are empty
    by_setting = [[row[str(n)] for (shape, _), row in found if shape == (d, i) and row[str(n)] is not None] for d, n, i in settings]
    scores = [sum(known) / len(known) for known in by_setting]
    top = scores.index(max(scores))
    best_model = forest(*settings[top], seed).fit(data)
    rows = [(int(d), int(n), str(i), score, place == top) for place, ((d, n, i), score) in enumerate(zip(settings, scores))]
    results = spark.createDataFrame(
        rows, "max_depth int, num_trees int, impurity string, cv_accuracy double, is_best boolean"
    )
    return results, PipelineModel([bins, vectors, best_model]), settings[top]


def oob_accuracy(train: DataFrame, features: Sequence[str], label: str, row_id: Column, num_trees: int = 30,
                 max_depth: int = 10, impurity: str = "gini", seed: int = 21, parallelism: int = 8) -> DataFrame:
    """Out-of-bag accuracy of a bagged forest grown tree by tree on Poisson(1) bootstrap weights.

    Each row's bag counts come from seeded hashes of its id, so the bags are repeatable; a row is
    voted on only by trees whose bag left it out (ties go to the lower class).
    """
    base = fit_rows(train, features, label)
    bins = feature_bins(base, features)
    vectors = assembler(bins)
    keys = [*bins.getOutputCols(), LABEL]
    # stored once, so that ids and bins aren't made again for every bag
    stored = materialize(in_bins(base, bins).select(*keys, row_id.cast("string").alias("_rid")))
    binned = stored.select(*keys, *[hash_poisson1(f"{seed}:bag:{t}", "_rid").alias(f"_w{t}") for t in range(num_trees)])
    # a tree can't tell rows of equal bins and label apart, so it learns from how often its bag drew them
    drawn = binned.groupBy(*keys).agg(*[F.sum(f"_w{t}").cast("double").alias(f"_w{t}") for t in range(num_trees)])
    bags = vectors.transform(materialize(drawn))

    def grow(t: int):
        rf = RandomForestClassifier(
            featuresCol=VECTOR, labelCol=LABEL, maxDepth=max_depth, numTrees=1, maxBins=BINS, impurity=impurity,
            featureSubsetStrategy="sqrt", bootstrap=False, subsamplingRate=1.0, seed=seed + t,
            cacheNodeIds=True, maxMemoryInMB=1024,
            weightCol=f"_w{t}", predictionCol=f"_p{t}", rawPredictionCol="", probabilityCol="",
        )
        return rf.fit(bags.where(F.col(f"_w{t}") > 0))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(grow, range(num_trees)))
    scored = bags
    for m in models:
        scored = m.transform(scored)

    def trees(chosen, first: int) -> Column:
        """The trees of a block as one number, with a bit for each that is ``chosen``."""
        return sum((F.when(chosen(t), F.lit(1 << t - first)).otherwise(0).cast("bigint") for t in range(first, min(first + BLOCK, num_trees))),
                   F.lit(0).cast("bigint"))

    # equal rows get equal votes: each tree votes once for them, and a row counts the votes of the trees that left it out
    blocks = range(0, num_trees, BLOCK)
    votes = scored.select(*keys, *[trees(lambda t: F.col(f"_p{t}") == c, first).alias(f"_for{c}_{first}") for c in CLASSES for first in blocks])
    rows = binned.select(*keys, *[trees(lambda t: F.col(f"_w{t}") == 0, first).alias(f"_out{first}") for first in blocks])
    voters = rows.where(reduce(or_, [F.col(f"_out{first}") != 0 for first in blocks])).join(
        bounded_broadcast(votes, 500_000, "votes"), keys)
    # the class with most votes, the lower one of equals
    ranked = [F.struct(sum(F.bit_count(F.col(f"_out{first}").bitwiseAND(F.col(f"_for{c}_{first}"))) for first in blocks).alias("n"), F.lit(-c).alias("c"))
              for c in CLASSES]
    voted = -F.greatest(*ranked).getField("c")
    return voters.agg(
        F.count("*").alias("n_scored"),
        F.avg((voted == F.col(LABEL)).cast("double")).alias("oob_accuracy"),
    )


# -- packaging -----------------------------------------------------------------------------------
def save_package(model: PipelineModel, path: str, spec: dict, input_schema: T.StructType, example: DataFrame) -> None:
    """Save the model with its feature lookups, input schema and an input example beside it.

    The folder must be new: nothing already there is replaced.
    """
    spark = example.sparkSession
    model.write().save(f"{path}/model")
    meta = dict(spec)
    meta["input_schema"] = json.loads(input_schema.json())
    spark.createDataFrame([(json.dumps(meta),)], "spec string").coalesce(1).write.mode("errorifexists").text(f"{path}/spec")
    example.limit(5).coalesce(1).write.mode("errorifexists").json(f"{path}/input_example")


def load_package(spark, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/model")
    spec = json.loads(spark.read.text(f"{path}/spec").first()[0])
    return model, spec


def rule_udf(cuts=(2.5, 4.8)):
    """A model applied as a batched column function on the executors (Arrow batches, numpy)."""
    import numpy as np
    from pyspark.ml.functions import predict_batch_udf

    def make_predict_fn():
        edges = np.asarray(cuts, dtype=float)

        def predict(x):
            return np.searchsorted(edges, x.astype(float), side="right").astype(float)

        return predict

    return predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=4096)
