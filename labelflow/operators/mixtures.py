"""Per-class Gaussian mixtures and synthetic labelled batches drawn from them.

Each class's mixture is fitted by MLlib's distributed EM (several seeded starts in parallel, the
best log-likelihood kept); only the fitted parameters (weights, means, covariances) reach the
driver. Sampling is column arithmetic: a seeded hash picks a component by its cumulative weight and
four hash normals are mapped through the component's Cholesky factor, so the same seed gives the
same rows on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.config import materialize
from labelflow.functions.columns import MEASURES
from labelflow.functions.hashing import hash_normal, hash_uniform
from labelflow.functions.summaries import bounded_broadcast, small_rows
from labelflow.operators.models import complete

MIXTURE_SCHEMA = "label int, component int, weight double, mean array<double>, cov array<array<double>>"


def _single_component(rows: DataFrame, measures: Sequence[str]) -> tuple[list, list]:
    """Mean and population covariance of a class, as one component (from one aggregate)."""
    aggs = [F.avg(m).alias(f"m{i}") for i, m in enumerate(measures)]
    for i, a in enumerate(measures):
        for j, b in enumerate(measures):
            aggs.append(F.covar_pop(a, b).alias(f"c{i}_{j}"))
    r = rows.agg(*aggs).first()
    d = len(measures)
    mean = [float(r[f"m{i}"]) for i in range(d)]
    cov = [[float(r[f"c{i}_{j}"] or 0.0) for j in range(d)] for i in range(d)]
    return mean, cov


def fit_class_mixtures(df: DataFrame, label: str = "label", measures: Sequence[str] = MEASURES,
                       components: int = 10, max_iter: int = 20, starts: int = 10, seed: int = 0,
                       parallelism: int = 8, max_classes: int = 1000) -> DataFrame:
    """Per class: a mixture of min(components, rows) full-covariance Gaussians, best of ``starts``."""
    spark = df.sparkSession
    rows = df.where(complete(measures)).withColumn("_label", F.col(label).cast("int"))
    vec = VectorAssembler(inputCols=list(measures), outputCol="_x").transform(rows).select("_label", "_x", *measures)
    data = materialize(vec)
    sizes = {r[0]: r[1] for r in small_rows(data.groupBy("_label").count(), max_classes, "classes")}

    def fit(task):
        c, s = task
        k = min(components, sizes[c])
        part = data.where(F.col("_label") == c)
        if k < 2:
            return c, s, None, None
        gm = GaussianMixture(featuresCol="_x", k=k, maxIter=max_iter, seed=seed + s, tol=0.0)
        try:
            m = gm.fit(part)
        except Exception:
            return c, s, None, None
        return c, s, m.summary.logLikelihood, m

    tasks = [(c, s) for c in sorted(sizes) for s in range(starts)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = list(pool.map(fit, tasks))
    out = []
    for c in sorted(sizes):
        cands = [(ll, m) for cc, _, ll, m in fitted if cc == c and m is not None]
        if not cands:
            mean, cov = _single_component(data.where(F.col("_label") == c), measures)
            out.append((int(c), 0, 1.0, mean, cov))
            continue
        _, best = max(cands, key=lambda t: t[0])
        weights = list(best.weights)
        gauss = best.gaussians
        for i, w in enumerate(weights):
            mean = [float(x) for x in gauss[i].mean.toArray()]
            cov = np.asarray(gauss[i].cov.toArray(), dtype=float)
            cov = ((cov + cov.T) / 2.0).tolist()
            out.append((int(c), i, float(w), mean, cov))
    return spark.createDataFrame(out, MIXTURE_SCHEMA)


def _cholesky(cov: list) -> list:
    a = np.asarray(cov, dtype=float)
    a = (a + a.T) / 2.0
    ridge = 1e-9 * max(1.0, float(np.trace(a)))
    for _ in range(8):
        try:
            return np.linalg.cholesky(a + ridge * np.eye(len(a))).tolist()
        except np.linalg.LinAlgError:
            ridge *= 100.0
    vals, vecs = np.linalg.eigh(a)
    return (vecs @ np.diag(np.sqrt(np.clip(vals, 0.0, None)))).tolist()


def sample_mixtures(spark: SparkSession, mixture: DataFrame, n: int = 50, seed: int = 7,
                    labels: Sequence[int] | None = None) -> DataFrame:
    """Exactly n draws per label: (label, component, sample). Components with weight 0 never appear."""
    params = small_rows(mixture.orderBy("label", "component"), 100_000, "mixture components")
    comps: dict[int, list] = {}
    for r in params:
        comps.setdefault(int(r["label"]), []).append(r)
    wanted = sorted(comps) if labels is None else [int(x) for x in labels]
    table = []
    for lab in wanted:
        cum = 0.0
        rows = [r for r in comps[lab] if r["weight"] > 0]
        total = sum(r["weight"] for r in rows)
        for j, r in enumerate(rows):
            lo = cum
            cum += r["weight"] / total
            hi = 1.0 if j == len(rows) - 1 else cum
            table.append((lab, int(r["component"]), lo, hi, list(r["mean"]), _cholesky(r["cov"])))
    comp_df = spark.createDataFrame(
        table, "label int, component int, lo double, hi double, mean array<double>, chol array<array<double>>"
    )
    comp_df = bounded_broadcast(comp_df, 100_000, "mixture components")
    label_arr = F.array(*[F.lit(x) for x in wanted])
    draws = spark.range(len(wanted) * n).select(
        F.element_at(label_arr, (F.floor(F.col("id") / n) + 1).cast("int")).alias("label"),
        F.pmod(F.col("id"), F.lit(n)).alias("i"),
    )
    draws = draws.withColumn("_u", hash_uniform(f"{seed}:pick", "label", "i"))
    d = 4
    z = [hash_normal(f"{seed}:z{k}", "label", "i") for k in range(d)]
    draws = draws.select("label", "i", "_u", *[zk.alias(f"_z{k}") for k, zk in enumerate(z)])
    joined = draws.join(comp_df, (draws.label == comp_df.label) & (draws._u >= comp_df.lo) & (draws._u < comp_df.hi)).drop(comp_df.label)
    coords = []
    for a in range(d):
        val = F.element_at("mean", a + 1)
        for b in range(a + 1):
            val = val + F.element_at(F.element_at("chol", a + 1), b + 1) * F.col(f"_z{b}")
        coords.append(val)
    return joined.select("label", "component", F.array(*coords).alias("sample"))


def synthesize(spark: SparkSession, catalogue: DataFrame, target_class="all", n: int = 50, seed: int = 7,
               label: str = "label", measures: Sequence[str] = MEASURES, **fit_args) -> DataFrame:
    """A synthetic labelled batch like the catalogue: n rows per requested class."""
    known = [0, 1, 2]
    if target_class == "all":
        wanted = known
    elif isinstance(target_class, (int, np.integer)) and not isinstance(target_class, bool) and int(target_class) in known:
        wanted = [int(target_class)]
    else:
        raise ValueError(f"unknown class {target_class!r}: use 0, 1, 2 or 'all'")
    kept = catalogue.where(F.col(label).isin([float(c) for c in wanted]))
    mixture = fit_class_mixtures(kept, label, measures, **fit_args)
    drawn = sample_mixtures(spark, mixture, n, seed, wanted)
    return drawn.select(
        *[F.element_at("sample", i + 1).alias(m) for i, m in enumerate(measures)],
        F.col("label").cast("int").alias("target"),
    )


def weighted_draw(spark: SparkSession, weights: DataFrame, n: int, seed: int = 7, category: str = "category",
                  weight: str = "weight", max_categories: int = 100_000) -> DataFrame:
    """Draw n categories with replacement in proportion to their weights: (draw, category).

    The cumulative weights (one row per category) are broadcast after a size check; each draw is a
    seeded hash uniform looked up in them, so the same seed gives the same draws on any cluster.
    """
    rows = small_rows(weights.where(F.col(weight) > 0).orderBy(category).select(category, weight), max_categories, "categories")
    total = float(sum(r[weight] for r in rows))
    table, cum = [], 0.0
    for k, r in enumerate(rows):
        lo = cum
        cum += r[weight] / total
        table.append((r[category], lo, 1.0 if k == len(rows) - 1 else cum))
    cats = spark.createDataFrame(table, weights.select(category).schema.add("lo", "double").add("hi", "double"))
    cats = bounded_broadcast(cats, max_categories, "categories")
    draws = spark.range(n).withColumnRenamed("id", "draw").withColumn("_u", hash_uniform(f"{seed}:draw", "draw"))
    return draws.join(cats, (draws._u >= cats.lo) & (draws._u < cats.hi)).select("draw", category)
