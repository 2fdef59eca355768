"""The specimen workload's building blocks, shared by its queries and jobs.

J is the raw measurement log joined to the label log on exact (Id, hour); L is J's latest
non-null date; the history (before L or undated) is what a model trains on and day L is what a
scoring run takes. Features are twice the raw measurements, looked up by key in the feature table
that results from upserting every raw batch in batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.columns import CLASSES, FEATURES
from labelflow.functions.hashing import seeded_hash
from labelflow.operators import observations as obs
from labelflow.operators.features import feature_lookup, merged_features
from labelflow.sources.tables import read_table

SPLIT_SEED = 123
TRAIN_SHARE = 7000  # train when hash % 10000 < TRAIN_SHARE


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_observations")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_labels")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimen_catalog")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """J: every (raw row, label) pair with equal exact (Id, hour)."""
    return obs.join_labels(raw(spark, data_dir), labels(spark, data_dir))


def latest_date(spark: SparkSession, data_dir: str):
    """L, the latest non-null date of J, as a scalar subquery that never forms J's pairs."""
    return obs.latest_joined_period(raw(spark, data_dir), labels(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str, by_target: bool = False, classes_only: bool = False) -> DataFrame:
    """Labels per key (and per target): how many J rows each raw row stands for."""
    lab = labels(spark, data_dir)
    if classes_only:
        lab = lab.where(F.col("target").isin(CLASSES))
    cols = ["Id", "hour", *(["target"] if by_target else [])]
    return lab.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_lab"))


def weighted_labelled(spark: SparkSession, data_dir: str, by_target: bool = False, classes_only: bool = False) -> DataFrame:
    """J without its pairs: each raw row once (per label target if asked) with weight n_lab.

    Aggregates over J equal aggregates over these rows weighted by ``n_lab``; the label side is
    reduced per key before the join, so a key with many labels is one row, not a product.
    """
    return raw(spark, data_dir).join(label_counts(spark, data_dir, by_target, classes_only), ["Id", "hour"])


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after all raw batches, one row per (Id, hour)."""
    return merged_features(raw(spark, data_dir))


def hash_split(df: DataFrame, seed=SPLIT_SEED, share: int = TRAIN_SHARE) -> DataFrame:
    """Add h (seeded hash of Id and hour) and split ('train' when h % 10000 < share, else 'test')."""
    h = seeded_hash(seed, "Id", "hour")
    return df.withColumn("h", h).withColumn(
        "split", F.when(F.pmod(F.col("h"), F.lit(10000)) < share, F.lit("train")).otherwise(F.lit("test"))
    )


def model_rows(j: DataFrame, feats: DataFrame, seed=SPLIT_SEED, share: int = TRAIN_SHARE, latest=None) -> DataFrame:
    """History rows of J with looked-up features, a hit flag, a 'usable' flag and the hash split.

    A row is usable for a model when its key was found in the feature table and its target is a
    known class; the others are dropped (and counted) by the training jobs.
    """
    hist = obs.history_slice(j, latest=latest).select("Id", "hour", "date", "batch_id", "target", "labelled_at")
    looked = feature_lookup(hist, feats, FEATURES, hit_column="_hit")
    usable = F.col("_hit") & F.col("target").isin(CLASSES)
    return hash_split(looked.withColumn("usable", F.coalesce(usable, F.lit(False))), seed, share)


SNAPSHOT_COLUMNS = ["Id", "hour", "batch_id", "labelled_at", *FEATURES, "target", "split"]


def row_id():
    """A text id of a labelled row for per-row hashing (folds, bags): key, batch and label time."""
    return F.concat_ws("|", F.col("Id"), F.col("hour").cast("string"), F.col("batch_id").cast("string"),
                       F.unix_micros(F.col("labelled_at")).cast("string"))


def train_test(spark: SparkSession, data_dir: str, feats: DataFrame | None = None) -> DataFrame:
    """Usable history rows with their split: the training and test snapshots of a training run."""
    feats = feats if feats is not None else features(spark, data_dir)
    rows = model_rows(labelled(spark, data_dir), feats, latest=latest_date(spark, data_dir))
    return rows.where("usable").select(*SNAPSHOT_COLUMNS)


def scoring_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """J rows of the latest day, with looked-up features (null on a miss)."""
    j = labelled(spark, data_dir)
    day = obs.latest_slice(j, latest=latest_date(spark, data_dir))
    return feature_lookup(day, features(spark, data_dir), FEATURES)


def drift_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(reference, current): a model's training rows against the scored latest day, weighted.

    Both sides are reduced to one row per (key, target) with a weight ``w`` = raw rows of the
    period times labels of that target; their features come from the feature table by key. This
    equals the J rows of each side without forming J's pairs.
    """
    latest = latest_date(spark, data_dir)
    hist = (F.col("date") < latest) | F.col("date").isNull()
    day = F.col("date") == latest
    per_key = raw(spark, data_dir).groupBy("Id", "hour").agg(
        F.sum(F.when(hist, 1).otherwise(0)).alias("n_hist"), F.sum(F.when(day, 1).otherwise(0)).alias("n_day")
    )
    keyed = per_key.join(label_counts(spark, data_dir, by_target=True), ["Id", "hour"])
    feats = features(spark, data_dir).select("Id", "hour", *FEATURES)
    train = F.pmod(seeded_hash(SPLIT_SEED, "Id", "hour"), F.lit(10000)) < TRAIN_SHARE
    reference = keyed.where(F.col("target").isin(CLASSES) & train).join(feats, ["Id", "hour"]).withColumn(
        "w", F.col("n_hist") * F.col("n_lab"))
    current = keyed.join(feats, ["Id", "hour"], "left").withColumn("w", F.col("n_day") * F.col("n_lab"))
    return reference, current


def own_feature_sides(spark: SparkSession, data_dir: str, weighted: bool = True) -> tuple[DataFrame, DataFrame]:
    """(history, latest day) of J with each row's own doubled measurements as features (no lookup).

    Weighted (default): raw rows with ``n_lab``, the number of their labels, as weight ``w``.
    """
    feats = [(F.col(m) * 2.0).alias(f) for m, f in zip(
        ["sepal_length", "sepal_width", "petal_length", "petal_width"], FEATURES)]
    latest = latest_date(spark, data_dir)
    j = weighted_labelled(spark, data_dir) if weighted else labelled(spark, data_dir)
    w = [F.col("n_lab").alias("w")] if weighted else []
    hist = obs.history_slice(j, latest=latest).select(*feats, *w)
    day = obs.latest_slice(j, latest=latest).select(*feats, *w)
    return hist, day
