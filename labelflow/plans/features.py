"""Feature-table queries: build it from every raw batch, inspect its versions, look features up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.config import materialize, new_work_dir
from labelflow.functions.columns import FEATURES
from labelflow.functions.prefix import dense_rank_values
from labelflow.operators import as_of
from labelflow.operators import observations as obs
from labelflow.operators.features import FeatureTable, feature_lookup as _lookup, feature_rows, merge_changes
from labelflow.plans import specimen

TABLE_COLUMNS = ["Id", "hour", "date", "batch_id", *FEATURES]
HISTORY_COLUMNS = ["version", "batch_id", "operation", "rows_in", "keys_after", "committed_at"]
DESCRIPTION = "Scaled specimen features keyed by (Id, hour), partitioned by ingest date"


def build_feature_table(spark: SparkSession, data_dir: str, name: str = "features") -> FeatureTable:
    """A new feature table with every raw batch upserted in batch order, one version per batch."""
    table = FeatureTable(spark, new_work_dir(spark, name), description=DESCRIPTION)
    table.apply_batches(feature_rows(specimen.raw(spark, data_dir)))
    return table


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after merging all raw batches in batch order: later batches win per key."""
    return build_feature_table(spark, data_dir).read().select(*TABLE_COLUMNS)


def feature_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table's commits, newest first, when every raw batch is one upsert."""
    return build_feature_table(spark, data_dir).history().select(*HISTORY_COLUMNS)


def feature_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of the feature table and the batch that made it."""
    hist = build_feature_table(spark, data_dir).history()
    return hist.agg(F.max_by(F.struct("version", "batch_id"), "version").alias("_r")).select("_r.version", "_r.batch_id")


def feature_table_as_of(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The feature table as it stood at an earlier version (default half the latest)."""
    table = build_feature_table(spark, data_dir)
    latest = table.latest_version()
    v = latest // 2 if version is None else int(version)
    return table.read(v).select(*TABLE_COLUMNS)


def feature_table_diff(spark: SparkSession, data_dir: str, before: int | None = None, after: int | None = None) -> DataFrame:
    """What changed in the feature table between two versions (default from half the latest to the latest).

    Versions count the raw batches in order of their ids, from 0.
    """
    rows = feature_rows(specimen.raw(spark, data_dir))
    ranks = materialize(dense_rank_values(rows, "batch_id"))
    latest = ranks.agg(F.max("rank")).first()[0]
    after = latest if after is None else after
    before = after // 2 if before is None else before
    if not 0 <= before <= after <= latest:
        raise ValueError(f"versions {before} and {after}: expected an order within 0 to {latest}")
    batch = {r["rank"]: r.batch_id for r in ranks.where(F.col("rank").isin(before, after)).collect()}
    return merge_changes(rows, batch[before], batch[after])


def feature_table_create(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Create the feature table from one batch (default the smallest) after the primary-key check.

    Returns the violating keys; empty when the batch was clean and the table was created.
    """
    raw = specimen.raw(spark, data_dir)
    b = batch_id if batch_id is not None else raw.agg(F.min("batch_id")).first()[0]
    batch = feature_rows(raw.where(F.col("batch_id") == F.lit(b)))
    table = FeatureTable(spark, new_work_dir(spark, "feature_table_create"), description=DESCRIPTION)
    return table.create(batch)


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row with its features looked up by exact (Id, hour); misses keep null features."""
    j = specimen.labelled(spark, data_dir).select("Id", "hour", "date", "target")
    return _lookup(j, specimen.features(spark, data_dir), FEATURES)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled history with looked-up features; date, batch, raw measures and times excluded."""
    hist = obs.history_slice(specimen.labelled(spark, data_dir), latest=specimen.latest_date(spark, data_dir)).select("Id", "hour", "target")
    out = _lookup(hist, specimen.features(spark, data_dir), FEATURES)
    return out.select("Id", "hour", *FEATURES, "target")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label with the features known when it was written, so later corrections don't leak into training."""
    return as_of.point_in_time_features(specimen.raw(spark, data_dir), specimen.labels(spark, data_dir))
