"""Queries over the raw measurement log and the label log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.config import new_work_dir
from labelflow.functions.columns import MEASURES, decode_label, utc_parts
from labelflow.operators import observations as obs
from labelflow.operators.features import feature_ranges as _ranges
from labelflow.operators.features import minmax_features as _minmax
from labelflow.operators.features import scaled_features as _scaled
from labelflow.plans import specimen
from labelflow.sources import validation
from labelflow.sources.schemas import OBSERVATION_LABELS, RAW_OBSERVATIONS
from labelflow.sources.tables import row_counts, table_path, union_by_name


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the raw log and in the label log, repeated rows included."""
    return row_counts({
        "raw_observations": specimen.raw(spark, data_dir),
        "observation_labels": specimen.labels(spark, data_dir),
    })


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label attached to its raw row by exact (Id, hour); pairs multiply."""
    return specimen.labelled(spark, data_dir)


def label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that training and scoring lose because no raw row has their key, and why."""
    return obs.label_mismatches(specimen.raw(spark, data_dir), specimen.labels(spark, data_dir))


def max_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest date among labelled rows: the cut between history and the scoring day."""
    return spark.range(1).select(specimen.latest_date(spark, data_dir).alias("latest_date"))


def flag_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.flag_latest(specimen.labelled(spark, data_dir), latest=specimen.latest_date(spark, data_dir))


def history_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.history_slice(specimen.labelled(spark, data_dir), latest=specimen.latest_date(spark, data_dir))


def latest_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.latest_slice(specimen.labelled(spark, data_dir), latest=specimen.latest_date(spark, data_dir))


def latest_hour_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    source = obs.labelled_keys_periods(specimen.raw(spark, data_dir), specimen.labels(spark, data_dir))
    return obs.latest_hour_slice(specimen.labelled(spark, data_dir), source=source)


def split_raw_labels(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """One labelled batch (default the smallest batch id) as its raw part and its label part."""
    j = specimen.labelled(spark, data_dir)
    b = F.lit(batch_id) if batch_id is not None else specimen.raw(spark, data_dir).select(F.min("batch_id")).scalar()
    return obs.split_raw_labels(j.where(F.col("batch_id") == b))


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return obs.preview(specimen.raw(spark, data_dir), n)


def stamp_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, hour, month and epoch seconds of each row's measurement time, in UTC."""
    raw = specimen.raw(spark, data_dir)
    p = utc_parts("measured_at")
    return raw.select(
        "Id", "batch_id", "measured_at", p["date"].alias("measured_date"), p["hour"].alias("measured_hour"),
        p["month"].alias("month"), p["epoch_seconds"].alias("epoch_seconds"),
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, repeated rows included, with a unique key that is stable when re-read."""
    scan = spark.read.schema(RAW_OBSERVATIONS).parquet(table_path(data_dir, "raw_observations"))
    return obs.assign_row_keys(scan)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = specimen.labels(spark, data_dir)
    return lab.select("Id", "hour", "target", decode_label("target").alias("species"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue and the raw log stacked by column name; missing columns are null."""
    return union_by_name(specimen.raw(spark, data_dir), specimen.catalog(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(specimen.raw(spark, data_dir))


def minmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _minmax(specimen.raw(spark, data_dir))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranges(specimen.raw(spark, data_dir), MEASURES)


def _load(spark, data_dir, name, schema, rules, write: bool) -> DataFrame:
    scan = spark.read.schema(schema).parquet(table_path(data_dir, name))
    annotated = validation.annotate(scan, rules)
    if write:
        out = new_work_dir(spark, f"{name}_load")
        validation.write_split(annotated, f"{out}/valid", f"{out}/quarantine")
    return annotated


def raw_observation_load(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The raw log read with its declared schema, each row tagged with its first failing rule."""
    return _load(spark, data_dir, "raw_observations", RAW_OBSERVATIONS, validation.raw_rules(), write)


def label_load(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The label log read with its declared schema, each label tagged with its first failing rule."""
    return _load(spark, data_dir, "observation_labels", OBSERVATION_LABELS, validation.label_rules(), write)
