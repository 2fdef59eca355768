"""Labelled observations: the label join, the period cut and the slices around it.

The latest period is taken after the label join, so rows without a label never move the cut. The
cut is a scalar subquery, planned lazily by Catalyst; slices filter on the period column itself so
the comparison can reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import MEASURES

KEYS = ("Id", "hour")
RAW_COLUMNS = ["Id", "hour", "date", "batch_id", *MEASURES]
LABEL_COLUMNS = ["target", "labelled_at"]


def join_labels(
    raw: DataFrame,
    labels: DataFrame,
    keys: Sequence[str] = KEYS,
    raw_columns: Sequence[str] = RAW_COLUMNS,
    label_columns: Sequence[str] = LABEL_COLUMNS,
) -> DataFrame:
    """Inner equi-join of raw rows and labels on an exact composite key; null keys never match.

    Every matching pair is a row, so repeated raw rows and repeated labels multiply.
    """
    keys = list(keys)
    r = raw.select(*keys, *[c for c in raw_columns if c not in keys])
    lab = labels.select(*keys, *[c for c in label_columns if c not in keys])
    return r.join(lab, keys, "inner")


def label_mismatches(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels whose exact (Id, hour) no raw row has, each with the likeliest ``reason``.

    'id_form': a raw row of that hour has the Id, but for case and surrounding spaces. 'other_hour': a raw row has
    the Id in that sense, at another or no hour. 'no_raw_row': none does. Raw rows are first reduced to one row per
    Id with the forms and hours that it occurs in, so a label meets one row at most and no pairs are formed.
    """
    plain = F.lower(F.trim("Id"))
    forms = raw.groupBy(plain.alias("_plain")).agg(F.collect_set(F.struct("Id", "hour")).alias("_forms"))
    met = labels.withColumn("_plain", plain).join(forms, "_plain", "left")
    exact = F.exists("_forms", lambda f: (f.Id == F.col("Id")) & (f.hour == F.col("hour")))
    same_hour = F.exists("_forms", lambda f: f.hour == F.col("hour"))
    reason = F.when(same_hour, "id_form").when(F.isnotnull("_forms"), "other_hour").otherwise("no_raw_row")
    return met.where(~F.coalesce(exact, F.lit(False))).select(*labels.columns, reason.alias("reason"))


def latest_period(df: DataFrame, period: str = "date") -> Column:
    """The largest non-null period of a frame, as a scalar subquery column (null when none)."""
    return df.select(F.max(period)).scalar()


def joined_periods(raw: DataFrame, labels: DataFrame, keys: Sequence[str] = KEYS, period: str = "date") -> DataFrame:
    """One row with the ``earliest`` and ``latest`` period of the label join, found without forming its pairs.

    Raw rows are reduced to the smallest and largest period per key (partial aggregation) and kept when the
    key has a label (semi join on the distinct label keys); the result equals that over the joined rows.
    """
    keys = list(keys)
    per_key = raw.groupBy(*keys).agg(F.min(period).alias("_first"), F.max(period).alias("_last"))
    labelled_keys = labels.select(*keys).distinct()
    return per_key.join(labelled_keys, keys, "left_semi").select(F.min("_first").alias("earliest"), F.max("_last").alias("latest"))


def latest_joined_period(raw: DataFrame, labels: DataFrame, keys: Sequence[str] = KEYS, period: str = "date") -> Column:
    """The latest period of the label join, as a scalar subquery."""
    return joined_periods(raw, labels, keys, period).select("latest").scalar()


def flag_latest(df: DataFrame, period: str = "date", name: str = "is_latest", latest: Column | None = None) -> DataFrame:
    """Add a boolean that is true on rows of the latest period; a null period gives false."""
    latest = latest if latest is not None else latest_period(df, period)
    return df.withColumn(name, F.coalesce(F.col(period) == latest, F.lit(False)))


def history_slice(df: DataFrame, period: str = "date", latest: Column | None = None) -> DataFrame:
    """Rows before the latest period, and rows without a period."""
    latest = latest if latest is not None else latest_period(df, period)
    return df.where((F.col(period) < latest) | F.col(period).isNull())


def latest_slice(df: DataFrame, period: str = "date", latest: Column | None = None) -> DataFrame:
    """Rows of the latest period only."""
    latest = latest if latest is not None else latest_period(df, period)
    return df.where(F.col(period) == latest)


def latest_hour_slice(df: DataFrame, period: str = "date", sub_period: str = "hour", source: DataFrame | None = None) -> DataFrame:
    """Rows of the last (period, sub-period) pair, compared by period first; null periods ignored.

    ``source`` may give a smaller frame with the same (period, sub-period) maximum (for the label
    join: raw rows reduced per key and kept when labelled), so the cut never forms the join's pairs.
    """
    base = source if source is not None else df
    top = (
        base.where(F.col(period).isNotNull())
        .select(F.max(F.struct(F.col(period).alias("p"), F.col(sub_period).alias("s"))).alias("m"))
    )
    m = top.select("m").scalar()  # one subquery, reused for both parts
    return df.where((F.col(period) == m.getField("p")) & (F.col(sub_period) == m.getField("s")))


def labelled_keys_periods(raw: DataFrame, labels: DataFrame, keys: Sequence[str] = KEYS, period: str = "date") -> DataFrame:
    """Distinct (key, period) of raw rows whose key has a label: the periods the label join holds."""
    keys = list(keys)
    per = raw.select(*keys, period).where(F.col(period).isNotNull()).distinct()
    return per.join(labels.select(*keys).distinct(), keys, "left_semi")


def split_raw_labels(
    labelled: DataFrame, measures: Sequence[str] = MEASURES, label: str = "target"
) -> DataFrame:
    """One labelled batch as two parts from the same rows: 'raw' (no label) and 'label' (keys, label)."""
    cols = ["Id", "hour", "date", *measures, label]
    raw = labelled.select(
        F.lit("raw").alias("part"), "Id", "hour", "date", *measures, F.lit(None).cast("int").alias(label)
    )
    lab = labelled.select(
        F.lit("label").alias("part"),
        "Id",
        "hour",
        F.lit(None).cast("date").alias("date"),
        *[F.lit(None).cast("double").alias(m) for m in measures],
        F.col(label).cast("int").alias(label),
    )
    return raw.unionByName(lab).select("part", *cols)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows in a stable order (batch, key, hour with nulls first): a top-k, not a sort."""
    return df.orderBy(
        F.col("batch_id").asc_nulls_first(), F.col("Id").asc_nulls_first(), F.col("hour").asc_nulls_first()
    ).limit(n)


def assign_row_keys(scan: DataFrame, name: str = "row_key") -> DataFrame:
    """A unique, repeatable key per stored row, repeated rows included: file hash and row index.

    Must be applied directly on a file scan; the key depends only on where the row is stored.
    """
    file_tag = F.lower(F.hex(F.xxhash64(F.col("_metadata.file_path"))))
    key = F.concat(file_tag, F.lit("-"), F.col("_metadata.row_index").cast("string"))
    return scan.select(*scan.columns, key.alias(name))
