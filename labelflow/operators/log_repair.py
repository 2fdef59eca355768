"""Repairs of the measurement log: badly written keys, missing periods, sentinels and batches in millimetres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.config import materialize
from labelflow.functions.columns import MEASURES, is_number


def repaired_log(raw: DataFrame, suspects: DataFrame) -> DataFrame:
    """One repaired row per specimen and hour, with the names of the repairs that changed it.

    In this order: ``id`` removes spaces around the key and puts it in lower case; ``period`` fills a missing date or hour if
    all other rows of the batch agree on it; ``measure`` empties NaN and values that aren't positive; ``unit`` divides the
    batches that ``suspects`` (batch_id, suspect) marks by ten. The newest batch wins a key, and in it the Id that is last
    as written. Rows whose hour stays unknown are left out.
    """
    periods = [f(c).alias(f"_{name}_{c}") for c in ("date", "hour") for name, f in (("min", F.min), ("max", F.max))]
    batches = materialize(raw.groupBy("batch_id").agg(*periods).join(suspects.select("batch_id", "suspect"), "batch_id", "left"))
    rows = raw.join(batches, "batch_id")

    clean_id = F.lower(F.trim("Id"))
    agreed = {c: F.when(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.col(f"_min_{c}")) for c in ("date", "hour")}
    sound = {m: F.when(is_number(m) & (F.col(m) > 0), F.col(m)) for m in MEASURES}
    suspect = F.coalesce("suspect", F.lit(False))

    def any_of(conditions):
        return F.exists(F.array(*conditions), lambda c: c)

    changed = {
        "id": clean_id != F.col("Id"),
        "period": any_of([F.isnull(c) & F.isnotnull(agreed[c]) for c in agreed]),
        "measure": any_of([F.isnotnull(m) & F.isnull(sound[m]) for m in MEASURES]),
        "unit": suspect & any_of([F.isnotnull(sound[m]) for m in MEASURES]),
    }
    repaired = rows.select(
        clean_id.alias("Id"), F.coalesce("hour", agreed["hour"]).alias("hour"), F.coalesce("date", agreed["date"]).alias("date"),
        "batch_id", *[F.when(suspect, sound[m] / 10).otherwise(sound[m]).alias(m) for m in MEASURES], "measured_at",
        F.array_compact(F.array(*[F.when(is_so, F.lit(name)) for name, is_so in changed.items()])).alias("repairs"),
        F.col("Id").alias("_written"),
    ).where("hour is not null")
    values = [c for c in repaired.columns if c not in ("Id", "hour", "_written")]
    newest = F.max_by(F.struct(*values), F.struct("batch_id", "_written"))
    return repaired.groupBy("Id", "hour").agg(newest.alias("_row")).select("Id", "hour", "_row.*")
