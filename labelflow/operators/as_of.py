"""As-of lookup: each row gets the newest fact of its key that was known at the row's own time.

Joining on the key alone would form every (row, fact) pair and drop most of them again. Here rows and facts are put in one
order of time, and the newest fact so far is a running maximum, which splits a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import FEATURES, MEASURES, scaled
from labelflow.functions.prefix import running_totals
from labelflow.operators.features import KEYS, keys_present


def newest_known(rows: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, known_at: str, order: str,
                 values: Sequence[str]) -> DataFrame:
    """``rows`` with ``order`` and ``values`` of the fact with the largest ``order`` among those known at ``at`` or before.

    Without such a fact they are null. Facts that are never known (a null ``known_at``) count for nobody, and rows with a
    null in a key are left out. ``at`` and ``known_at`` are numbers on one scale. Of facts equal in key and ``order``, the
    one with the largest values counts.
    """
    fact = F.struct(order, *values)
    known = facts.where(F.isnotnull(known_at)).select(*keys, F.col(known_at).alias("_at"), F.lit(0).alias("_asks"), fact.alias("_fact"))
    asked = rows.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.struct(*rows.columns).alias("_row"))
    events = known.unionByName(asked, allowMissingColumns=True)
    seen = running_totals(events, keys, ["_at", "_asks"], ["_fact"], how="max")
    return seen.where("_asks = 1").select("_row.*", "cum__fact.*")


def point_in_time_features(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Each label with the features as they were known when it was written, and whether a later batch replaced them.

    A measurement is known from its date and hour on, in UTC; without a date it is never known. Copies of a label count once.
    """
    hour = F.lit(3_600_000_000)
    facts = raw.select(*KEYS, "batch_id", *[scaled(m).alias(f) for m, f in zip(MEASURES, FEATURES)],
                       ((F.unix_date("date").cast("bigint") * 24 + F.col("hour")) * hour).alias("known_at"))
    asked = labels.dropDuplicates([*KEYS, "labelled_at"]).select(*KEYS, "labelled_at", "target", F.unix_micros("labelled_at").alias("at"))
    found = newest_known(asked, facts, KEYS, "at", "known_at", "batch_id", FEATURES)
    final = raw.where(keys_present(KEYS)).groupBy(*KEYS).agg(F.max("batch_id").alias("final_batch"))
    replaced = F.isnotnull("final_batch") & ~F.col("final_batch").eqNullSafe(F.col("batch_id"))
    return found.join(final, KEYS, "left").select(*KEYS, "labelled_at", "target", "batch_id", *FEATURES, replaced.alias("superseded"))
