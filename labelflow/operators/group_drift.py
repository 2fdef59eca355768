"""Drift of many groups against one reference, in a single pass.

``drift_statistics`` compares two sides. Calling it for each ingest batch would read the reference as often as there
are batches. Here the reference's distribution is laid out once, and every group's values are merged with it.

Tasks are cut in two ways, both by counted rows: along the values, so that no task holds a reference that is too large,
and by groups. Within a piece of the value range, a group's own distribution is a staircase with few steps. Between two
steps it is constant and the reference only rises, so they cross at most once. The largest gap then lies at one end
of the step, and the area between the two has a closed form: nothing is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.config import materialize
from labelflow.functions.columns import is_number
from labelflow.operators.drift import ks_p_value

#: Counted values of the reference, and counted values of groups, that one task takes at most on average.
VALUES_PER_TASK = 1_000_000


def _counted(rows: DataFrame, columns: Sequence[str], weight: str | None, group: str | None = None) -> DataFrame:
    # rows per (feature, value), and per group where there are groups
    keys = ["_group"] if group else []
    weighted = rows.select(*([F.col(group).alias("_group")] if group else []), (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"),
                           *[F.col(c).cast("double").alias(c) for c in columns])
    long = weighted.unpivot([*keys, "_w"], list(columns), "feature", "value").where(is_number("value") & (F.col("_w") > 0))
    return materialize(long.groupBy("feature", "value", *keys).agg(F.sum("_w").alias("n")))


def _gaps(rows: pd.DataFrame) -> pd.DataFrame:
    """The largest gap and the area between each group and the reference, within one piece of the values.

    ``rows`` holds the counts of the reference and of some groups. The first row of each gives the share of its
    values below the piece; its ``value`` is where the piece starts, its ``until`` where it ends.
    """
    rows = rows.sort_values(["of_group", "_group", "opening", "value"], ascending=[True, True, False, True], kind="stable")
    share = rows.groupby(["of_group", "_group"], dropna=False)["share"].cumsum().to_numpy()
    known = ~rows.of_group.to_numpy()
    until = rows.until.to_numpy()[0]

    # the reference as steps, and the area below it from the start of the piece up to each step
    place, height = rows.value.to_numpy()[known], share[known]
    below = np.concatenate([[0.0], np.cumsum(height[:-1] * np.diff(place))])

    def area(x):
        step = np.searchsorted(place, x, side="right") - 1
        return below[step] + height[step] * (x - place[step])

    own = rows[~known]
    if own.empty:
        return own[["feature", "_group"]].assign(gap=0.0, area=0.0).astype({"feature": object})
    start, level, group = own.value.to_numpy(), share[~known], own._group.to_numpy()
    last = np.append(group[1:] != group[:-1], True)
    end = np.where(last, until, np.append(start[1:], until))
    crossing = np.searchsorted(height, level, side="left")  # where the reference reaches the group's level
    middle = np.clip(np.append(place, until)[crossing], start, end)
    between = level * (middle - start) - (area(middle) - area(start)) + (area(end) - area(middle)) - level * (end - middle)
    left = height[np.searchsorted(place, start, side="right") - 1]
    right = height[np.maximum(np.searchsorted(place, end, side="left") - 1, 0)]
    gap = np.where(end > start, np.maximum(abs(left - level), abs(right - level)), 0.0)
    found = pd.DataFrame({"_group": group, "gap": gap, "area": between}).groupby("_group", as_index=False).agg({"gap": "max", "area": "sum"})
    return found.assign(feature=pd.Series([rows.feature.iloc[0]] * len(found), dtype=object))


def drift_by_group(reference: DataFrame, current: DataFrame, columns: Sequence[str], group: str, weight: str | None = None,
                   p_threshold: float = 0.05, distance_threshold: float = 0.1, columns_needed: int = 2,
                   values_per_task: int = VALUES_PER_TASK) -> DataFrame:
    """One row per group of ``current`` (a BIGINT column) and feature: its drift against ``reference``.

    ``statistic`` and ``p_value`` are those of the two-sample Kolmogorov-Smirnov test; ``normed`` is the Wasserstein
    distance over the reference's standard deviation. They are null where a side has no values. A feature has
    drifted if both thresholds are passed, and a group if ``columns_needed`` of its features have.
    """
    known, counts = _counted(reference, columns, weight), _counted(current, columns, None, group)
    mean = known.groupBy("feature").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("_mean"))
    sizes = known.join(mean, "feature").groupBy("feature").agg(
        F.sum("n").alias("n_ref"), F.sqrt(F.sum(F.col("n") * F.pow(F.col("value") - F.col("_mean"), 2)) / F.sum("n")).alias("_std"))

    # pieces of the value range, cut at quantiles of the reference; the outer ones reach as far as any value does
    pieces, slices = (side.count() // values_per_task + 1 for side in (known, counts))
    shares = [k / pieces for k in range(1, pieces)]
    cuts = F.array_sort(F.array_distinct(F.percentile_approx("value", shares))) if shares else F.array().cast("array<double>")
    ends = known.select("feature", "value").union(counts.select("feature", "value")).groupBy("feature").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    ranges = materialize(known.groupBy("feature").agg(cuts.alias("_cuts")).join(ends, "feature").select(
        "feature", "_cuts", F.arrays_zip(F.concat(F.array("_lo"), "_cuts").alias("value"), F.concat("_cuts", F.array("_hi")).alias("until")).alias("_ends")))

    side = ["feature", "_group"]

    def placed(rows: DataFrame, of_group: bool) -> DataFrame:
        rows = rows.join(ranges.select("feature", "_cuts"), "feature").select(
            *side, "value", "n", F.size(F.filter("_cuts", lambda cut: cut <= F.col("value"))).alias("piece"))
        held = rows.groupBy(*side, "piece").agg(F.sum("n").alias("_held"))
        total = held.groupBy(*side).agg(F.sum("_held").alias("_total"))
        before = F.sum("_held").over(Window.partitionBy(*side).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
        opening = total.join(ranges, "feature").select(*side, "_total", F.posexplode("_ends").alias("piece", "_end")).join(
            held, [*side, "piece"], "left").select(
            *side, "piece", "_end.value", "_end.until", F.lit(True).alias("opening"), (F.coalesce(before, F.lit(0)) / F.col("_total")).alias("share"))
        values = rows.join(total, side).select(
            *side, "piece", "value", F.lit(None).cast("double").alias("until"), F.lit(False).alias("opening"), (F.col("n") / F.col("_total")).alias("share"))
        # groups are dealt to slices; the reference goes to every slice
        slot = F.pmod(F.xxhash64("_group"), F.lit(slices)) if of_group else F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
        return opening.union(values).select("*", F.lit(of_group).alias("of_group"), slot.alias("slice"))

    merged = placed(known.withColumn("_group", F.lit(-1).cast("bigint")), False).unionByName(placed(counts, True))
    gaps = merged.groupBy("feature", "piece", "slice").applyInPandas(_gaps, "feature string, _group bigint, gap double, area double")
    gaps = gaps.groupBy(*side).agg(F.max("gap").alias("statistic"), F.sum("area").alias("_area"))

    every = current.select(F.col(group).alias("_group")).distinct().withColumn("feature", F.explode(F.array(*map(F.lit, columns))))
    found = every.join(counts.groupBy(*side).agg(F.sum("n").alias("n_cur")), side, "left").join(sizes, "feature", "left").join(gaps, side, "left")
    found = found.withColumn("p_value", ks_p_value(F.col("statistic"), F.col("n_ref").cast("double"), F.col("n_cur").cast("double"))).withColumn(
        "normed", F.col("_area") / F.greatest("_std", F.lit(0.001)))
    drifted = F.coalesce((F.col("p_value") < p_threshold) & (F.col("normed") >= distance_threshold), F.lit(False))
    found = found.withColumn("drifted", drifted)
    bad = F.sum(F.col("drifted").cast("int")).over(Window.partitionBy("_group"))
    return found.select(
        F.col("_group").alias(group), "feature", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_ref", "n_cur")],
        "statistic", "p_value", "normed", "drifted", (bad >= columns_needed).alias("group_drifted"))
